"""Benchmark words in documents, against comparing all windows."""

import re
import time

from pyspark.sql import functions as F

from starmart.llm import decontamination
from tests.llm.conftest import prose


def words(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_hits_equal_comparing_all_windows(spark, odd_documents, monkeypatch):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    items = [("i1", item), ("i2", prose(1, 40)), (None, prose(3, 12)), ("i4", "one, two THREE"), ("i5", None), ("i6", "..."),
             ("i2", "x " * 30), ("i10", " ".join(item.split()[2:13]))]
    texts = [f"so {item.upper()}; and", " ".join(item.split()[:9]), " ".join(item.split()[3:13]) + " one two three",
             "one two", "x " * 50, f"{item} {item} {item}", "éa " + item.replace(" ", "--"), "É one two three four"]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    windows = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).update({item_id} - {None})
    expected = []
    for row in docs.collect():
        own, hit, found = words(row.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        expected.append((row.doc_id, len(own), len(hit), sorted(found), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for per_pass, stretch in ((500_000, decontamination.STRETCH), (7, 3)):
        monkeypatch.setattr(decontamination, "WINDOWS_PER_PASS", per_pass)
        monkeypatch.setattr(decontamination, "STRETCH", stretch)
        found = decontamination.find_benchmark_words(docs, benchmark).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found), key=str) == sorted(
            expected, key=str)


def test_empty_tables(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([("a", prose(1, 20))], "item_id string, text string")
    assert decontamination.find_benchmark_words(no_documents, benchmark).count() == 0
    found = decontamination.find_benchmark_words(odd_documents, benchmark.where("false"))
    assert found.where("contaminated").count() == 0 and found.count() == odd_documents.count()


def test_counting_words_takes_no_longer_than_cutting_the_text(spark):
    texts = spark.range(400).select(F.repeat(F.concat(F.lit(prose(4, 500)), F.col("id")), 10).alias("text")).persist()
    texts.count()

    def seconds(number):
        times = []
        for _ in range(4):
            begin = time.perf_counter()
            texts.agg(F.sum(number)).collect()
            times.append(time.perf_counter() - begin)
        return min(times)
    assert seconds(decontamination.word_count()) < 2.5 * seconds(F.size(decontamination.words()))
