"""Divergence of sources against a calculation over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm import source_divergence


def expected_rows(docs: list[tuple], least: int, top: int) -> list[tuple]:
    """``docs`` are (lang, source, text)."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in docs):
        words = re.findall("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", text)
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in words]
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    rows = []
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in documents[lang].items() if n >= least]
        own = {source: {t: c[t] for t in kept} for (other, source), c in groups.items() if other == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}

        def p(counts, term):
            return 1 + 10**9 * (counts[term] + 2) // (sum(counts.values()) + 2 * len(kept))

        def f(a, b, term):
            return (p(a, term) - p(b, term)) ** 2 // (p(a, term) + p(b, term))

        for source, counts in own.items():
            pairs = [(-sum(f(counts, other, t) for t in kept), name.encode()) for name, other in own.items() if name != source]
            terms = [(-f(counts, whole, t), t.encode()) for t in kept if counts[t] and p(counts, t) > p(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: unequal sources, nulls, a language without frequent terms."""
    chosen = random.Random(5)
    words = [*"the of and Über straße naïve don't a_b X1Y 中文 λ".split(), *(f"w{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(40))]
    docs = []
    for _ in range(200):
        source = chosen.choice(("s0", "s0", "s0", "s1", "s2", "é", "", None))
        own = words[:chosen.choice((8, 30, 50))] if source != "s2" else words[20:]
        docs.append((chosen.choice(("en", "en", "de", None)), source, " ".join(chosen.choices(own, k=chosen.randint(0, 30)))))
    return docs + [("en", "s9", None), ("en", "s8", "12 34"), ("xx", "s0", "rare words"), ("xx", "s1", "other words"), docs[0], docs[0]]


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.select("lang", "source", "part", "item", "value", "rank").collect()))


def test_divergence_equals_the_plain_calculation(spark, odd_rows):
    docs = spark.createDataFrame([(*row, "k", 3) for row in odd_rows], "lang string, source string, text string, item string, run int")
    assert rows_of(source_divergence.source_divergence(docs.repartition(5), 4, 6)) == expected_rows(odd_rows, 4, 6)
    assert source_divergence.source_divergence(docs.where("false")).count() == 0


def test_terms_do_not_depend_on_the_number_of_runs(spark, odd_rows, monkeypatch):
    docs = spark.createDataFrame(odd_rows, "lang string, source string, text string").na.fill("").repartition(9)

    def found():
        return sorted((r.lang, r.term, r.total, sorted(zip(r.sources, r.counts)))
                      for r in source_divergence.term_frequencies(docs, 2).collect())
    whole = found()
    monkeypatch.setattr(source_divergence, "FAN_IN", 2)
    assert found() == whole


def test_merging_many_runs_of_one_part_each(monkeypatch):
    monkeypatch.setattr(source_divergence, "PART_TERMS", 2)
    chosen, total, parts = random.Random(6), defaultdict(Counter), []
    for run in range(20):
        entries = [(b"t%02d" % i, {"s": (i, 1), f"r{run % 3}": (1, 1)}) for i in sorted(chosen.sample(range(60), 25))]
        for key, postings in entries:
            total[key].update({source: count for source, (count, _) in postings.items()})
        parts += [row[2:] for row in source_divergence._parts(run, 0, entries)]
    found = [*source_divergence.merged(sorted(parts))]
    assert [key for key, _ in found] == sorted(total)
    assert all({source: count for source, (count, _) in postings.items()} == total[key] for key, postings in found)


def test_shares_of_very_large_counts_are_exact():
    counts, size = np.array([0, 7, 10**12, 3 * 10**14]), 10**15 + 7
    assert source_divergence.shares(counts, np.int64(size)).tolist() == [1 + 10**9 * (int(c) + 2) // size for c in counts]
