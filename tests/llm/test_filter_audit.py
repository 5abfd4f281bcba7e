"""The filter audit against one that applies the filters document by document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from starmart.llm import filter_audit


def fails(text: str) -> set[str]:
    words = re.findall("[^\\x20\\x09-\\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text) is not None}
    return {name for name, failed in found.items() if failed}


def expected_audit(docs: list[tuple], labels: dict[int, tuple]) -> dict:
    """``docs`` are (doc_id, source, text)."""
    last, lowest = float("inf"), {}
    for doc_id, _, text in docs:
        lowest[text or ""] = min(lowest.get(text or "", last), last if doc_id is None else doc_id)
    counts: Counter = Counter()
    shapley: Counter = Counter()
    parts = {source or "" for _, source, _ in docs}
    for doc_id, source, text in docs:
        part, failed = source or "", fails(text or "")
        if lowest[text or ""] < (last if doc_id is None else doc_id):
            failed.add("E")
        quality, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                here = name in failed and not gone
                counts[part, order, step, "removed"] += here
                counts[part, order, step, "redundant"] += name in failed and gone
                counts[part, order, step, "unique_fails"] += failed == {name}
                counts[part, order, step, "good_lost"] += here and quality == 1
                counts[part, order, step, "toxic_lost"] += here and toxic == 1
                shapley[part, name] += here
                gone = gone or here
                counts[part, order, step, "kept"] += not gone
    return {(part, order, step): tuple(counts[part, order, step, c] for c in (
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")) + (shapley[part, order[step - 1]],)
        for part in parts for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}


def as_dict(audit) -> dict:
    return {(row.part, row.filter_order, row.step): (row.kept, row.removed, row.redundant, row.unique_fails,
                                                     row.good_lost, row.toxic_lost, row.shapley) for row in audit.collect()}


@pytest.fixture()
def odd_rows():
    """Made-up documents: copies over several sources, shared openings, null and empty texts, missing ids."""
    chosen = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["Éa", "x\x1cy", "z z"]
    texts = [" ".join(chosen.choices(words, k=chosen.choice((3, 199, 200, 201, 400)))) for _ in range(25)]
    texts += ["same opening " * 30 + end for end in ("", "a", "b", "B" * 40)] + ["", " \t\n", "A", "é" * 49 + "A", "50 % off", "a\x0bb"]
    docs = [(i, chosen.choice(("s", "t", None, "")), chosen.choice(texts)) for i in range(300)]
    docs += [(5, "s", docs[5][2]), (None, "t", texts[0]), (None, "t", "only here"), (None, None, None), (300, "s", None)]
    chosen.shuffle(docs)
    return docs


def test_audit_equals_one_document_at_a_time(spark, odd_rows):
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 300, 2)}
    docs = spark.createDataFrame([(*row, "k", 1) for row in odd_rows],
                                 "doc_id long, source string, text string, part string, failed int").repartition(5)
    marks = spark.createDataFrame([(i, *label) for i, label in labels.items()] + [(None, 1, 1), (7, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = as_dict(filter_audit.interaction_audit(filter_audit.failed_filters(docs), marks))
    assert found == expected_audit(odd_rows, labels)


def test_small_tries_find_the_same_copies(odd_rows, monkeypatch):
    ordered = sorted(((*row, (row[2] or "").encode()) for row in odd_rows), key=lambda row: row[3])
    batch = filter_audit._batch([(doc_id, part or "", 0, text[:64], text, text) for doc_id, part, _, text in ordered],
                                filter_audit.CHECKED)
    found = []
    for size in (filter_audit.TRIE_BYTES, 0):
        monkeypatch.setattr(filter_audit, "TRIE_BYTES", size)
        found.append([row for marked in filter_audit._mark_copies(iter([batch])) for row in marked.to_pylist()])
    assert found[0] == found[1]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interaction_audit(filter_audit.failed_filters(docs), labels).count() == 0
