"""Scores against a dictionary-based model and a plain word model."""

import math
import random
import zlib
from collections import Counter, defaultdict

from starmart.llm import language_model as lm


def plain_score(text, counts, order):
    data, total = lm.BORDER * order + text + lm.BORDER, 0.0
    for i in range(order, len(data)):
        left_out = set()
        for length in range(order, -1, -1):
            seen = {s: n for s, n in counts[data[i - length:i]].items() if s not in left_out}
            if not seen:
                continue
            norm = sum(seen.values()) + len(seen)
            if data[i] in seen:
                total += math.log10(seen[data[i]] / norm)
                break
            total += math.log10(len(seen) / norm)
            left_out |= set(seen)
        else:
            total -= math.log10(256 - len(left_out))
    return total


def test_scores(odd_documents):
    rows = odd_documents.collect()
    held = {r.doc_id: r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows}
    lower = {r.doc_id: (r.text or "").encode().lower() for r in rows}
    counts, words = defaultdict(Counter), Counter()
    for row in rows:
        if not held[row.doc_id]:
            data = lm.BORDER * 3 + lower[row.doc_id] + lm.BORDER
            words.update([*lower[row.doc_id].split(), "end"])
            for i in range(3, len(data)):
                for length in range(4):
                    counts[data[i - length:i]][data[i]] += 1
    size = sum(words.values())
    found = lm.score_documents(odd_documents, order=3).collect()
    assert len(found) == len(rows) and any(r.held_out for r in found) and not all(r.held_out for r in found)
    for row in found:
        tokens = [*lower[row.doc_id].split(), "end"]
        base = sum(math.log10((words[t] + 1) / (size + len(words) + 1)) for t in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(tokens), size)
        assert row.n_known == sum(words[t] > 0 for t in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.score, plain_score(lower[row.doc_id], counts, 3), rel_tol=1e-4)


def test_every_context_counts_in_a_large_model(spark):
    draw = random.Random(4)
    # Random letters, made up for the test, hold about a million different strings.
    training = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=350_000))
    rows = [(0, training), (None, training[1000:1400]), (None, training[9000:9100] + "é")]
    scored = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted(row.score for row in scored if row.held_out)
    counts, data = defaultdict(Counter), lm.BORDER * 5 + training.encode() + lm.BORDER
    for i in range(5, len(data)):
        for length in range(6):
            counts[data[i - length:i]][data[i]] += 1
    expected = sorted(plain_score(text.encode(), counts, 5) for _, text in rows[1:])
    assert len(found) == 2 and all(math.isclose(a, b, rel_tol=1e-4) for a, b in zip(found, expected))


def test_scores_do_not_depend_on_chunks(odd_documents, monkeypatch):
    def scores():
        return sorted((str(r.doc_id), round(r.score, 3)) for r in lm.score_documents(odd_documents).collect())
    expected = scores()
    monkeypatch.setattr(lm, "CHUNK_BYTES", 1)
    monkeypatch.setattr(lm, "TRIE_STRINGS", 1)
    assert scores() == expected


def test_rare_words_are_looked_up(odd_documents, monkeypatch):
    expected = sorted(lm.score_documents(odd_documents, order=2).select("doc_id", "n_known", "n_tokens").collect(), key=str)
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 3)
    assert sorted(lm.score_documents(odd_documents, order=2).select("doc_id", "n_known", "n_tokens").collect(),
                  key=str) == expected


def test_no_documents(no_documents):
    assert lm.score_documents(no_documents).count() == 0
