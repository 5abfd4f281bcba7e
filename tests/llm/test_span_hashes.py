"""Span hashes and fingerprints against comparing characters."""

import hashlib
import random

from starmart.llm.span_hashes import PrefixHashes, common_extension, compare_versions, fingerprint, likeness
from tests.llm.conftest import prose


def test_spans_and_extensions_equal_comparing_characters():
    draw = random.Random(2)
    a, b = ("".join(draw.choices("aé𝒳", k=200)) for _ in range(2))
    b = b[:50] + a[20:120] + b[50:]
    x, y = PrefixHashes(a), PrefixHashes(b)
    for _ in range(300):
        i, j, n = draw.randrange(180), draw.randrange(280), draw.randrange(20)
        assert (x.span(i, i + n) == y.span(j, j + n)) == (a[i:i + n] == b[j:j + n])
        shared = next((k for k in range(200) if a[i + k:i + k + 1] != b[j + k:j + k + 1] or i + k >= len(a)), 0)
        assert common_extension(x, i, y, j) == shared
    assert common_extension(x, 20, y, 50) >= 100


def test_likeness_follows_the_shared_ends():
    text = prose(1, 500)
    third = len(text) // 3
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert 0.55 < likeness(fingerprint(text), fingerprint(text[:-third] + prose(2, 500)[:third])) < 0.7
    assert 0.8 < likeness(fingerprint(text), fingerprint(text[:100] + "changed" + text[107:])) < 1
    assert likeness(fingerprint(text), fingerprint(prose(5, 500))) < 0.1
    assert likeness(fingerprint(""), fingerprint("a")) == 0 and fingerprint("") == fingerprint("")


def test_likeness_finds_an_equal_middle():
    draw = random.Random(5)
    # Random letters, made up for the test.
    a, b, c = ("".join(draw.choices("abcdefgh ", k=n)) for n in (6000, 450, 700))
    assert 0.6 < likeness(fingerprint(b + a + c), fingerprint(c + a + b[:200])) < 0.9
    assert likeness(fingerprint("a" * 5000), fingerprint("b" * 5000)) == 0
    assert len(fingerprint("a" * 100_000)) < 3000


def test_versions_of_odd_documents(odd_documents, no_documents):
    versions = odd_documents.selectExpr("doc_id", "text", "reverse(text) AS edited",
                                          "CASE WHEN doc_id > 0 THEN coalesce(text, '') END AS next_text", "key")
    found = compare_versions(versions).collect()
    assert len(found) == versions.count()
    texts = {row.doc_id: row.text or "" for row in odd_documents.collect()}
    for row in found:
        assert row.n_chars == len(texts[row.doc_id])
        assert row.edited_sha256 == hashlib.sha256(texts[row.doc_id][::-1].encode()).hexdigest()
        assert row.near_next == (None if row.doc_id in (0, None) else 1)
    assert compare_versions(no_documents.selectExpr("doc_id", "text", "text AS edited", "text AS next_text")).count() == 0
