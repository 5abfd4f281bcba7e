"""Encoding by prefixes against the tiktoken library."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from starmart.llm import prefix_tokens
from starmart.llm.prefix_tokens import EncodedText, vocabulary, vocabulary_ranks

# Made-up parts of texts with every kind of border.
PARTS = [*"  \n\n\t\r.,;!?'-_\"(1aZé½²ß中я", " ", "　", "\x1c", "\x85", "word", "The", "'s", "'ll", "12", "...",
         "\n\n", "🙂", "é", "<|endoftext|>", "aaaa", "ionation"]


@pytest.fixture(scope="module")
def expected():
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary_ranks().splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=prefix_tokens.PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary


def ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<i4").tolist()


def test_texts_stay_encoded_through_appends_and_edits(expected):
    chosen = random.Random(1)
    for _ in range(3000):
        text = "".join(chosen.choices(PARTS, k=chosen.randint(0, 12)))
        encoded = EncodedText(vocabulary(vocabulary_ranks()))
        encoded.append(text)
        assert ids(encoded.ids()) == expected(text)
        for _ in range(3):
            start = chosen.randint(0, len(text))
            stop, new = chosen.randint(start, len(text)), "".join(chosen.choices(PARTS, k=chosen.randint(0, 3)))
            text = text[:start] + new + text[stop:]
            encoded.replace(start, stop, new)
            assert (ids(encoded.ids()), encoded.length) == (expected(text), len(text))


def test_a_longer_string_keeps_the_last_tokens_of_its_prefixes():
    tokens, known = vocabulary(vocabulary_ranks()), {0: b""}
    for end in range(1, 12):
        tokens.last_token(b"antidisesta", end, known)
    longer, anew = b"antidisestablishmentarianism", {0: b""}
    for end in range(1, len(longer) + 1):
        assert tokens.last_token(longer, end, known) == tokens.last_token(longer, end, anew) == tokens.joined(longer[:end])[-1]


def test_long_pieces_and_texts_in_steps(expected, monkeypatch):
    monkeypatch.setattr(prefix_tokens, "STEP_CHARS", 7)
    chosen = random.Random(2)
    texts = ["".join(chosen.choices("abcdeé", k=5000)), "a" * 3000, " " * 500, "word " * 300]
    for text in texts:
        assert ids(vocabulary(vocabulary_ranks()).encode(text)) == expected(text)


def test_documents_are_encoded_and_decoded(odd_documents, no_documents, expected):
    found = sorted(map(tuple, prefix_tokens.encode_documents(odd_documents).collect()), key=str)
    rows = [(row.doc_id, expected(row.text or ""), bytearray((row.text or "").encode())) for row in odd_documents.collect()]
    assert found == sorted(rows, key=str)
    assert prefix_tokens.encode_documents(no_documents).count() == 0


def test_digests(spark, data_dir, expected):
    source = f"{data_dir}/sf0.001"
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{source}/documents.parquet").collect()}
    found = prefix_tokens.encoded_documents(spark, source).collect()
    assert len(found) == len(texts)
    for row in found:
        numbers = expected(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(numbers), hashlib.sha256(" ".join(map(str, numbers)).encode()).hexdigest(),
            hashlib.sha256(texts[row.doc_id].encode()).hexdigest())
