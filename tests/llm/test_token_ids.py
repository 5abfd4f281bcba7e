"""Packing and token files against direct encoding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing, token_files
from starmart.llm.encoding import TextEncoder, tokenizer_model


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoding_by_parts_equals_whole_texts(plain_ids):
    texts = ["", " ", "  a b", "a  b", " a\n b \n", "x  y. z.. l'eau don't ½ a² b3.", "'s l'eau", "a'so b", "foo_bar 12ab",
             "\x1c a", "a  b", "a.\nB %%%c", "İ ſ É! 中文 字。", "tab\t end "]
    encoder = TextEncoder(tokenizer_model())
    for _ in range(2):
        assert list(encoder.encode_all(texts)) == [as_bytes(plain_ids(text)) for text in texts]


def test_paragraphs_are_encoded_as_a_whole_text_is(plain_ids):
    texts = ["First line.\n\nSecond line", "a \n\nb", "a\n\n\nb\n\n1", "x.\r\n\r\nY z", "a\t\tb \t c", "\n\na\n \nb",
             "one\n\n'two'\n\n— three", "a.\u00a0\u00a0b", "a \x1c\nb", "end \n\n"]
    assert list(TextEncoder(tokenizer_model()).encode_all(texts)) == [as_bytes(plain_ids(text)) for text in texts]


def test_random_mixtures_of_words_and_white_space(plain_ids):
    signs = [*"  \n\n\t\r.,;!?'-_\"(1aZé½²ß中я", "\u00a0", "\u3000", "\x1c", "\x85", "word", "The", "'s", "'ll", "12", "...", "  ",
             "\n\n", "\r\n", "🙂", "e\u0301", "<|endoftext|>"]
    random = np.random.default_rng(3)
    texts = ["".join(signs[i] for i in random.integers(0, len(signs), random.integers(1, 14))) for _ in range(60_000)]
    found = TextEncoder(tokenizer_model()).encode_all(texts)
    assert [text for text, ids in zip(texts, found) if ids != as_bytes(plain_ids(text))] == []


def test_every_id_is_packed_once(odd_documents, plain_ids):
    pieces = packing.pack_documents(odd_documents, window=64).collect()
    expected = sorted(as_bytes(plain_ids(row.text) + [1]) for row in odd_documents.collect())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.token_ids) == 4 * p.length
    together = b"".join(bytes(p.token_ids) for _, own in sorted(by_doc.items(), key=str) for p in own)
    assert len(together) == sum(map(len, expected))
    single = [own for own in by_doc.values() if sum(p.length for p in own) == own[0].doc_tokens]
    for own in single:
        assert b"".join(bytes(p.token_ids) for p in sorted(own, key=lambda p: p.start)) in expected
    for own in by_sequence.values():
        ends = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == ends
            ends += p.length
        assert ends <= 64
    spare = sum(64 - sum(p.length for p in own) for own in by_sequence.values())
    assert spare < 64 * odd_documents.rdd.getNumPartitions()


@pytest.mark.parametrize("lengths, room", [([5, 5, 3], 10), ([7, 6, 2], 10), ([9, 4, 4, 4], 12), ([11], 10), ([], 3),
                                           ([3] * 9 + [7, 7], 25)])
def test_fill_is_the_closest_possible(lengths, room):
    waiting = {n: [None] * lengths.count(n) for n in lengths}
    fill = packing.closest_fill(waiting, sorted(waiting), room)
    sums = {0}
    for length in lengths:
        sums |= {x + length for x in sums}
    assert all(times <= len(waiting[length]) for length, times in fill.items())
    assert sum(length * times for length, times in fill.items()) == max(x for x in sums if x <= room)


def test_token_files_give_back_every_document(spark, odd_documents, plain_ids, scratch_dir):
    token_files.write_token_files(odd_documents, f"{scratch_dir}/ids")
    found = sorted(token_files.read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda row: row.start)
    rows = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    assert len(found) == len(rows)
    for got, row in zip(found, rows):
        ids = as_bytes(plain_ids(row.text) + [0])
        assert (got.doc_id, got.start, got.n_tokens, bytes(got.ids)) == (row.doc_id, start, len(ids) // 4, ids)
        start += got.n_tokens


def test_any_id_is_read_without_the_others():
    random = np.random.default_rng(7)
    ids = (random.integers(0, 2**32, 3000, dtype=np.uint64) >> random.integers(0, 32, 3000).astype(np.uint64)).astype("u4")
    levels = token_files.Levels(token_files.encode_levels(ids))
    at = random.integers(0, 3000, 500)
    assert (levels.at(at) == ids[at]).all()
    for start, stop in ((0, 3000), (511, 513), (64, 64), (2999, 3000)):
        assert (levels.span(start, stop) == ids[start:stop]).all()


def test_no_documents(spark, no_documents, scratch_dir):
    assert packing.pack_documents(no_documents).count() == 0
    token_files.write_token_files(no_documents, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_checksums(odd_documents, plain_ids):
    found = {row.doc_id: row for row in packing.piece_table(odd_documents).where("doc_id = 7").collect()}
    assert found[7].ids_crc32 == zlib.crc32(as_bytes(plain_ids("a") + [1]))
