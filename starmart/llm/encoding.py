"""Token ids of texts, by the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

from tokenizers import Tokenizer

# Parts of texts remembered by one worker process; beyond that it starts afresh.
REMEMBERED_PARTS = 900_000
# Characters encoded together, which bounds the memory of a step.
STEP_CHARS = 4_000_000

# A space that follows no white space. Byte-level splitting always begins a new
# piece there, so the parts between such spaces can be encoded one by one.
PART_BORDER = re.compile(r" (?<!\s )")
LETTERS_OR_NOT = re.compile(r"[^\W\d_]+|[\W\d_]+")
# Of several white-space characters before a letter, the last is a piece of its own.
# Splitting does not take U+001C to U+001F for white space.
SPACE_BEFORE_LETTER = re.compile(r"(?<=[^\S\x1c-\x1f])[^\S\x1c-\x1f]\Z")

# Byte-level models write each byte as a printable character: printable Latin-1
# characters as themselves, the other bytes in order from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(_OTHERS)}

SPACE = chr(BYTE_LETTERS[0x20])

_encoders: dict[int, "TextEncoder"] = {}


def tokenizer_model(path: str | None = None) -> str:
    """The tokenizer file's content, to be sent to the executors.  Without a
    path: ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def encoder(model: str) -> "TextEncoder":
    """This process's encoder of a model; made once, then reused by later tasks."""
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = TextEncoder(model)
    return _encoders[key]


class Remembered(dict):
    """A dictionary that computes what it does not hold yet."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str):
        found = self[key] = self.compute(key)
        return found


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Words repeat far more often than texts, so the ids of space-separated parts
    are remembered.  This applies to byte-level models without a normalizer;
    with any other model whole texts are encoded, and so are texts that contain
    one of the model's added tokens, which has an id of its own.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model)
        parts = json.loads(model)
        self.added = [token["content"] for token in parts.get("added_tokens") or []]
        split = parts.get("pre_tokenizer") or {}
        self.by_part = (parts.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.between_words = Remembered(lambda signs: self._ids([signs])[0])
        self.before_letters = Remembered(self._signs)
        # None marks a part after which a space is no border.
        self.after_space = Remembered(self._part)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(x.ids)}I", *x.ids) for x in found]

    def _word(self, word: str, before: str = "") -> bytes:
        """The ids of letters, which splitting leaves whole with a space before them."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        tokens = self.tokenizer.model.tokenize(before + word)
        return struct.pack(f"<{len(tokens)}I", *[x.id for x in tokens])

    def _signs(self, signs: str) -> bytes:
        """The ids of characters between words that a letter follows."""
        last = SPACE_BEFORE_LETTER.search(signs)
        border = last.start() if last else len(signs)
        return b"".join(self.between_words[piece] for piece in (signs[:border], signs[border:]) if piece)

    def _part(self, part: str) -> bytes | None:
        """The ids of a part after a space.  Letters and other characters never
        share a piece, except after an apostrophe."""
        if part.isalpha():
            return self._word(part, SPACE)
        if not part or part[-1].isspace():
            return None
        if part[:-1].isalpha():
            return self.after_space[part[:-1]] + self.between_words[part[-1]]
        runs = LETTERS_OR_NOT.findall(part)
        if "'" in part or not all(run.isalpha() for run in runs[not part[0].isalpha()::2]):
            return self._ids([" " + part])[0]
        ids = []
        if runs[0].isalpha():
            ids.append(self.after_space[runs.pop(0)])
        else:
            runs[0] = " " + runs[0]
        for i, run in enumerate(runs, 1):
            signs = self.before_letters if i < len(runs) else self.between_words
            ids.append(self._word(run) if run.isalpha() else signs[run])
        return b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_part:
            return self._ids(texts)
        for known in (self.after_space, self.between_words, self.before_letters):
            if len(known) > REMEMBERED_PARTS:
                known.clear()
        split = [text.split(" ") for text in texts]
        ids_after_space, found = self.after_space.__getitem__, []
        for text, parts, head_ids in zip(texts, split, self._ids([parts[0] for parts in split])):
            head = parts[0]
            if any(token in text for token in self.added):
                found += self._ids([text])
                continue
            try:
                if head[-1:].isspace() or not head and len(parts) > 1:
                    raise TypeError
                found.append(head_ids + b"".join(map(ids_after_space, parts[1:])))
            except TypeError:
                found.append(b"".join(self._ids(self._bordered(text))))
        return found

    @staticmethod
    def _bordered(text: str) -> list[str]:
        head, *tail = PART_BORDER.split(text)
        return [head, *(" " + part for part in tail)]

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn, a bounded number of characters at a time."""
        step, size = [], 0
        for text in texts:
            step.append(text)
            size += len(text)
            if size >= STEP_CHARS:
                yield from self.encode(step)
                step, size = [], 0
        yield from self.encode(step)
