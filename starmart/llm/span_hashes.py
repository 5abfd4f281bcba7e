"""Comparing texts by prefix polynomial hashes.

The hash of a prefix is the sum of its characters times rising powers of a base,
modulo a prime.  Two prefix hashes give that of the span between them, so any two
spans compare in one step, and the longest common extension of two places is
found by binary search.  A fingerprint keeps the hashes of a few prefixes and
suffixes, and of the prefixes up to places that the characters themselves choose,
so that equal stretches are found wherever they stand in the two texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two primes below 2^31 keep products within 64 bits and together give 62 bits.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 998_244_353)
# A fingerprint has up to this many prefixes and as many suffixes.
GRID = 32
# A place is chosen by so many characters before it.
WINDOW = 16
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# The largest prime below 2^32.
SHORT_PRIME = 4_294_967_291
PLACE = np.dtype([("level", "u1"), ("at", ">u4"), ("sum", ">u4")])

# By which a span's hash loses its place: the inverses of the bases.
UNDO = tuple(pow(base, -1, prime) for base, prime in zip(BASES, PRIMES))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, prime: int, count: int) -> np.ndarray:
    """The first powers of a base; kept, and doubled when more are needed."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < count:
        factor = np.uint64(pow(base, len(known), prime))
        known = np.concatenate([known, known * factor % np.uint64(prime)])
    _powers[base] = known
    return known[:count]


class PrefixHashes:
    """The prefix hashes of one text, for comparing its spans with those of others."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = []
        for base, prime in zip(BASES, PRIMES):
            terms = codes * powers(base, prime, self.size) % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime)]))

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A hash of each span that depends on its characters only."""
        found = []
        for undo, prime, sums in zip(UNDO, PRIMES, self.sums):
            found.append((sums[stops] + np.uint64(prime) - sums[starts]) % np.uint64(prime)
                         * powers(undo, prime, self.size + 1)[starts] % np.uint64(prime))
        return found[0] << np.uint64(31) | found[1]

    def span(self, start: int, stop: int) -> int:
        return int(self.spans(np.array([start]), np.array([stop]))[0])

    def prefixes(self, stops: np.ndarray) -> np.ndarray:
        return self.sums[0][stops] << np.uint64(31) | self.sums[1][stops]


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters from ``i`` in one text equal those from ``j`` in another."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def grid_step(size: int) -> int:
    """The distance of a fingerprint's prefixes: a power of two, so that those of
    texts of different sizes meet."""
    return 1 << max(0, (-(-size // GRID) - 1).bit_length()) if size else 1


def places(hashes: PrefixHashes) -> np.ndarray:
    """Where to cut a text into pieces, its start and end included.

    The characters before a place give its level; those of a lower level than
    the distance wanted are left out, and so are all but the first of a crowd.
    """
    step = max(grid_step(hashes.size), WINDOW)
    stops = np.arange(WINDOW, hashes.size)
    drawn = hashes.spans(stops - WINDOW, stops) * SPREAD >> np.uint64(32)
    chosen = np.flatnonzero(drawn & np.uint64(step - 1) == 0)
    chosen = chosen[np.diff(chosen, prepend=-step) > step // 2]
    drawn = drawn[chosen]
    found = np.zeros(len(chosen) + 2, PLACE)
    found["level"] = 255
    found["level"][1:-1] = np.bitwise_count((drawn & (~drawn + np.uint64(1))) - np.uint64(1))
    found["at"][1:-1], found["at"][-1] = stops[chosen], hashes.size
    found["sum"] = hashes.sums[0][found["at"]]
    return found


def pieces(cuts: str, step: int) -> Counter:
    """How often a text has each piece (size and hash) between places of a step's level."""
    found = np.frombuffer(bytes.fromhex(cuts), PLACE)
    found = found[found["level"] >= step.bit_length() - 1]
    at, sums, prime = found["at"].astype(np.int64), found["sum"].astype(np.uint64), np.uint64(PRIMES[0])
    hashes = (sums[1:] + prime - sums[:-1]) % prime * powers(UNDO[0], PRIMES[0], int(at[-1]) + 1)[at[:-1]] % prime
    return Counter(zip(np.diff(at).tolist(), hashes.tolist()))


def fingerprint(text: str) -> str:
    """``size-whole-prefixes-suffixes-places``, all in hex; equal for equal texts."""
    hashes = PrefixHashes(text)
    lengths = np.arange(1, hashes.size // grid_step(hashes.size) + 1) * grid_step(hashes.size)
    ends = np.full(len(lengths), hashes.size)
    short = [b"".join(int(x % SHORT_PRIME).to_bytes(4, "big") for x in found).hex()
             for found in (hashes.prefixes(lengths), hashes.spans(ends - lengths, ends))]
    return f"{hashes.size:x}-{int(hashes.prefixes(np.array([hashes.size]))[0]):016x}-{short[0]}-{short[1]}-{places(hashes).tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """The share of the longer text that both texts have in common, as far as their
    fingerprints tell; 1 for equal texts.  It is that of the common beginning and
    end or that of the common pieces, whichever is larger."""
    if a == b:
        return 1.0
    (size_a, _, *ends_a, cuts_a), (size_b, _, *ends_b, cuts_b) = a.split("-"), b.split("-")
    size_a, size_b = int(size_a, 16), int(size_b, 16)
    step_a, step_b = grid_step(size_a), grid_step(size_b)
    step, shared = max(step_a, step_b), 0
    for at_a, at_b in zip(ends_a, ends_b):
        every_a, every_b = step // step_a * 8, step // step_b * 8
        low, high = 0, min(size_a, size_b) // step
        while low < high:
            middle = (low + high + 1) // 2
            if at_a[middle * every_a - 8:middle * every_a] == at_b[middle * every_b - 8:middle * every_b]:
                low = middle
            else:
                high = middle - 1
        shared += low * step
    common = pieces(cuts_a, max(step, WINDOW)) & pieces(cuts_b, max(step, WINDOW))
    shared = max(shared, sum(size * times for (size, _), times in common.items()))
    return min(shared, size_a, size_b) / max(size_a, size_b)


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, edited, following = (batch[c].to_pylist() for c in ("text", "edited", "next_text"))
        # A successor's text is mostly that of another row, so each text is hashed once.
        prints = {text: fingerprint(text) for text in {*texts, *edited, *following} if text is not None}
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(x) for x in texts], pa.int64()),
             pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
             pa.array([prints[x] for x in texts], pa.string()), pa.array([prints[x] for x in edited], pa.string()),
             pa.array([likeness(prints[a], prints[b]) for a, b in zip(texts, edited)], pa.float64()),
             pa.array([None if b is None else likeness(prints[a], prints[b]) for a, b in zip(texts, following)],
                      pa.float64())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint documents and compare each with its edited text and its successor.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``next_text``.  A null text
    or edited text counts as empty; without a successor's text ``near_next`` is null.
    Nothing is shuffled.
    """
    filled = versions.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited")), "next_text")
    return filled.mapInArrow(_compare, COMPARED)
