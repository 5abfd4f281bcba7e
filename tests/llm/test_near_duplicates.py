"""Similarity hashes and the groups they form, against direct computation."""

import numpy as np
import xxhash

from starmart.llm import simhash
from starmart.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    group = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min(group[b] for b in nodes if linked(a, b))
            if low < group[a]:
                group[a], changed = low, True
    return group


def test_groups_of_odd_documents(odd_documents):
    rows = [row for row in odd_documents.collect() if row.doc_id is not None]
    prints = {row.doc_id: plain_fingerprint(row.text) for row in rows}
    groups = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", groups[row.doc_id])


def test_no_documents(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0


def test_vantage_points_lose_no_link(spark):
    random = np.random.default_rng(5)
    centres = random.integers(0, 2**63, 900, dtype=np.uint64)
    near = centres[:300] ^ (np.uint64(1) << random.integers(0, 64, 300).astype(np.uint64))
    chain = near[:100] ^ (np.uint64(1) << random.integers(0, 64, 100).astype(np.uint64)) ^ np.uint64(1)
    crowd = np.array([centres[0] ^ np.uint64(x) for x in range(700)])
    bits = np.unique(np.concatenate([centres, near, chain, crowd]))
    table = spark.createDataFrame([(int(b), i) for i, b in enumerate(bits.view(np.int64))], "bits long, doc_id long")
    simhash.SHARD_FINGERPRINTS, before = 200, simhash.SHARD_FINGERPRINTS
    try:
        links = simhash.fingerprint_links(table, 2).collect()
    finally:
        simhash.SHARD_FINGERPRINTS = before
    group = np.arange(len(bits))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for link in links:
        group[max(root(link.a), root(link.b))] = min(root(link.a), root(link.b))
    found = [root(x) for x in range(len(bits))]
    labels = simhash.lowest_linked(bits, 2)
    assert [int(x) for x in labels] == found


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 140)] + [(200, 200), (139, 300), (300, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}, 300: 100}
