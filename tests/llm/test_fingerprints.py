from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tunelake.llm import fingerprints
from tunelake.llm.components import connected_components
from tunelake.llm.fingerprints import close_links, near_duplicates, simhash


def by_definition(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = lower.encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(nodes, links):
    """Smallest member of each node's group."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in out:
                out[node] = start
                stack += near[node]
    return out


def test_groups_match_all_pairs(documents):
    rows = {r.doc_id: r.text for r in documents.collect()}
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    prints = {i: by_definition(t) for i, t in rows.items()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == grouped(prints, links)


def test_full_buckets_give_the_same_groups(spark, monkeypatch):
    """Families of close values, with buckets both paired up and met half-way."""
    random = np.random.default_rng(5)
    seeds = random.integers(-(2**63), 2**63 - 1, 6)
    values = {int(s) for s in seeds}
    for s in seeds[:3]:
        for _ in range(150):
            flip = sum(1 << int(b) for b in random.choice(63, int(random.integers(1, 5)), replace=False))
            values.add(int(s) ^ flip)
    unsigned = lambda x: x % 2**64
    want = grouped(values, [(a, b) for a, b in combinations(values, 2) if (unsigned(a) ^ unsigned(b)).bit_count() <= 2])
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for limit in (1, 10, 10_000):
        monkeypatch.setattr(fingerprints, "PAIRED_BUCKET", limit)
        groups = {r.node: r.component for r in connected_components(close_links(frame)).collect()}
        assert {v: groups.get(v, v) for v in values} == want


def test_long_path_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.doc_id == 5} == {3}
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {7}
    assert near_duplicates(no_docs).count() == 0
    assert simhash(b"") == 0 and simhash(b"One") == simhash(b" one\n")
