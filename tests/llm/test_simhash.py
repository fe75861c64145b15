"""Near-copy groups against brute force over all pairs, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from prepkit.llm import simhash
from prepkit.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, links):
    """Smallest reachable member of every value, by repeated relaxation."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


@pytest.mark.parametrize("text", ["", " \t\n", "One", "a B c", "a b c d", "a b c d e a b c d e", "É é x\x1cy z  w\vq"])
def test_fingerprint_of_short_and_odd_texts(text):
    assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text)


def test_links_join_exactly_the_near_fingerprints(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0]
    for centre in prints[:12]:
        for _ in range(25):
            prints.append(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    expected = plain_groups(prints, near)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == expected


def test_crowded_regions_are_split(monkeypatch):
    rng = np.random.default_rng(5)
    crowd = np.unique(np.array([sum(1 << int(b) for b in rng.choice(64, 2, replace=False)) for _ in range(300)], np.uint64))
    whole = list(simhash._collisions(crowd, np.arange(len(crowd)), np.full(len(crowd), 2), 64))
    monkeypatch.setattr(simhash, "VARIANT_BLOCK", 5000)
    roots = []
    for pairs in (whole, simhash._collisions(crowd, np.arange(len(crowd)), np.full(len(crowd), 2), 64)):
        root = np.arange(len(crowd))
        for a, b in pairs:
            assert (np.bitwise_count(crowd[a] ^ crowd[b]) <= 4).all()
            root = simhash._union(root, a, b)
        roots.append(root)
    assert (roots[0] == roots[1]).all() and (roots[0] == 0).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(1001, 1000)], "high bigint, low bigint")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 1001: 1000}


def test_documents_group_with_their_copies(documents):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    text = " ".join(words)
    near = " ".join(words[:200] + ["changed"] + words[201:])
    other = " ".join(reversed(words))
    rows = [(7, text), (5, text.upper()), (6, near), (8, other), (1, None), (2, ""), (3, " \n"), (8, other), (None, text)]
    docs = documents(rows).withColumn("fingerprint", F.lit("clash")).withColumn("component_id", F.lit(1))
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=str)
    near_bits = (plain_fingerprint(text) ^ plain_fingerprint(near)).bit_count()
    assert near_bits <= 4
    assert got == sorted([(7, 5), (5, 5), (6, 5), (8, 8), (8, 8), (1, 1), (2, 1), (3, 1), (None, 5)], key=str)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 8]


def test_near_copies_of_rows_that_share_an_id_or_have_none(documents):
    rng = random.Random(3)
    first, second, third = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300)) for _ in range(3))
    rows = [(1, first), (2, second), (2, f"{first} "), (3, second), (None, second), (None, third), (None, third), (None, f" {third}")]
    docs = documents(rows).withColumn("a.b", F.lit(1))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text.strip()) for r in kept.collect()), key=str) == sorted([(1, first), (2, second), (None, third)], key=str)


def test_empty_table(documents, spark):
    docs = documents(["x"]).filter("false")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0
