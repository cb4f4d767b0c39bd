"""SimHash groups against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import xxhash

from shelfspark.llm import simhash
from shelfspark.llm.components import smallest_reachable


def plain_fingerprint(text, size=4):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(prints, threshold):
    group = {key: key for key in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= threshold and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {key: low if g == high else g for key, g in group.items()}
    return group


def test_fingerprints():
    for text in [None, "", " \n", "One", "one two THREE", "a b c d e f g", "x " * 40000, "Ä ä É é e", "a\xa0b c\x1cd e f g h"]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def test_fingerprints_within_the_threshold_share_an_anchor():
    rng = random.Random(3)
    for threshold in (1, 3, 4, 6):
        one = [rng.getrandbits(64) for _ in range(400)]
        other = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, threshold))) for x in one]
        found = []
        for prints in (one, other):
            row, anchor = simhash.anchors(np.array(prints, np.uint64), threshold)
            found.append([set(anchor[row == i].tolist()) for i in range(len(one))])
        assert all(a & b for a, b in zip(*found, strict=True))


def test_links_at_crowded_and_quiet_anchors():
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(6)]
    prints = np.array([rng.choice(base) ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(200)], np.uint64)
    anchor = np.sort(np.array([rng.choice([1, 1, 1, 2, 3]) for _ in prints]))
    by_crowding = [simhash.links_at_anchors(anchor, prints, 4, crowded) for crowded in (2, 64, 1000)]
    for at in set(anchor.tolist()):
        rows = np.flatnonzero(anchor == at)
        wanted = plain_groups({int(i): int(prints[i]) for i in rows}, 4)
        for root in by_crowding:
            assert {int(i): int(root[i]) for i in rows} == wanted


def test_groups_of_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [rng.choices(words, k=rng.randint(1, 400)) for _ in range(25)]
    for text in texts[:15]:
        near = list(text)
        near[rng.randrange(len(near))] = "changed"
        texts.append(near)
    docs = [(i * 3, " ".join(text)) for i, text in enumerate(texts)] + [(200, None), (201, ""), (202, docs_copy := "same " * 9), (203, docs_copy)]
    result = {row["doc_id"]: row for row in simhash.near_duplicates(
        spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, component string")).collect()}
    prints = {key: plain_fingerprint(text) for key, text in docs}
    assert {key: row["fingerprint"] for key, row in result.items()} == {key: f"{p:016x}" for key, p in prints.items()}
    assert {key: row["component_id"] for key, row in result.items()} == plain_groups(prints, 4)


def test_rows_without_a_key_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(docs).collect()
                  if r["doc_id"]) == [(5, 5), (5, 5)]
    assert [r["component_id"] for r in simhash.near_duplicates(docs).collect() if r["doc_id"] is None] == [None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 100), (100, 3)]
    found = {row["node"]: row["component"] for row in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {i: 3 for i in range(100, 140)}
