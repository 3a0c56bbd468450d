"""Near-duplicate groups against brute force over rows made up for the tests."""

import itertools
import random
from functools import partial

import numpy as np
import pytest
import xxhash

from turnstile.llm import blocks, embedding_dedup, simhash
from turnstile.llm.components import connected_components


def grouped(ids, linked):
    """Smallest reachable id of each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (None, 3), (7, 6)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    root = grouped([*range(41), *range(100, 160)], links[:40] + links[40:99])
    assert {r.node: r.component for r in found} == root
    assert len(found) == len(root)


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part_size", [4096, 3])
def test_simhash_groups_match_brute_force(spark, monkeypatch, part_size):
    monkeypatch.setattr(simhash, "dealt", partial(blocks.dealt, most=part_size))
    rng = random.Random(5)
    base = [[f"w{rng.randrange(4000)}" for _ in range(150)] for _ in range(12)]
    texts = [None, "", " \n\t", "Éa B", "éa b", "ÉA b", "word " * 70000]
    for words in base:
        for _ in range(9):
            near = list(words)
            for _ in range(rng.choice([0, 1, 1, 2])):
                near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, " \n\t", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == prints
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = grouped(prints, linked)
    assert {r.doc_id: r.component_id for r in got} == root
    assert len(got) == len(rows)
    assert 12 < len(set(root.values())) < len(root)


def test_simhash_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_vector_links_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)  # the small one splits buckets and large groups
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        centre = rng.standard_normal(16)
        for _ in range(12):
            near = centre + rng.standard_normal(16) * rng.choice([0.05, 0.12, 0.16])
            rows.append((len(rows), [float(np.float32(x)) for x in near], int(rng.integers(3))))
    rows += [(900 + k, rows[0][1], rows[0][2]) for k in range(5)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] + [1.0] * 15, 1),
           (1004, rows[0][1], None), (1005, [float("inf")] + [1.0] * 15, 1), (1006, [], 1), (1007, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    close = v @ v.T >= 0.98
    linked = [(rows[i][0], rows[j][0]) for i, j in itertools.combinations(range(len(rows)), 2) if close[i, j] and rows[i][2] == rows[j][2]]
    count = {r[0]: 0 for r in rows + odd}
    for a, b in linked:
        count[a] += 1
        count[b] += 1
    root = grouped(count, linked)
    assert {i: r.n_links for i, r in got.items()} == count
    assert {i: r.component_id for i, r in got.items()} == root
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_vector_links_of_an_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_more_rows_get_more_planes_and_tables():
    small, large = embedding_dedup.plan(5000, 0.98, 1e-5), embedding_dedup.plan(10**9, 0.98, 1e-5)
    assert small[0] == 8 and large[0] == 16 and small[1] < large[1] < 40
    for bits, tables, limit in (small, large):
        assert (1 - (1 - 0.0638) ** bits) ** tables < 1.1e-5 and limit < bits * tables / 3
