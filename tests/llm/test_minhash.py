"""Near duplicates by MinHash against brute force; the texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from rdfloom.llm import minhash

SCHEMA = "doc_id long, text string, node string, set int, root int"


def _texts() -> list[str | None]:
    rng = random.Random(8)
    texts = [None, None, "", " \t", "one", "One", "one two", "two one", "a b c d", "a b c d e", "é É", "é é"]
    for size in (30, 90, 300, 6000):
        base = [str(rng.randrange(5000)) for _ in range(size)]
        for changes in [0, 0, 1, 1, 2, 2, 3, 3, 5, 8, 12] * 3:  # a family whose members are linked to some others only
            words = list(base)
            for _ in range(changes * size // 300 + (changes > 0)):
                words[rng.randrange(size)] = str(rng.randrange(5000))
            texts.append("  ".join(words))
    return texts


def _components(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    near = [[j for j in range(len(sets)) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])] for i in range(len(sets))]
    found = []
    for i in range(len(sets)):
        seen, reach = {i}, [i]
        while reach:
            new = set(near[reach.pop()]) - seen
            seen |= new
            reach += new
        found.append((len(sets[i]), min(seen)))
    return found


@pytest.mark.parametrize("limits", [{}, {"group_limit": 3, "block_shingles": 2000}])
def test_components_equal_brute_force(spark, limits):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, **limits).collect()}
    assert [got[i] for i in range(len(texts))] == _components(texts)


def test_repeated_rows_missing_keys_and_empty_tables(spark):
    rows = [(5, "a b c d e f", None, None, None)] * 2 + [(None, "a b c d e f", None, None, None), (None, None, None, None, None)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 2, 5), (5, 2, 5), (5, 2, 5)]
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
