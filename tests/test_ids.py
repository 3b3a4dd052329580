"""Dense id assignment: ids follow byte order, have no gaps and ignore partitioning."""

from __future__ import annotations

import random

import pytest

from rdfloom.operators.ids import assign_ids


def _keys(n: int) -> list[str]:
    rng = random.Random(7)
    alphabet = "abcXYZ_%é日ÿ0"
    keys = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))) for _ in range(n)}
    return sorted(keys)


def _byte_order(keys):
    return sorted(keys, key=lambda k: k.encode("utf-8"))


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ids_follow_byte_order_for_any_partitioning(spark, partitions):
    keys = _keys(3000)
    shuffled = keys[:]
    random.Random(partitions).shuffle(shuffled)
    df = spark.createDataFrame([(k,) for k in shuffled], "iri string").repartition(partitions)
    block = assign_ids(df, "iri", partitions=partitions)
    got = {r["iri"]: r["id"] for r in block.frame.collect()}
    want = {k: i for i, k in enumerate(_byte_order(keys))}
    assert got == want
    assert block.count == len(keys)
    assert block.next_id == len(keys)


def test_offset_and_extra_columns(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "iri string, v int")
    block = assign_ids(df, "iri", offset=100)
    assert sorted(tuple(r) for r in block.frame.select("iri", "v", "id").collect()) == [
        ("a", 1, 100),
        ("b", 2, 101),
        ("c", 3, 102),
    ]
    assert (block.first_id, block.last_id, block.next_id) == (100, 102, 103)


def test_empty_block_passes_its_offset_on(spark):
    df = spark.createDataFrame([], "iri string")
    block = assign_ids(df, "iri", offset=42)
    assert block.frame.count() == 0
    assert block.count == 0
    assert block.next_id == 42
    assert block.last_id is None


def test_ids_are_stable_across_reads(spark):
    keys = _keys(2000)
    df = spark.createDataFrame([(k,) for k in keys], "iri string")
    frame = assign_ids(df, "iri").frame
    first = {r["iri"]: r["id"] for r in frame.collect()}
    second = {r["iri"]: r["id"] for r in frame.collect()}
    assert first == second
