"""Member lists: whole lists per key, their inverse, and the bounded chunked form."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from rdfloom import jobs
from rdfloom.operators.group import flatten_members, group_members, member_chunks


def _pairs(spark):
    rng = random.Random(3)
    # One category holds a third of all pairs, as a catch-all category would; names made up for the test.
    rows = [("Category:Hot", f"m{rng.randint(0, 4000):05d}") for _ in range(3000)]
    rows += [(f"Category:C{rng.randint(0, 60)}", f"m{rng.randint(0, 4000):05d}") for _ in range(6000)]
    rows += [("Category:Hot", "m00001")] * 5 + [("Category:Ünï", "é"), ("Category:Ünï", "e")]
    return rows, spark.createDataFrame(rows, "category string, member string")


def _byte_sorted(values):
    return sorted(values, key=lambda v: v.encode("utf-8"))


def test_group_and_flatten_round_trip(spark):
    rows, pairs = _pairs(spark)
    groups = group_members(pairs, "category", "member", "members", "n_members")
    by_key = {r["category"]: (r["members"], r["n_members"]) for r in groups.collect()}
    want = defaultdict(list)
    for k, m in rows:
        want[k].append(m)
    assert by_key == {k: (_byte_sorted(v), len(v)) for k, v in want.items()}
    back = flatten_members(groups, "category", "members", "member")
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_member_chunks_are_bounded_and_ordered(spark):
    rows, pairs = _pairs(spark)
    chunks = member_chunks(pairs.repartition(5), "category", "member", "members", chunk_rows=400).collect()
    assert all(len(r["members"]) <= 400 for r in chunks)
    joined = defaultdict(list)
    for r in sorted(chunks, key=lambda r: (r["category"], r["chunk"])):
        joined[r["category"]].extend(r["members"])
    want = defaultdict(list)
    for k, m in rows:
        want[k].append(m)
    assert dict(joined) == {k: _byte_sorted(v) for k, v in want.items()}
    numbers = defaultdict(list)
    for r in chunks:
        numbers[r["category"]].append(r["chunk"])
    assert all(sorted(v) == list(range(len(v))) for v in numbers.values())
    assert len(numbers["Category:Hot"]) >= 3005 // 400


def test_member_chunks_do_not_depend_on_the_partitions(spark):
    _, pairs = _pairs(spark)
    few, many = (
        {(r["category"], r["chunk"]): r["members"] for r in member_chunks(pairs.repartition(n), "category", "member", "members", chunk_rows=400).collect()}
        for n in (3, 8)
    )
    assert few == many
    last = {k: max(c for key, c in few if key == k) for k, _ in few}
    assert all(len(v) == 400 for (k, c), v in few.items() if c < last[k])


def test_member_chunks_with_many_copies_of_one_pair(spark):
    # A third of all pairs are copies of one pair; names made up for the test.
    rows = [("Category:Copy", "m1")] * 3000 + [("Category:Copy", "m0"), ("Category:Copy", "m2")]
    rows += [(f"Category:C{i % 7}", f"m{i}") for i in range(6000)]
    pairs = spark.createDataFrame(rows, "category string, member string").repartition(6)
    chunks = member_chunks(pairs, "category", "member", "members", chunk_rows=500).collect()
    assert all(len(r["members"]) <= 500 for r in chunks)
    joined = defaultdict(list)
    for r in sorted(chunks, key=lambda r: (r["category"], r["chunk"])):
        joined[r["category"]].extend(r["members"])
    assert joined["Category:Copy"] == ["m0"] + ["m1"] * 3000 + ["m2"]
    assert sum(len(v) for v in joined.values()) == len(rows)


def test_category_chunks_on_the_dumps_join_back_to_whole_lists(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    whole = {r["category"]: r["members"] for r in jobs.group_members(spark, folder).collect()}
    chunks = jobs.category_member_chunks(spark, folder).collect()
    joined = defaultdict(list)
    for r in sorted(chunks, key=lambda r: (r["category"], r["chunk"])):
        joined[r["category"]].extend(r["members"])
    assert dict(joined) == whole


def test_class_chunks_on_the_dumps_join_back_to_whole_lists(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    whole = {r["class"]: r["instances"] for r in jobs.class_instance_lists(spark, folder).collect()}
    chunks = jobs.class_instance_chunks(spark, folder).collect()
    joined = defaultdict(list)
    for r in sorted(chunks, key=lambda r: (r["class"], r["chunk"])):
        joined[r["class"]].extend(r["instances"])
    assert dict(joined) == whole
