"""Id lookups give the same edges whether the dictionary is broadcast or shuffled, hot keys included."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

import pytest

from rdfloom import vocab
from rdfloom.operators.ids import assign_ids
from rdfloom.operators.lookup import resolve
from rdfloom.plans import edges as E
from rdfloom.plans.nodes import page_nodes
from rdfloom.sources.dumps import load_dumps


@pytest.fixture(params=["10m", "-1"])
def threshold(request, spark):
    """Dictionaries below this size are broadcast; -1 shuffles them all."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lookup_with_a_hot_key(spark, threshold):
    pages = [f"p{i:04d}" for i in range(300)]
    block = assign_ids(spark.createDataFrame([(p,) for p in pages], "dbpedia string"), "dbpedia")
    # One target takes a third of all links, as a hub page would.
    links = [(pages[i % 300], "p0007") for i in range(3000)]
    links += [(pages[i % 300], pages[(i * 7) % 300]) for i in range(6000)]
    links += [("red_link", "p0001"), ("p0002", "missing")]
    facts = spark.createDataFrame(links, "source string, target string")
    both = resolve(resolve(facts, "source", block, "start"), "target", block, "end")
    ids = {p: i for i, p in enumerate(pages)}
    want = Counter((ids[s], ids[t]) for s, t in links if s in ids and t in ids)
    assert Counter(tuple(r) for r in both.select("start", "end").collect()) == want


def test_left_lookup_keeps_unknown_rows(spark, threshold):
    block = assign_ids(spark.createDataFrame([("a",), ("b",)], "dbpedia string"), "dbpedia")
    facts = spark.createDataFrame([("a",), ("z",), ("b",), ("a",)], "k string")
    got = Counter(tuple(r) for r in resolve(facts, "k", block, "id", how="left").collect())
    assert got == Counter([("a", 0), ("a", 0), ("b", 1), ("z", None)])


def test_link_dump_is_parsed_once(spark, data_dir, threshold):
    dumps = load_dumps(spark, os.path.join(data_dir, "sf0.001"), vocab.DUMPS)
    pages = page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    edges = E.encode(E.link_candidates(dumps[vocab.PAGE_LINKS]), pages, pages)
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert ("SortMergeJoin" in plan) == (threshold == "-1")
    assert edges.count() > 0


def test_facts_are_not_sorted_for_a_large_dictionary(spark):
    block = assign_ids(spark.createDataFrame([("a",), ("b",)], "dbpedia string"), "dbpedia")
    facts = spark.createDataFrame([("a",), ("z",), ("b",), ("a",)], "k string")
    found = resolve(facts, "k", replace(block, count=10_000_000), "id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert Counter(tuple(r) for r in found.collect()) == Counter([("a", 0), ("a", 0), ("b", 1)])
