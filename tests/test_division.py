"""Graphs by topic and graphs divided over loaders: nothing is lost, ids are gapless, parts are equal and fit together."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from conftest import iri
from rdfloom import jobs, vocab
from rdfloom.plans import division
from rdfloom.plans.graph import build_graph
from rdfloom.sources.dumps import load_dumps


def _lines(spark, folder):
    """The lines of a table's folder in the order of its parts."""
    parts = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    return [line for name in parts for line in open(os.path.join(folder, name), encoding="utf-8").read().splitlines()]


def test_topic_graphs_equal_brute_force(spark, golden_dir, scratch):
    graph = build_graph(load_dumps(spark, golden_dir))
    # Ada has two topics, a row comes twice, and the rest has none.
    rows = [(iri("r:Ada"), "t:People"), (iri("r:Ada"), "t:Science"), (iri("r:Bach"), "t:People"), (iri("r:Bach"), "t:People")]
    others = [r.dbpedia for r in graph.pages.pages.frame.collect() if r.dbpedia not in {x for x, _ in rows}]
    topics = spark.createDataFrame(rows + [(page, None) for page in others], "dbpedia string, topic string")
    got = division.split_by_topic(graph, topics, f"{scratch}/topics").collect()

    edges, order = graph.edges().collect(), (vocab.PAGE, vocab.CATEGORY, vocab.ONTOLOGY)
    want = Counter()
    for topic in ("t:People", "t:Science", None):
        pages = {(0, r.dbpedia) for r in topics.collect() if r.topic == topic}
        above = {(order.index(e.start_label), e.start_dbpedia) for e in edges if e.start_label != vocab.PAGE and (0, e.end_dbpedia) in pages and e.end_label == vocab.PAGE}
        ids = {node: i for i, node in enumerate(sorted(pages | above))}
        for e in edges:
            start, end = (order.index(e.start_label), e.start_dbpedia), (order.index(e.end_label), e.end_dbpedia)
            if start in ids and end in ids:
                want[topic, ids[start], ids[end], e.type, e.start_dbpedia, e.end_dbpedia] += 1
        place = f"{scratch}/topics/topic={topic.replace(':', '%3A') if topic else '__HIVE_DEFAULT_PARTITION__'}"
        header, *nodes = _lines(spark, f"{place}/table=pagenodes")
        assert header == vocab.PAGE_NODES_HEADER
        assert sorted(int(line.split("\t")[1]) for line in nodes) == list(range(len(pages)))
        header, *rels = _lines(spark, f"{place}/table=categoryrels")
        assert header == vocab.RELS_HEADER
        assert len(rels) == sum(n for row, n in want.items() if row[0] == topic and row[3] == vocab.HAS_CATEGORY)
    assert Counter(map(tuple, got)) == want
    assert len(os.listdir(f"{scratch}/topics/topic=t%3AScience")) == 6


def test_planted_groups_are_kept_together(spark):
    rng = np.random.default_rng(11)
    group = rng.permutation(np.arange(160) % 4)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 160, (12000, 2)) if group[a] == group[b] or rng.random() < 0.03]
    ids = spark.range(163)  # the last three have no links
    parts = {r.id: r.part for r in division.divide_nodes(ids, spark.createDataFrame(links, "start long, end long"), 4).collect()}
    sizes = Counter(parts.values())
    assert len(parts) == 163 and max(sizes.values()) - min(sizes.values()) <= 1
    cut = sum(parts[a] != parts[b] for a, b in links)
    assert cut < 0.6 * sum(a % 4 != b % 4 for a, b in links)


def test_standing_comes_from_counts_without_looking_at_links(spark):
    counts = spark.createDataFrame([(1, 0, 2, 5, 1), (2, 1, 0, 4, 0), (3, 2, 0, 0, 0)], "id long, part int, to_0 long, to_1 long, to_2 long")
    got = {tuple(r) for r in division._standing(counts, 3).collect()}
    assert got == {(1, 0, 2, 1, 3), (2, 1, 4, None, None), (3, 2, 0, None, None)}


def test_nodes_without_links_are_dealt_out(spark):
    none = spark.createDataFrame([], "start long, end long")
    assert Counter(r.part for r in division.divide_nodes(spark.range(9), none, 8).collect()) == {0: 2, **dict.fromkeys(range(1, 8), 1)}
    assert division.divide_nodes(spark.range(0), none, 8).count() == 0


def test_loaders_get_every_node_and_relationship_once(spark, golden_dir, scratch):
    graph = build_graph(load_dumps(spark, golden_dir))
    placed = division.divide_graph(graph, f"{scratch}/loaders", loaders=3).collect()
    loader = {r.id: r.loader for r in placed}
    assert sorted(loader) == list(range(len(placed))) and set(loader.values()) <= {0, 1, 2}
    written = Counter()
    for where in ("inner", "between"):
        for number in range(3):
            place = f"{scratch}/loaders/{where}/loader={number}"
            assert len(os.listdir(place)) == (6 if where == "inner" else 3)
            for table in ("pagerels", "categoryrels", "ontologyrels"):
                header, *lines = _lines(spark, f"{place}/table={table}")
                assert header == vocab.RELS_HEADER
                for start, end, kind in (line.split("\t") for line in lines):
                    assert loader[int(start)] == number and (loader[int(end)] == number) == (where == "inner")
                    written[int(start), int(end), kind] += 1
    assert written == Counter((e.start, e.end, e.type) for e in graph.edges().collect())


def test_topic_graphs_of_the_tables_have_no_dangling_ends(spark, data_dir):
    rels = jobs.split_by_topic(spark, f"{data_dir}/sf0.001").toPandas()
    for _, part in rels.groupby("topic", dropna=False):
        named = {**dict(zip(part["start"], part["start_dbpedia"])), **dict(zip(part["end"], part["end_dbpedia"]))}
        assert all(named[i] == name for i, name in zip(part["start"], part["start_dbpedia"])) and min(named) >= 0
