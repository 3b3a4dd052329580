"""The whole import on a small hand-written set of dumps, against the expected graph."""

from __future__ import annotations

import os
from collections import Counter

from conftest import iri

from rdfloom import vocab
from rdfloom.plans.graph import build_graph, import_graph
from rdfloom.sources.dumps import load_dumps
from rdfloom.sources.graph_tsv import BLOCK_NODE_SCHEMA, PAGE_NODE_SCHEMA, REL_SCHEMA, read_graph_tsv

PAGE_NODES = [
    ("r:Ada", 0, "Page", "w:Ada", "Ada"),
    ("r:Bach", 1, "Page", "w:Bach", 'Bach \\"JS\\"'),
    ("r:C++", 2, "Page", "w:C++", "C  "),
    ("r:Named", 3, "Page", None, "Café"),
    ("r:Pure", 4, "Page", "w:Pure", None),
    ("r:Solo", 5, "Page", "w:Solo", None),
    ("r:Zug", 6, "Page", None, "Zug"),
]
PAGE_RELS = [(0, 1, "HAS_LINK"), (0, 1, "HAS_LINK"), (1, 1, "HAS_LINK"), (3, 2, "HAS_LINK")]
CATEGORY_NODES = [
    (7, "Category", "r:Category:100%_lost", ""),
    (8, "Category", "r:Category:C%2B%2B_family", "C++ family"),
    (9, "Category", "r:Category:German_composers", "German composers"),
    (10, "Category", "r:Category:People", "People"),
    (11, "Category", "r:Misc", ""),
]
CATEGORY_RELS = [
    (10, 0, "HAS_CATEGORY"),
    (9, 1, "HAS_CATEGORY"),
    (8, 2, "HAS_CATEGORY"),
    (11, 5, "HAS_CATEGORY"),
    (10, 9, "HAS_CATEGORY"),
]
ONTOLOGY_NODES = [
    (12, "Ontology", "dbo:Lost_thing", "Lost thing"),
    (13, "Ontology", "dbo:Person", "Person"),
    (14, "Ontology", "owl:Thing", "Thing"),
]
ONTOLOGY_RELS = [(13, 0, "HAS_ONTOLOGY"), (13, 1, "HAS_ONTOLOGY"), (14, 0, "HAS_ONTOLOGY")]


def _expand_rows(rows):
    return Counter(tuple(iri(v) if isinstance(v, str) else v for v in r) for r in rows)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_graph_tables(spark, golden_dir):
    tables = build_graph(load_dumps(spark, golden_dir)).tables()
    assert _rows(tables["page_nodes"]) == _expand_rows(PAGE_NODES)
    assert _rows(tables["page_rels"]) == Counter(PAGE_RELS)
    assert _rows(tables["category_nodes"]) == _expand_rows(CATEGORY_NODES)
    assert _rows(tables["category_rels"]) == Counter(CATEGORY_RELS)
    assert _rows(tables["ontology_nodes"]) == _expand_rows(ONTOLOGY_NODES)
    assert _rows(tables["ontology_rels"]) == Counter(ONTOLOGY_RELS)


def test_import_writes_six_directories(spark, golden_dir, scratch):
    out = os.path.join(scratch, "graph")
    graph = import_graph(load_dumps(spark, golden_dir), out)
    schemas = {
        "page_nodes": PAGE_NODE_SCHEMA,
        "category_nodes": BLOCK_NODE_SCHEMA,
        "ontology_nodes": BLOCK_NODE_SCHEMA,
    }
    expected = {
        "page_nodes": PAGE_NODES,
        "page_rels": PAGE_RELS,
        "category_nodes": CATEGORY_NODES,
        "category_rels": CATEGORY_RELS,
        "ontology_nodes": ONTOLOGY_NODES,
        "ontology_rels": ONTOLOGY_RELS,
    }
    for table, (folder, _, header) in vocab.GRAPH_TABLES.items():
        path = os.path.join(out, folder)
        back = read_graph_tsv(spark, path, header, schemas.get(table, REL_SCHEMA))
        want = expected[table]
        if table == "category_nodes":
            # An empty title is written as an empty field and reads back as null.
            want = [(i, lab, d, t or None) for i, lab, d, t in want]
        assert _rows(back) == _expand_rows(want), table
    edges = graph.edges().collect()
    assert len(edges) == len(PAGE_RELS) + len(CATEGORY_RELS) + len(ONTOLOGY_RELS)
    by_id = {r["id"]: (r["label"], r["dbpedia"]) for r in graph.node_dictionary().collect()}
    for e in edges:
        assert by_id[e["start"]] == (e["start_label"], e["start_dbpedia"])
        assert by_id[e["end"]] == (e["end_label"], e["end_dbpedia"])
