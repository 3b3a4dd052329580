"""Ranks, topics, inferred classes, search documents and the thesaurus, against brute force on small graphs."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from conftest import iri, write_dumps
from rdfloom import jobs
from rdfloom.operators.ids import assign_ids


def _pages(spark, names):
    return assign_ids(spark.createDataFrame([(n,) for n in names], "dbpedia string"), "dbpedia")


def test_inferred_classes_beat_the_most_common_class(spark, data_dir, caplog):
    got = jobs.infer_page_classes(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    right = float(caplog.messages[-1].rsplit(" ", 1)[1])
    pages = jobs.page_nodes(spark, os.path.join(data_dir, "sf0.01")).select("dbpedia", "id").toPandas().set_index("dbpedia")["id"]
    types = jobs.type_pairs(spark, os.path.join(data_dir, "sf0.01")).distinct().toPandas()
    types = types[types["class"].str.startswith(iri("dbo:")) & types["instance"].isin(pages.index)]
    held = types["instance"].map(pages) % 5 == 0
    assert set(got["dbpedia"][got["held_out"]]) == set(types["instance"][held])
    assert set(got["dbpedia"][~got["held_out"]]) == set(pages.index) - set(types["instance"])
    assert set(got["predicted"]) <= set(types["class"][~held])
    single = Counter(types["class"][held]).most_common(1)[0][1] / types["instance"][held].nunique()
    assert right >= 1.5 * single


def test_search_documents_of_a_small_graph(spark, golden_dir):
    got = {r["dbpedia"]: r for r in jobs.export_search_documents(spark, golden_dir).collect()}
    ada = got[iri("r:Ada")]
    assert (ada["title"], ada["titles"], ada["categories"], ada["classes"], ada["linking_pages"]) == (
        "Ada", ["Ada", "Ada Lovelace"], ["People"], ["Person", "Thing"], 0
    )
    assert got[iri("r:Bach")]["linking_pages"] == 1
    assert got[iri("r:Solo")]["titles"] == [] and got[iri("r:Solo")]["title"] is None


def test_thesaurus_with_concepts_that_only_relations_name(spark, scratch):
    lines = [
        "<r:Category:B> <skos:broader> <r:Category:A> .",
        "<r:Category:B> <skos:broader> <r:Category:A> .",
        "<r:Category:B> <skos:related> <r:Category:C> .",
        '<r:Category:B> <skos:prefLabel> "Bee%21"@en .',
        '<r:Category:B> <skos:prefLabel> "100%"@en .',
        '<r:Category:D> <skos:prefLabel> "Dee"@en .',
        '<r:Category:D> <skos:broader> "no concept" .',
    ]
    folder = write_dumps(os.path.join(scratch, "dumps"), {"skos_categories_en": lines})
    got = Counter(tuple(r)[:3] + tuple(r)[5:] for r in jobs.import_thesaurus(spark, folder).collect())
    assert got == {(0, 1, "HAS_CATEGORY", None, "Bee!"): 2, (1, 2, "HAS_RELATED", "Bee!", None): 1}
