"""Updating a saved graph: known ids stay, and the listed changes lead from the old relationships to the new."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import GOLDEN_DUMPS, iri, write_dumps

from rdfloom.plans.graph import import_graph
from rdfloom.plans.update import read_table, update_graph
from rdfloom.sources.dumps import load_dumps


def _nodes(spark, folder):
    tables = ("page_nodes", "category_nodes", "ontology_nodes")
    return {(r["label"], r["dbpedia"]): r["id"] for t in tables for r in read_table(spark, folder, t).collect()}


def _rels(spark, folder):
    return Counter(tuple(r) for t in ("page_rels", "category_rels", "ontology_rels") for r in read_table(spark, folder, t).collect())


def test_updates_keep_ids_and_list_all_changes(spark, scratch):
    # The newer dumps lose the last class and a page, and gain a page that sorts first and a repeated link.
    newer = {name: [line for line in lines if "owl:Thing" not in line and "r:Bach>" not in line] for name, lines in GOLDEN_DUMPS.items()}
    newer["labels_en"].append('<r:Aaa> <rdfs:label> "Aaa"@en .')
    newer["page_links_en"] += ["<r:Aaa> <dbo:wikiPageWikiLink> <r:Ada> .", "<r:Named> <dbo:wikiPageWikiLink> <r:C++> ."]
    old_dumps, new_dumps = (
        load_dumps(spark, write_dumps(os.path.join(scratch, name), dumps)) for name, dumps in (("a", GOLDEN_DUMPS), ("b", newer))
    )
    old, new, again, back, fresh = (os.path.join(scratch, name) for name in ("old", "new", "again", "back", "fresh"))
    import_graph(old_dumps, old)
    changes = update_graph(new_dumps, old, new).collect()

    before, after = _nodes(spark, old), _nodes(spark, new)
    import_graph(new_dumps, fresh)
    assert after.keys() == _nodes(spark, fresh).keys()
    assert all(before[node] == number for node, number in after.items() if node in before)
    assert after["Page", iri("r:Aaa")] == max(before.values()) + 1
    applied = _rels(spark, old)
    for r in changes:
        applied[r["start"], r["end"], r["type"]] += r["copies"] if r["change"] == "added" else -r["copies"]
    assert +applied == _rels(spark, new) and min(applied.values()) >= 0
    assert {r["start_dbpedia"] for r in changes if r["change"] == "added"} == {iri("r:Aaa"), iri("r:Named")}
    changed = [line.value.split("\t") for line in spark.read.text(f"{new}/nodechanges").collect()]
    assert {(c[0], c[1]) for c in changed if c[3] == "removed"} == before.keys() - after.keys()
    assert {(c[0], c[1]) for c in changed if c[3] == "added"} == after.keys() - before.keys()

    assert update_graph(new_dumps, new, again).count() == 0
    assert spark.read.text(f"{again}/nodechanges").count() == 1
    # The same update can be repeated into its folder, but not into that of the saved graph.
    assert Counter(update_graph(new_dumps, old, new).collect()) == Counter(changes) and _nodes(spark, new) == after
    with pytest.raises(ValueError):
        update_graph(new_dumps, old, old + "/")
    # Ids of vanished nodes stay unused.
    update_graph(old_dumps, again, back)
    assert _nodes(spark, back)["Page", iri("r:Bach")] > max(after.values())
