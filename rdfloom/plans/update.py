"""Bringing a saved graph up to newer dumps, with the ids its nodes already have."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.functions.rows import tsv_line
from rdfloom.functions.titles import category_title, class_title
from rdfloom.operators.group import merge_page_attributes
from rdfloom.operators.ids import NodeBlock, number_rows
from rdfloom.plans import edges as E
from rdfloom.plans.graph import CategoryImport, OntologyImport, PageImport, PropertyGraph, table_dir, write_table
from rdfloom.plans.nodes import category_keys, class_keys, page_attributes
from rdfloom.session import freeze
from rdfloom.sinks.graph_tsv import put_in_place, write_graph_tsv
from rdfloom.sources.dumps import Dumps, is_present
from rdfloom.sources.graph_tsv import BLOCK_NODE_SCHEMA, PAGE_NODE_SCHEMA, REL_SCHEMA, read_graph_tsv

# Beside the six tables, an updated graph has the changed nodes and the highest id ever given.
NODE_CHANGES, NODE_CHANGE_COLUMNS = "nodechanges", ("label", "dbpedia", "id", "change")
HIGHEST_ID = "highestid"


def read_table(spark, graph_dir: str, table: str) -> DataFrame:
    """One table of a saved graph, with typed columns."""
    schema = PAGE_NODE_SCHEMA if table == "page_nodes" else BLOCK_NODE_SCHEMA if table.endswith("_nodes") else REL_SCHEMA
    return read_graph_tsv(spark, table_dir(graph_dir, table), vocab.GRAPH_TABLES[table][2], schema)


def _with_known_ids(nodes: DataFrame, known: DataFrame, label: str, offset: int) -> NodeBlock:
    """``nodes`` with the ids of ``known``; the others are numbered from ``offset`` in byte order."""
    found = freeze(nodes.join(known.select("dbpedia", "id"), "dbpedia", "left"), "known-nodes")
    added, count = number_rows(found.where("id IS NULL").drop("id"), ["dbpedia"], offset=offset)
    frame = found.where("id IS NOT NULL").unionByName(added).withColumn("label", F.lit(label))
    return NodeBlock(frame, "dbpedia", "id", offset, count)


def _node_changes(old: DataFrame, new: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``label, dbpedia, id, change``: nodes that one side lacks or whose written line differs."""
    before = old.select("label", "dbpedia", "id", tsv_line(*columns).alias("before"))
    after = new.select("label", "dbpedia", "id", tsv_line(*columns).alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    both = before.join(after, ["label", "dbpedia", "id"], "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select("label", "dbpedia", "id", change.alias("change"))


def update_graph(dumps: Dumps, graph_dir: str, out_dir: str) -> DataFrame:
    """``type, start, end, start_dbpedia, end_dbpedia, change, copies``: the relationships to add and remove.

    The graph saved in ``graph_dir`` is read back, and the graph of ``dumps`` is written to ``out_dir``, another
    folder, with the added, removed and changed nodes beside it. Nodes that the saved graph has keep their ids.
    New pages, then categories, then classes get the ids after the highest one ever given, so the id of a node
    that vanished is not used again. Updating to the same dumps once more changes nothing.

    All is written to a hidden folder first and put in place by renames, so an update can be repeated into the same ``out_dir``
    and one that stops while it computes leaves an earlier graph there whole. Tables replaced stay in a hidden folder.
    """
    spark, out_dir = dumps[vocab.LABELS].sparkSession, out_dir.rstrip("/")
    if out_dir == graph_dir.rstrip("/"):
        raise ValueError("the updated graph needs a folder of its own: the saved one is still read to list the changes")
    staged = f"{out_dir}/.update-{uuid.uuid4().hex}"
    old = {table: read_table(spark, graph_dir, table) for table in vocab.GRAPH_TABLES}
    old_nodes = {table: frame for table, frame in old.items() if table.endswith("_nodes")}
    given = [frame.select("id") for frame in old_nodes.values()]
    if is_present(spark, f"{graph_dir}/{HIGHEST_ID}"):
        given.append(spark.read.text(f"{graph_dir}/{HIGHEST_ID}").select(F.col("value").cast("long").alias("id")))
    highest = reduce(DataFrame.unionByName, given).agg(F.max("id")).first()[0]
    offset = 0 if highest is None else highest + 1

    attributes = page_attributes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    pages = _with_known_ids(merge_page_attributes(attributes), old["page_nodes"], vocab.PAGE, offset)
    named = category_keys(dumps[vocab.ARTICLE_CATEGORIES]).withColumn("title", category_title(F.col("dbpedia")))
    categories = _with_known_ids(named, old["category_nodes"], vocab.CATEGORY, pages.next_id)
    typed = class_keys(dumps[vocab.INSTANCE_TYPES]).withColumn("title", class_title(F.col("dbpedia")))
    classes = _with_known_ids(typed, old["ontology_nodes"], vocab.ONTOLOGY, categories.next_id)
    graph = PropertyGraph(
        PageImport(pages, E.encode(E.link_candidates(dumps[vocab.PAGE_LINKS]), pages, pages)),
        CategoryImport(
            categories,
            E.encode(E.membership_candidates(dumps[vocab.ARTICLE_CATEGORIES]), categories, pages),
            E.encode(E.hierarchy_candidates(dumps[vocab.SKOS_CATEGORIES]), categories, categories),
        ),
        OntologyImport(classes, E.encode(E.type_candidates(dumps[vocab.INSTANCE_TYPES]), classes, pages)),
    )
    new = graph.tables()
    for table, frame in new.items():
        write_table(table, frame, staged)
    changes = [
        _node_changes(frame, new[table], vocab.PAGE_NODE_COLUMNS if table == "page_nodes" else vocab.BLOCK_NODE_COLUMNS)
        for table, frame in old_nodes.items()
    ]
    header = "\t".join(NODE_CHANGE_COLUMNS)
    write_graph_tsv(reduce(DataFrame.unionByName, changes), f"{staged}/{NODE_CHANGES}", header, NODE_CHANGE_COLUMNS)
    spark.range(1).select(F.lit(str(classes.next_id - 1)).alias("value")).write.text(f"{staged}/{HIGHEST_ID}")
    put_in_place(spark, staged, out_dir, [*(folder for folder, _, _ in vocab.GRAPH_TABLES.values()), NODE_CHANGES, HIGHEST_ID])

    written = [(read_table(spark, out_dir, table), 1) for table in new if table.endswith("_rels")]
    written += [(frame, -1) for table, frame in old.items() if table.endswith("_rels")]
    counted = reduce(DataFrame.unionByName, [frame.withColumn("copies", F.lit(sign)) for frame, sign in written])
    changed = counted.groupBy("type", "start", "end").agg(F.sum("copies").alias("copies")).where("copies != 0")
    nodes = reduce(
        DataFrame.unionByName, [f.select("id", "dbpedia") for f in (*old_nodes.values(), *(new[t] for t in old_nodes))]
    ).distinct()
    return (
        changed.join(nodes.select(F.col("id").alias("start"), F.col("dbpedia").alias("start_dbpedia")), "start")
        .join(nodes.select(F.col("id").alias("end"), F.col("dbpedia").alias("end_dbpedia")), "end")
        .select(
            "type",
            "start",
            "end",
            "start_dbpedia",
            "end_dbpedia",
            F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
            F.abs("copies").alias("copies"),
        )
    )
