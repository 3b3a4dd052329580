"""Reports over the graph: readable edge listings and id-block checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.operators.ids import NodeBlock
from rdfloom.operators.lookup import resolve
from rdfloom.plans.edges import EdgeKind
from rdfloom.session import freeze


def titled_edges(
    kind: EdgeKind,
    start_block: NodeBlock,
    end_block: NodeBlock,
    names: tuple[str, str, str, str, str, str],
) -> DataFrame:
    """Resolved edges of ``kind`` with the IRI and title of both ends.

    ``names`` gives the output names of start id, end id, start IRI, start
    title, end IRI and end title.
    """
    start_id, end_id, start_iri, start_title, end_iri, end_title = names
    with_start = resolve(kind.pairs, "start_dbpedia", start_block, "start", carry={"title": "_start_title"})
    both = resolve(with_start, "end_dbpedia", end_block, "end", carry={"title": "_end_title"})
    return both.select(
        F.col("start").alias(start_id),
        F.col("end").alias(end_id),
        F.col("start_dbpedia").alias(start_iri),
        F.col("_start_title").alias(start_title),
        F.col("end_dbpedia").alias(end_iri),
        F.col("_end_title").alias(end_title),
    )


def id_block_ranges(node_dictionary: DataFrame) -> DataFrame:
    """``label, first_id, last_id, nodes`` of each label with at least one node."""
    return node_dictionary.groupBy("label").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("nodes"),
    )


def max_node_id(node_dictionary: DataFrame) -> DataFrame:
    """``label, max_id``: the highest id of each label with at least one node."""
    return node_dictionary.groupBy("label").agg(F.max("id").alias("max_id"))


def hot_link_targets(links: DataFrame, pages: NodeBlock, top: int = 100) -> DataFrame:
    """``target, title, links, share``: the ``top`` link targets by incoming link lines.

    Counts aggregate map-side, so a target with a large share of all lines
    reaches the final count as one row per map task. The counts are written once,
    their total taken as one number, and the top rows come from a distributed
    top-k, ties broken by IRI. ``title`` is the target's page title, null when
    the target is no page or has none.
    """
    counts = freeze(links.groupBy("target").agg(F.count(F.lit(1)).alias("links")), "link-counts")
    total = counts.agg(F.sum("links")).first()[0] or 0
    ranked = freeze(counts.orderBy(F.col("links").desc(), F.col("target").asc()).limit(top), "hot-targets")
    # There are only ``top`` targets, so the pages are cut down to these before anything is joined to them.
    titles = pages.frame.select(F.col("dbpedia").alias("target"), "title").join(F.broadcast(ranked.select("target")), "target", "left_semi")
    return ranked.join(titles, on="target", how="left").select(
        "target",
        "title",
        "links",
        (F.col("links") / F.lit(max(total, 1))).alias("share"),
    )


def edge_counts(flagged: DataFrame) -> DataFrame:
    """``item, rows`` from one pass over the candidate edges: the size of each relationship table and what was dropped."""
    missing = F.array_join(F.array(F.when(~F.col("has_start"), "start"), F.when(~F.col("has_end"), "end")), "+")
    counts = freeze(flagged.groupBy("type", missing.alias("missing")).agg(F.count(F.lit(1)).alias("rows")), "edge-counts")
    tables = {vocab.HAS_LINK: "page_rels", vocab.HAS_CATEGORY: "category_rels", vocab.HAS_ONTOLOGY: "ontology_rels"}
    named = flagged.sparkSession.createDataFrame([*tables.items()], "type string, item string")
    kept = F.broadcast(counts.where("missing = ''"))
    dropped = F.concat_ws(":", F.lit("dangling"), "type", F.when(F.col("missing") == "start+end", "both").otherwise(F.col("missing")))
    return named.join(kept, "type", "left").select("item", F.coalesce("rows", F.lit(0)).alias("rows")).unionByName(
        counts.where("missing != ''").select(dropped.alias("item"), "rows")
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``item, rows``: the row count of each named table, empty tables included, in one plan."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("item"), "rows")
        for name, df in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
