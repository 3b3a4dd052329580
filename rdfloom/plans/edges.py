"""Relationship tables: candidate IRI pairs resolved to node ids.

Each relationship kind reads pairs from one dump and looks both ends up in the
dictionary of the label its end must have. Pairs with an end that is no node
of that label drop out; repeats and self-loops stay.

Directions follow the graph's convention: a category points to its pages, a
parent category to its children and a class to its instances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.operators.extract import category_pairs, page_links, type_pairs
from rdfloom.operators.ids import NodeBlock
from rdfloom.operators.lookup import resolve

EDGE_COLUMNS = ("start", "end", "type", "start_label", "start_dbpedia", "end_label", "end_dbpedia")


@dataclass(frozen=True)
class EdgeKind:
    """One kind of candidate edge: its type, its end labels and its IRI pairs."""

    type: str
    kind: str
    start_label: str
    end_label: str
    pairs: DataFrame  # start_dbpedia, end_dbpedia


def link_candidates(link_lines: DataFrame) -> EdgeKind:
    pairs = page_links(link_lines).select(
        F.col("source").alias("start_dbpedia"), F.col("target").alias("end_dbpedia")
    )
    return EdgeKind(vocab.HAS_LINK, "link", vocab.PAGE, vocab.PAGE, pairs)


def membership_candidates(article_lines: DataFrame) -> EdgeKind:
    pairs = category_pairs(article_lines).select(
        F.col("category").alias("start_dbpedia"), F.col("member").alias("end_dbpedia")
    )
    return EdgeKind(vocab.HAS_CATEGORY, "membership", vocab.CATEGORY, vocab.PAGE, pairs)


def hierarchy_candidates(skos_lines: DataFrame) -> EdgeKind:
    pairs = category_pairs(skos_lines).select(
        F.col("category").alias("start_dbpedia"), F.col("member").alias("end_dbpedia")
    )
    return EdgeKind(vocab.HAS_CATEGORY, "hierarchy", vocab.CATEGORY, vocab.CATEGORY, pairs)


def type_candidates(type_lines: DataFrame) -> EdgeKind:
    pairs = type_pairs(type_lines).select(
        F.col("class").alias("start_dbpedia"), F.col("instance").alias("end_dbpedia")
    )
    return EdgeKind(vocab.HAS_ONTOLOGY, "type", vocab.ONTOLOGY, vocab.PAGE, pairs)


def encode(kind: EdgeKind, start_block: NodeBlock, end_block: NodeBlock) -> DataFrame:
    """Resolve a kind's pairs: ``start, end, type, start_label, start_dbpedia, end_label, end_dbpedia``."""
    with_start = resolve(kind.pairs, "start_dbpedia", start_block, "start")
    with_both = resolve(with_start, "end_dbpedia", end_block, "end")
    return with_both.select(
        "start",
        "end",
        F.lit(kind.type).alias("type"),
        F.lit(kind.start_label).alias("start_label"),
        "start_dbpedia",
        F.lit(kind.end_label).alias("end_label"),
        "end_dbpedia",
    )


def rels(edges: DataFrame) -> DataFrame:
    """The written relationship columns ``start, end, type``."""
    return edges.select("start", "end", "type")


def flag_ends(kind: EdgeKind, start_block: NodeBlock | None, end_block: NodeBlock) -> DataFrame:
    """Candidates with ``has_start`` and ``has_end``: whether each end is a node of its label.

    ``start_block`` is None where the start nodes come from the same lines as the candidates, so none can lack.
    """
    flagged = kind.pairs.withColumn("_start", F.lit(0))
    if start_block:
        flagged = resolve(kind.pairs, "start_dbpedia", start_block, "_start", how="left")
    flagged = resolve(flagged, "end_dbpedia", end_block, "_end", how="left")
    return flagged.select(
        F.lit(kind.type).alias("type"),
        "start_dbpedia",
        "end_dbpedia",
        F.col("_start").isNotNull().alias("has_start"),
        F.col("_end").isNotNull().alias("has_end"),
    )


def kept_candidates(flagged: DataFrame) -> DataFrame:
    """``type, start_dbpedia, end_dbpedia`` of candidates whose both ends are nodes."""
    return flagged.where(F.col("has_start") & F.col("has_end")).select(
        "type", "start_dbpedia", "end_dbpedia"
    )


def dangling_candidates(flagged: DataFrame) -> DataFrame:
    """``type, start_dbpedia, end_dbpedia, missing``: candidates with an end that is no node."""
    has_start, has_end = F.col("has_start"), F.col("has_end")
    missing = (
        F.when(~has_start & ~has_end, F.lit("both"))
        .when(~has_start, F.lit("start"))
        .otherwise(F.lit("end"))
    )
    return flagged.where(~(has_start & has_end)).select(
        "type", "start_dbpedia", "end_dbpedia", missing.alias("missing")
    )


def candidate_flags(dumps, pages: NodeBlock, categories: NodeBlock) -> DataFrame:
    """Every candidate edge of the four kinds, flagged with whether each end is a node."""
    flagged = [
        flag_ends(link_candidates(dumps[vocab.PAGE_LINKS]), pages, pages),
        flag_ends(membership_candidates(dumps[vocab.ARTICLE_CATEGORIES]), None, pages),
        flag_ends(hierarchy_candidates(dumps[vocab.SKOS_CATEGORIES]), categories, categories),
        flag_ends(type_candidates(dumps[vocab.INSTANCE_TYPES]), None, pages),
    ]
    out = flagged[0]
    for frame in flagged[1:]:
        out = out.unionByName(frame)
    return out
