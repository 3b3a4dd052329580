"""The three node tables, each numbered as one id block.

Pages take ids from 0, categories follow the pages and classes follow the
categories, each block in byte order of the IRI. A node is identified by its
label and IRI, so one IRI may be both a Page and a Category.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.functions.titles import category_title, class_title
from rdfloom.operators.extract import (
    category_pairs,
    drop_incomplete,
    page_labels,
    type_pairs,
    wiki_links,
)
from rdfloom.operators.group import merge_page_attributes
from rdfloom.operators.ids import NodeBlock, assign_ids


def page_attributes(wikipedia_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """``dbpedia, kind, value``: the non-empty URLs and decoded titles of pages."""
    return drop_incomplete(wiki_links(wikipedia_lines), page_labels(label_lines))


def page_nodes(wikipedia_lines: DataFrame, label_lines: DataFrame, *, offset: int = 0) -> NodeBlock:
    """Page nodes ``dbpedia, id, label, wikipedia, title``: one per page with a URL, a title or both."""
    merged = merge_page_attributes(page_attributes(wikipedia_lines, label_lines))
    block = assign_ids(merged, "dbpedia", offset=offset)
    frame = block.frame.select(
        "dbpedia", "id", F.lit(vocab.PAGE).alias("label"), "wikipedia", "title"
    )
    return replace(block, frame=frame)


def category_keys(article_lines: DataFrame) -> DataFrame:
    """``dbpedia``: distinct categories named by article lines, whatever their namespace."""
    return category_pairs(article_lines).select(F.col("category").alias("dbpedia")).distinct()


def class_keys(type_lines: DataFrame) -> DataFrame:
    """``dbpedia``: distinct classes named by type lines, in any vocabulary."""
    return type_pairs(type_lines).select(F.col("class").alias("dbpedia")).distinct()


def category_nodes(article_lines: DataFrame, *, offset: int) -> NodeBlock:
    """Category nodes ``id, label, dbpedia, title``, ids from ``offset`` (the page count)."""
    keys = category_keys(article_lines)
    block = assign_ids(keys.withColumn("title", category_title(F.col("dbpedia"))), "dbpedia", offset=offset)
    frame = block.frame.select("id", F.lit(vocab.CATEGORY).alias("label"), "dbpedia", "title")
    return replace(block, frame=frame)


def ontology_nodes(type_lines: DataFrame, *, offset: int) -> NodeBlock:
    """Ontology nodes ``id, label, dbpedia, title``, ids from ``offset`` (pages plus categories)."""
    keys = class_keys(type_lines)
    block = assign_ids(keys.withColumn("title", class_title(F.col("dbpedia"))), "dbpedia", offset=offset)
    frame = block.frame.select("id", F.lit(vocab.ONTOLOGY).alias("label"), "dbpedia", "title")
    return replace(block, frame=frame)


def offset_ids(category_block: NodeBlock, class_block: NodeBlock) -> DataFrame:
    """``label, dbpedia, local_id, id`` of the category and class blocks."""

    def local(block: NodeBlock, label: str) -> DataFrame:
        return block.frame.select(
            F.lit(label).alias("label"),
            "dbpedia",
            (F.col("id") - F.lit(block.first_id)).alias("local_id"),
            "id",
        )

    return local(category_block, vocab.CATEGORY).unionByName(local(class_block, vocab.ONTOLOGY))
