"""Pair extraction: the (key, value) pairs each dump contributes to the graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.functions.titles import form_decode
from rdfloom.operators.triples import select_triples

_FILE = (vocab.FILE_NAMESPACE,)


def wiki_links(lines: DataFrame, excluded: Sequence[str] = _FILE) -> DataFrame:
    """``dbpedia, wikipedia``: each page with its Wikipedia URL, from primary-topic lines."""
    t = select_triples(lines, [vocab.PRIMARY_TOPIC], literal=False, excluded=excluded)
    return t.select(F.col("object").alias("dbpedia"), F.col("subject").alias("wikipedia"))


def label_literals(lines: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """``dbpedia, literal, title``: every label literal with its form-decoded title (``''`` on failure)."""
    t = select_triples(lines, [vocab.LABEL], literal=True, excluded=excluded)
    return t.select(
        F.col("subject").alias("dbpedia"),
        F.col("object").alias("literal"),
        form_decode(F.col("object")).alias("title"),
    )


def page_labels(lines: DataFrame, excluded: Sequence[str] = _FILE) -> DataFrame:
    """``dbpedia, title``: each labelled page with its decoded title, ``''`` when it fails or is empty."""
    return label_literals(lines, excluded).select("dbpedia", "title")


def undecodable_titles(lines: DataFrame, excluded: Sequence[str] = _FILE) -> DataFrame:
    """``dbpedia, literal``: labels whose non-empty literal fails to decode and so is lost."""
    labels = label_literals(lines, excluded)
    return labels.where((F.col("literal") != "") & (F.col("title") == "")).select(
        "dbpedia", "literal"
    )


def page_links(
    lines: DataFrame,
    excluded: Sequence[str] = vocab.EXCLUDED_NAMESPACES[vocab.PAGE_LINKS],
) -> DataFrame:
    """``source, target``: page-to-page links, without File: and Category: lines."""
    t = select_triples(lines, [vocab.WIKI_PAGE_LINK], literal=False, excluded=excluded)
    return t.select(F.col("subject").alias("source"), F.col("object").alias("target"))


def category_pairs(
    lines: DataFrame, predicates: Sequence[str] = vocab.CATEGORY_PREDICATES
) -> DataFrame:
    """``category, member``: object and subject of category statements, IRI objects only.

    Extra columns of ``lines`` (such as ``dump``) are kept in front.
    """
    t = select_triples(lines, predicates, literal=False)
    keep = [c for c in lines.columns if c != "value"]
    return t.select(*keep, F.col("object").alias("category"), F.col("subject").alias("member"))


def type_pairs(lines: DataFrame) -> DataFrame:
    """``class, instance``: object and subject of rdf:type statements with an IRI object, any vocabulary."""
    t = select_triples(lines, [vocab.RDF_TYPE], literal=False)
    return t.select(F.col("object").alias("class"), F.col("subject").alias("instance"))


def drop_incomplete(urls: DataFrame, titles: DataFrame) -> DataFrame:
    """``dbpedia, kind, value``: page attributes with a non-empty key and value.

    ``urls`` has ``dbpedia, wikipedia`` and ``titles`` has ``dbpedia, title``.
    White space is kept as it is, so a one-space title stays.
    """
    attrs = urls.select(
        "dbpedia", F.lit("wikipedia").alias("kind"), F.col("wikipedia").alias("value")
    ).unionByName(
        titles.select("dbpedia", F.lit("title").alias("kind"), F.col("title").alias("value"))
    )
    return attrs.where(
        F.col("dbpedia").isNotNull()
        & (F.col("dbpedia") != "")
        & F.col("value").isNotNull()
        & (F.col("value") != "")
    )
