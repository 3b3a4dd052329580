"""From raw documents to training-ready token pieces, in five stages.

Each stage takes the documents its predecessor left and returns those it leaves, with the same columns;
the last one returns token pieces. Between stages the documents are written as Parquet, so a lost executor
costs one stage's tasks at most.

Stages decide by ``doc_id``. Rows that share an id stay or go together: they stay when any of them would.
Rows without an id cannot be told apart, so they all stay. Null, empty and very long texts, repeated
rows, empty tables and extra columns are treated as each operation defines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.exact_dedup import exact_groups
from rdfloom.llm.language import fit_languages, identify
from rdfloom.llm.mixing import mix_sources
from rdfloom.llm.pieces import MODEL, encode_pieces
from rdfloom.llm.simhash import near_duplicates
from rdfloom.session import freeze


def _leave(docs: DataFrame, verdicts: DataFrame, stays: Column) -> DataFrame:
    """``docs`` without the ids for which no row of ``verdicts`` says ``stays``.

    The ids that go are written first, so that Spark knows their size and moves no texts for a few of them.
    """
    ids = verdicts.groupBy("doc_id").agg(F.max(stays).alias("stays"))
    return docs.join(freeze(ids.where("NOT stays").select("doc_id"), "gone"), "doc_id", "left_anti").select(docs.columns)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    found = identify(docs, fit_languages(docs), ["doc_id"], "text", "lang", "source")
    return _leave(docs, found, F.col("accepted"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return _leave(docs, exact_groups(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each component of near duplicates."""
    return _leave(docs, near_duplicates(docs), F.col("doc_id") == F.col("component_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies, "doc_id", "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).drop("_copy")


def encode_with_dropout(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, pieces``: every document as token pieces, with a tenth of all merges skipped."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("language", keep_identified_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("encoding", encode_with_dropout),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
