"""Exact deduplication by radix partitioning, most significant bytes first.

Texts are compared as byte strings behind their length. Documents are split by the
length, then by the next bytes, then by the next after those, until a group is a
single document or its text has ended. Documents in one ended group are equal byte
for byte; no digest takes part in the comparison.

Each round counts the (group, next bytes) pairs with partial aggregation, so a text
that a third of all rows share reaches the count as one row per task. Only pairs that
more than one document has go on, and the block of bytes grows from round to round,
so few rounds pass even for very long texts. The split joins rows to the shared pairs;
adaptive execution divides its skewed partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.workers import map_batches
from rdfloom.session import freeze

WHITE_SPACE = b" \t\n\x0b\x0c\r"
FIRST_BYTES = 64
GROWTH = 16


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "") for t in batch.column("text").to_pylist()]
        rest = [t.encode().translate(None, WHITE_SPACE) for t in texts]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n_chars": pa.array(map(len, texts), pa.int64()),
                "text_sha256": [hashlib.sha256(r).hexdigest() for r in rest],
                "part": pa.array(map(len, rest), pa.int64()),
                "rest": pa.array(rest, pa.binary()),
            }
        )


def exact_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", first_bytes: int = FIRST_BYTES, growth: int = GROWTH
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per row of ``docs``.

    Texts are equal when they agree after deleting ASCII white space; a null text counts as empty.
    Of equal texts the one with the most code points stays, then the one with the smallest ``key``
    (null is smallest). Repeated rows stand for themselves: exactly one row of a group is ``kept``.
    An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    id_type = docs.schema[key].dataType.simpleString()
    rows = map_batches(
        docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text")),
        _normalise,
        f"doc_id {id_type}, n_chars long, text_sha256 string, part long, rest binary",
    )
    # Written once, so that the row numbers given here stay as they are.
    todo = freeze(rows.withColumn("row", F.monotonically_increasing_id()), "radix")
    carried = ["doc_id", "n_chars", "text_sha256", "row"]
    done, size, turn = [], first_bytes, 0
    while turn == 0 or not todo.isEmpty():
        digit = F.substring("rest", 1, size).alias("digit")
        shared = freeze(
            todo.groupBy("part", digit)
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .select("part", "digit", F.monotonically_increasing_id().alias("next")),
            "radix-shared",
        )
        split = freeze(
            todo.select(*carried, "part", "rest", digit)
            # The shared pairs grow with the input, so they are merged and never broadcast.
            .join(shared.hint("merge"), ["part", "digit"], "left")
            .select(
                *carried,
                F.col("next").alias("part"),
                F.when(F.col("next").isNotNull() & (F.octet_length("rest") > size), F.expr(f"substring(rest, {size + 1})")).alias("rest"),
            ),
            "radix",
        )
        done.append(split.where("rest IS NULL").select(*carried, "part", F.lit(turn).alias("turn")))
        todo = split.where("rest IS NOT NULL")
        size, turn = size * growth, turn + 1

    ended = done[0]
    for more in done[1:]:
        ended = ended.unionByName(more)
    groups = (
        ended.where("part IS NOT NULL")
        .groupBy("turn", "part")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "row")).alias("keep"),
        )
    )
    return ended.join(groups, ["turn", "part"], "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
