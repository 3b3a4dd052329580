"""Shuffled shards: every row gets a computable shard and slot.

Rows are numbered 0..n-1 in a fixed order and the numbers are permuted by a keyed
Feistel network over a domain barely larger than n; a number that lands outside is
permuted again until it falls inside (cycle walking), so the result is a permutation
of exactly 0..n-1. The permuted number decides everything: ``shard = p mod shards``
and ``slot = p div shards``. Shard sizes differ by one row at most, slots have no
gaps, and the place of a row can be computed from its number alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.operators.ids import number_rows

SHARDS = 24
SEED = 20240229
_ROUNDS = 4  # even, so the two halves end up in their own ranges
_WALKS = 64


def feistel(number: Column, count: int, seed: int = SEED) -> Column:
    """The place of ``number`` (0 <= number < ``count``) in a shuffle of 0..count-1 keyed by ``seed``.

    The domain is ``a * b`` numbers with ``a = ceil(sqrt(count))``, fewer than ``a`` of which lie
    outside, so a walk of k steps has a chance of about ``count ** (-k / 2)``. A walk that has not
    come back after 64 steps (never, for a count up to 4,096) raises an error and yields no wrong place.
    """
    a = isqrt(max(count, 1) - 1) + 1
    b = -(-max(count, 1) // a)

    def permute(x: Column) -> Column:
        rounds = F.array(*[F.struct(F.lit(i).alias("i"), F.lit((a, b)[i % 2]).cast("long").alias("m")) for i in range(_ROUNDS)])
        start = F.struct((x % F.lit(a)).cast("long").alias("l"), F.floor(x / F.lit(a)).cast("long").alias("r"))
        return F.aggregate(
            rounds,
            start,
            lambda s, k: F.struct(
                s["r"].alias("l"),
                F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(seed), k["i"], s["r"]), k["m"]), k["m"]).alias("r"),
            ),
            lambda s: s["l"] + s["r"] * F.lit(a),
        )

    steps = F.sequence(F.lit(1), F.lit(_WALKS))
    walked = F.aggregate(steps, permute(number.cast("long")), lambda y, _: F.when(y < count, y).otherwise(permute(y)))
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("the shuffle did not come back into range")))


def shuffled_shards(
    rows: DataFrame, order_by: Sequence[Column | str], shards: int = SHARDS, seed: int = SEED
) -> DataFrame:
    """``rows`` plus ``shard`` (0..shards-1) and ``slot`` (0, 1, ... in each shard).

    ``order_by`` fixes the numbering and so the shuffle: the same rows always get the same places.
    Nulls come first; rows equal on all of ``order_by`` share out their places arbitrarily.
    An empty table gives an empty result. The columns ``place``, ``shard`` and ``slot`` are replaced.
    """
    numbered, count = number_rows(rows.drop("place", "shard", "slot"), order_by, id_col="place")
    placed = numbered.withColumn("place", feistel(F.col("place"), count, seed))
    return placed.withColumns(
        {
            "shard": (F.col("place") % shards).cast("int"),
            "slot": F.floor(F.col("place") / shards).cast("long"),
        }
    ).drop("place")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt over 24 shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffled_shards(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
