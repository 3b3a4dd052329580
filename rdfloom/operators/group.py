"""Aggregations: merging page attributes, member lists and distinct keys.

All of them aggregate partially on the map side first, so a key with very many
rows (a hub page, a category holding most persons) reaches the final
aggregation as one partial row per map task. For whole lists that row holds all of
the task's values; ``member_chunks`` keeps lists bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.operators.ids import number_rows


def merge_page_attributes(attrs: DataFrame) -> DataFrame:
    """``dbpedia, wikipedia, title``: one row per page from ``dbpedia, kind, value`` attributes.

    A full outer merge in one shuffle: each page keeps its least URL and least
    title in byte order, null where it has none of that kind.
    """
    kind, value = F.col("kind"), F.col("value")
    return attrs.groupBy("dbpedia").agg(
        F.min(F.when(kind == "wikipedia", value)).alias("wikipedia"),
        F.min(F.when(kind == "title", value)).alias("title"),
    )


def page_attribute_lists(attrs: DataFrame) -> DataFrame:
    """``dbpedia, urls, titles``: every URL and title of each page, repeats kept, byte-sorted."""
    kind, value = F.col("kind"), F.col("value")
    return attrs.groupBy("dbpedia").agg(
        F.sort_array(F.collect_list(F.when(kind == "wikipedia", value))).alias("urls"),
        F.sort_array(F.collect_list(F.when(kind == "title", value))).alias("titles"),
    )


def group_members(pairs: DataFrame, key: str, member: str, list_name: str, count_name: str) -> DataFrame:
    """One row per ``key``: all ``member`` values in a byte-sorted list, repeats kept, and its length."""
    return pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(member)).alias(list_name),
        F.count(F.lit(1)).alias(count_name),
    )


def flatten_members(groups: DataFrame, key: str, list_name: str, member: str) -> DataFrame:
    """Undo ``group_members``: one row per list element."""
    return groups.select(key, F.explode(list_name).alias(member))


def distinct_keys(categories: DataFrame, classes: DataFrame) -> DataFrame:
    """``kind, dbpedia``: distinct category values (``category``) and class values (``class``)."""
    return (
        categories.select(F.lit("category").alias("kind"), F.col("category").alias("dbpedia"))
        .distinct()
        .unionByName(
            classes.select(F.lit("class").alias("kind"), F.col("class").alias("dbpedia")).distinct()
        )
    )


def member_chunks(
    pairs: DataFrame,
    key: str,
    member: str,
    list_name: str,
    *,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """``key, chunk, list_name``: each key's members in byte order, in lists of at most ``chunk_rows``.

    The bounded form of ``group_members``: pairs are numbered in (key, member) order over range
    partitions, so a key with a very large share of all pairs spans several of them and no task
    assembles its whole list; the input partition splits a run of identical copies of one pair the same
    way. A key's chunks are numbered 0, 1, ... in member order, and all but its last are full, however
    the input is partitioned.
    """
    rows = pairs.select(key, member, F.spark_partition_id().alias("_copy"))
    numbered, _ = number_rows(rows, [key, member, "_copy"], id_col="_row")
    first = numbered.groupBy(key).agg(F.min("_row").alias("_first"))
    chunk = F.floor((F.col("_row") - F.col("_first")) / F.lit(chunk_rows)).cast("bigint")
    return (
        numbered.join(first, key)
        .groupBy(key, chunk.alias("chunk"))
        .agg(F.sort_array(F.collect_list(member)).alias(list_name))
    )
