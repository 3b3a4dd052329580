"""Dense, deterministic row numbers computed without a global sort on one task.

``number_rows`` numbers the rows of a table 0..n-1 (plus an offset) in the order
of the given columns:

1. range-partition on those columns and sort within each partition, so
   partition k holds a contiguous, ordered run of rows;
2. tag each row with its partition and its position in the partition
   (``monotonically_increasing_id`` keeps the partition index in the upper 31
   bits and the position in the lower 33);
3. freeze the tagged table as Parquet in the session's shared checkpoint
   folder: range bounds come from sampling, so a second evaluation could draw
   other bounds, and the numbered table must be the same every time it is read.
   Parquet also lets each later lookup read only the columns it needs;
4. count the rows of each partition, turn the counts into starting offsets and
   join them back. That table has one row per partition, so it is broadcast.

``assign_ids`` does this for the distinct keys of a node table. The result does
not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.session import freeze

_POSITION_BITS = 33


@dataclass(frozen=True)
class NodeBlock:
    """A numbered table: ids ``first_id .. first_id + count - 1`` over ``key``."""

    frame: DataFrame
    key: str
    id_col: str
    first_id: int
    count: int

    @property
    def next_id(self) -> int:
        """The first id of the block that follows; an empty block passes its offset on."""
        return self.first_id + self.count

    @property
    def last_id(self) -> int | None:
        return self.next_id - 1 if self.count else None

    def dictionary(self, key_name: str | None = None, id_name: str | None = None) -> DataFrame:
        """The key to id lookup of this block."""
        return self.frame.select(
            F.col(self.key).alias(key_name or self.key), F.col(self.id_col).alias(id_name or self.id_col)
        )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    offset: int = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``df`` plus ``id_col``, its rows numbered from ``offset`` in ``order_by`` order, and its row count.

    Rows that tie on every ``order_by`` column are numbered in an arbitrary
    but fixed order, and share one partition: add a column that tells them apart
    where very many rows may tie.
    """
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    frozen = freeze(
        ranged.sortWithinPartitions(*order_by).withColumn("_pos", F.monotonically_increasing_id()), "ids"
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    counts = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = freeze(
        counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")), "id-starts"
    )
    position = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = (
        frozen.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(id_col, F.col("_start") + position + F.lit(offset))
        .drop("_part", "_start", "_pos")
    )
    return numbered, frozen.count()


def assign_ids(
    df: DataFrame,
    key: str,
    *,
    offset: int = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> NodeBlock:
    """Number the rows of ``df`` by byte order of ``key``, from ``offset``.

    ``key`` must be unique and non-null in ``df``. Other columns ride along.
    """
    frame, count = number_rows(df, [key], offset=offset, id_col=id_col, partitions=partitions)
    return NodeBlock(frame=frame, key=key, id_col=id_col, first_id=offset, count=count)
