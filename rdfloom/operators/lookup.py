"""Resolving IRIs to node ids.

Every edge end is resolved by one equi-join on the exact IRI text against a node
dictionary. Spark broadcasts a small dictionary. Of a large one, each task keeps its
share in a hash table and the facts stream past it, so they need no memory for
sorting. Adaptive execution splits the partition of a page that a large share of
all lines link to. The fact side is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.operators.ids import NodeBlock

_LARGE = 100_000  # nodes; a dictionary of so many is not broadcast


def resolve(
    facts: DataFrame,
    column: str,
    block: NodeBlock,
    id_name: str,
    *,
    carry: dict[str, str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add ``id_name``, the id of ``facts[column]`` in ``block``.

    With ``how='inner'`` rows without a node drop out; with ``how='left'`` they
    stay with a null id. ``carry`` maps further node columns to the names they
    get on ``facts``.
    """
    lookup = block.frame.select(
        F.col(block.key).alias(column),
        F.col(block.id_col).alias(id_name),
        *[F.col(src).alias(dst) for src, dst in (carry or {}).items()],
    )
    if block.count >= _LARGE:
        lookup = lookup.hint("shuffle_hash")
    return facts.join(lookup, on=column, how=how)
