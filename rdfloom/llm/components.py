"""Connected components of a large graph of links between numbers.

Alternates two steps until nothing changes. The large-star step ties every larger
neighbour of a node to the smallest node it knows; the small-star step does the same
for the smaller ones. Both only take minima per node, so no node's neighbours are ever
listed, and the number of links never grows. The result is one star per component
around its smallest node. Every step is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.session import freeze


def _to_smallest(links: DataFrame) -> DataFrame:
    """``node, near, least``: each link with the smallest of the node and its neighbours."""
    least = links.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return links.join(least, "node")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: every linked node but the roots, with the smallest node it can reach.

    ``links`` has two columns of longs. Repeated links, links in both directions, links of a
    node to itself and links with a null end change nothing; no links give an empty result.
    """
    a, b = links.columns
    links = freeze(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
        .distinct(),
        "links",
    )
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = freeze(
            _to_smallest(both)
            .where("near > node")
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .distinct(),
            "links",
        )
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        links = freeze(
            small.unionByName(least.withColumnRenamed("least", "near")).distinct(), "links"
        )
        before, now = now, _state(links)
    return links.select("node", F.col("near").alias("root"))
