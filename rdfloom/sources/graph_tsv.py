"""Reading exported graph tables back, as a bulk graph loader sees them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the six tables, in file order.
PAGE_NODE_SCHEMA = (
    ("dbpedia", "string"),
    ("id", "bigint"),
    ("label", "string"),
    ("wikipedia", "string"),
    ("title", "string"),
)
BLOCK_NODE_SCHEMA = (("id", "bigint"), ("label", "string"), ("dbpedia", "string"), ("title", "string"))
REL_SCHEMA = (("start", "bigint"), ("end", "bigint"), ("type", "string"))


def read_graph_tsv(
    spark: SparkSession, path: str, header: str, schema: Sequence[tuple[str, str]]
) -> DataFrame:
    """Rows of a TSV table directory or file, header skipped, split into typed columns.

    An empty field reads as null. Data lines never equal the header, whose id
    fields are not numbers, so the header is found by its text.
    """
    lines = spark.read.text(path).where(F.col("value") != F.lit(header))
    fields = F.split(F.col("value"), "\t", -1)
    return lines.select(
        *[
            F.nullif(fields.getItem(i), F.lit("")).cast(kind).alias(name)
            for i, (name, kind) in enumerate(schema)
        ]
    )
