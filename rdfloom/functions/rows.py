"""Rendering rows as unquoted tab-separated lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tsv_field(value: Column) -> Column:
    """One field: cast to string, tab/CR/LF turned into spaces, null as ``''``."""
    return F.coalesce(F.translate(value.cast("string"), "\t\r\n", "   "), F.lit(""))


def tsv_line(*columns: Column | str) -> Column:
    """The fields joined by single tabs, so every line has one field per column."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws("\t", *[tsv_field(c) for c in cols])
