"""Readable titles: form-decoding of labels and names taken from IRIs.

Decoding is the ``application/x-www-form-urlencoded`` rule: ``+`` becomes a
space and each ``%XX`` a byte, and the bytes are read as UTF-8. A ``%`` that
does not start two hex digits voids the whole value, which then reads as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rdfloom import vocab

# A '%' that is not followed by two hex digits makes a value undecodable.
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def form_decode(value: Column) -> Column:
    """Form-decode a string column; a bad escape gives ``''``, null stays null."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(~value.contains("%"), F.translate(value, "+", " "))
        .when(value.rlike(BAD_ESCAPE), F.lit(""))
        .otherwise(F.coalesce(F.try_url_decode(value), F.lit("")))
    )


def category_title(iri: Column) -> Column:
    """Title of a category IRI: the text after the first ``Category:``, ``_`` as space, then decoded.

    An IRI without ``Category:`` gives ``''``. Underscores are replaced before
    decoding, so an encoded ``%5F`` stays an underscore.
    """
    at = F.instr(iri, vocab.CATEGORY_MARKER)
    name = F.substring(iri, at + F.lit(len(vocab.CATEGORY_MARKER)), 1 << 30)
    return F.when(at == 0, F.lit("")).otherwise(form_decode(F.translate(name, "_", " ")))


def class_title(iri: Column) -> Column:
    """Title of a class IRI: the text after its last ``/`` or ``#``, ``_`` as space, then decoded."""
    name = F.regexp_extract(iri, r"[/#]([^/#]*)$", 1)
    return form_decode(F.translate(name, "_", " "))
