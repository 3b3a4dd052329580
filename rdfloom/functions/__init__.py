"""Column functions: line parsing, title decoding and row rendering."""

from rdfloom.functions.rows import tsv_field, tsv_line
from rdfloom.functions.titles import category_title, class_title, form_decode
from rdfloom.functions.triples import TRIPLE_PATTERN, unparsed_reason

__all__ = [
    "TRIPLE_PATTERN",
    "category_title",
    "class_title",
    "form_decode",
    "tsv_field",
    "tsv_line",
    "unparsed_reason",
]
