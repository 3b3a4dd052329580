"""Sinks: graph tables as tab-separated directories and merged single files."""

from rdfloom.sinks.graph_tsv import format_rows, merge_to_file, write_graph_tsv

__all__ = ["format_rows", "merge_to_file", "write_graph_tsv"]
