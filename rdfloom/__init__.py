"""rdfloom: turn RDF N-Triples dumps into a property graph with Spark DataFrames.

Six dumps (Wikipedia URLs, labels, page links, article categories, category
hierarchy and instance types) become three numbered node tables (pages,
categories, classes) and three relationship tables, written as tab-separated
files for a bulk graph loader.
"""

from rdfloom.plans.graph import PropertyGraph, build_graph, import_graph
from rdfloom.sources.dumps import Dumps, load_dumps

__all__ = ["Dumps", "PropertyGraph", "build_graph", "import_graph", "load_dumps"]
