"""Vocabulary of the import: dump names, predicates, excluded namespaces,
node labels, relationship types and the TSV headers of the six graph tables.

These are the fixed strings that decide what the graph contains; every job
takes them as defaults and can be given others.
"""

from __future__ import annotations

# The six N-Triples dumps, by table name.
WIKIPEDIA_LINKS = "wikipedia_links_en"
LABELS = "labels_en"
PAGE_LINKS = "page_links_en"
ARTICLE_CATEGORIES = "article_categories_en"
SKOS_CATEGORIES = "skos_categories_en"
INSTANCE_TYPES = "instance_types_en"

DUMPS = (
    WIKIPEDIA_LINKS,
    LABELS,
    PAGE_LINKS,
    ARTICLE_CATEGORIES,
    SKOS_CATEGORIES,
    INSTANCE_TYPES,
)

# Predicates the import reads, as full IRIs without angle brackets.
PRIMARY_TOPIC = "http://xmlns.com/foaf/0.1/primaryTopic"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SUBJECT = "http://purl.org/dc/terms/subject"
BROADER = "http://www.w3.org/2004/02/skos/core#broader"
WIKI_PAGE_LINK = "http://dbpedia.org/ontology/wikiPageWikiLink"

# Predicates of the category thesaurus besides BROADER.
PREFERRED_LABEL = "http://www.w3.org/2004/02/skos/core#prefLabel"
RELATED = "http://www.w3.org/2004/02/skos/core#related"

IMPORT_PREDICATES = (PRIMARY_TOPIC, LABEL, RDF_TYPE, SUBJECT, BROADER, WIKI_PAGE_LINK)

# Both category predicates are accepted in both category dumps.
CATEGORY_PREDICATES = (SUBJECT, BROADER)

# Namespaces whose lines are left out: File pages everywhere, Category pages
# in the link dump only.
FILE_NAMESPACE = "http://dbpedia.org/resource/File:"
CATEGORY_NAMESPACE = "http://dbpedia.org/resource/Category:"

# The category whose members are the main topics, and the namespace of the classes to infer.
TOPICS_ROOT = "http://dbpedia.org/resource/Category:Topics"
ONTOLOGY_NAMESPACE = "http://dbpedia.org/ontology/"

# The marker after which a category IRI carries its name.
CATEGORY_MARKER = "Category:"

# Node labels and relationship types.
PAGE = "Page"
CATEGORY = "Category"
ONTOLOGY = "Ontology"
HAS_LINK = "HAS_LINK"
HAS_CATEGORY = "HAS_CATEGORY"
HAS_ONTOLOGY = "HAS_ONTOLOGY"
HAS_RELATED = "HAS_RELATED"

# Header lines of the six tables, tab-separated, as a bulk graph loader reads them.
PAGE_NODES_HEADER = "dbpedia\tid\tl:label\twikipedia\ttitle"
CATEGORY_NODES_HEADER = "id\tl:label\tdbpedia\ttitle"
ONTOLOGY_NODES_HEADER = "id\tl:label\tdbpedia\ttitle"
RELS_HEADER = "start\tend\ttype"

# Column order of each table, matching its header.
PAGE_NODE_COLUMNS = ("dbpedia", "id", "label", "wikipedia", "title")
BLOCK_NODE_COLUMNS = ("id", "label", "dbpedia", "title")
REL_COLUMNS = ("start", "end", "type")

# Directory and merged file name of each graph table.
GRAPH_TABLES = {
    "page_nodes": ("pagenodes", "page_nodes.csv", PAGE_NODES_HEADER),
    "page_rels": ("pagerels", "page_rels.csv", RELS_HEADER),
    "category_nodes": ("categorynodes", "category_nodes.csv", CATEGORY_NODES_HEADER),
    "category_rels": ("categoryrels", "category_rels.csv", RELS_HEADER),
    "ontology_nodes": ("ontologynodes", "ontology_nodes.csv", ONTOLOGY_NODES_HEADER),
    "ontology_rels": ("ontologyrels", "ontology_rels.csv", RELS_HEADER),
}

# Namespaces excluded per dump, by substring test on the raw line.
EXCLUDED_NAMESPACES = {
    WIKIPEDIA_LINKS: (FILE_NAMESPACE,),
    LABELS: (FILE_NAMESPACE,),
    PAGE_LINKS: (FILE_NAMESPACE, CATEGORY_NAMESPACE),
}
