"""Reference SQL for DuckDB, one statement per query, stating what each job returns.

Each statement runs over the six dumps registered as views under their table
names (``wikipedia_links_en`` ... ``instance_types_en``), each with one column
``value``. The statements are written independently of the Spark jobs, in
plain SQL with window ranks, and the tests compare the two row for row.

Two engine differences are bridged here: DuckDB's ``url_decode`` leaves ``+``
alone (so it is replaced first) and accepts a lone ``%`` (so values with a
``%`` not starting two hex digits are voided first).
"""

from __future__ import annotations

# The N-Triples statement pattern: 1 subject, 2 predicate, 3 IRI object,
# 4 literal, 5 language tag, 6 datatype.
TRIPLE_RE = (
    r"(?s)^\s*<([^>\s]+)>\s+<([^>\s]+)>\s+"
    r'(?:<([^>\s]+)>|"(.*)"(?:@([A-Za-z0-9-]+)|\^\^<([^>\s]+)>)?)\s*\.\s*$'
)

DUMPS = (
    "wikipedia_links_en",
    "labels_en",
    "page_links_en",
    "article_categories_en",
    "skos_categories_en",
    "instance_types_en",
)

PRIMARY_TOPIC = "http://xmlns.com/foaf/0.1/primaryTopic"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SUBJECT = "http://purl.org/dc/terms/subject"
BROADER = "http://www.w3.org/2004/02/skos/core#broader"
WIKI_PAGE_LINK = "http://dbpedia.org/ontology/wikiPageWikiLink"
FILE_NS = "http://dbpedia.org/resource/File:"
CATEGORY_NS = "http://dbpedia.org/resource/Category:"

TAB = "chr(9)"


def _decode(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN strpos(regexp_replace({x}, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') > 0 THEN '' "
        f"ELSE coalesce(try(url_decode(replace({x}, '+', ' '))), '') END)"
    )


def _category_title(iri: str) -> str:
    name = f"substr({iri}, strpos({iri}, 'Category:') + 9)"
    return f"(CASE WHEN strpos({iri}, 'Category:') = 0 THEN '' ELSE {_decode(f'replace({name}, {chr(39)}_{chr(39)}, {chr(39)} {chr(39)})')} END)"


def _class_title(iri: str) -> str:
    name = f"regexp_extract({iri}, '[/#]([^/#]*)$', 1)"
    return _decode(f"replace({name}, '_', ' ')")


def _field(x: str) -> str:
    return f"coalesce(translate(CAST({x} AS VARCHAR), chr(9) || chr(13) || chr(10), '   '), '')"


def _line(*cols: str) -> str:
    return f"concat_ws({TAB}, {', '.join(_field(c) for c in cols)})"


def _triples_cte(table: str) -> str:
    groups = ",\n".join(
        f"    regexp_extract(value, '{TRIPLE_RE}', {i}) AS {name}"
        for i, name in enumerate(("subject", "predicate", "iri", "literal", "lang", "datatype"), 1)
    )
    return f"""t_{table} AS (
  SELECT dump, value, subject, predicate,
         CASE WHEN iri <> '' THEN iri ELSE literal END AS object,
         iri = '' AS is_literal,
         NULLIF(lang, '') AS lang,
         NULLIF(datatype, '') AS datatype
  FROM (SELECT '{table}' AS dump, value,
{groups}
        FROM {table})
  WHERE subject <> ''
)"""


# Named building blocks; each query pulls in the ones it needs, in this order.
_CTES: dict[str, str] = {f"t_{d}": _triples_cte(d) for d in DUMPS}
_CTES.update(
    {
        "wiki": f"""wiki AS (
  SELECT object AS dbpedia, subject AS wikipedia FROM t_wikipedia_links_en
  WHERE predicate = '{PRIMARY_TOPIC}' AND NOT is_literal AND strpos(value, '{FILE_NS}') = 0
)""",
        "lab": f"""lab AS (
  SELECT subject AS dbpedia, object AS literal, {_decode('object')} AS title FROM t_labels_en
  WHERE predicate = '{LABEL}' AND is_literal AND strpos(value, '{FILE_NS}') = 0
)""",
        "attrs": """attrs AS (
  SELECT * FROM (
    SELECT dbpedia, 'wikipedia' AS kind, wikipedia AS value FROM wiki
    UNION ALL
    SELECT dbpedia, 'title' AS kind, title AS value FROM lab)
  WHERE dbpedia IS NOT NULL AND dbpedia <> '' AND value IS NOT NULL AND value <> ''
)""",
        "merged": """merged AS (
  SELECT dbpedia,
         min(CASE WHEN kind = 'wikipedia' THEN value END) AS wikipedia,
         min(CASE WHEN kind = 'title' THEN value END) AS title
  FROM attrs GROUP BY dbpedia
)""",
        "pages": """pages AS (
  SELECT dbpedia, CAST(row_number() OVER (ORDER BY dbpedia) - 1 AS BIGINT) AS id,
         'Page' AS label, wikipedia, title
  FROM merged
)""",
        "links": f"""links AS (
  SELECT subject AS source, object AS target FROM t_page_links_en
  WHERE predicate = '{WIKI_PAGE_LINK}' AND NOT is_literal
    AND strpos(value, '{FILE_NS}') = 0 AND strpos(value, '{CATEGORY_NS}') = 0
)""",
        "art": f"""art AS (
  SELECT dump, object AS category, subject AS member FROM t_article_categories_en
  WHERE predicate IN ('{SUBJECT}', '{BROADER}') AND NOT is_literal
)""",
        "skos": f"""skos AS (
  SELECT dump, object AS category, subject AS member FROM t_skos_categories_en
  WHERE predicate IN ('{SUBJECT}', '{BROADER}') AND NOT is_literal
)""",
        "types": f"""types AS (
  SELECT object AS class, subject AS instance FROM t_instance_types_en
  WHERE predicate = '{RDF_TYPE}' AND NOT is_literal
)""",
        "cats": f"""cats AS (
  SELECT CAST((SELECT count(*) FROM pages) + row_number() OVER (ORDER BY dbpedia) - 1 AS BIGINT) AS id,
         'Category' AS label, dbpedia, {_category_title('dbpedia')} AS title
  FROM (SELECT DISTINCT category AS dbpedia FROM art)
)""",
        "classes": f"""classes AS (
  SELECT CAST((SELECT count(*) FROM pages) + (SELECT count(*) FROM cats)
              + row_number() OVER (ORDER BY dbpedia) - 1 AS BIGINT) AS id,
         'Ontology' AS label, dbpedia, {_class_title('dbpedia')} AS title
  FROM (SELECT DISTINCT class AS dbpedia FROM types)
)""",
        "link_edges": """link_edges AS (
  SELECT s.id AS "start", t.id AS "end", 'HAS_LINK' AS type,
         'Page' AS start_label, l.source AS start_dbpedia, 'Page' AS end_label, l.target AS end_dbpedia
  FROM links l JOIN pages s ON s.dbpedia = l.source JOIN pages t ON t.dbpedia = l.target
)""",
        "member_edges": """member_edges AS (
  SELECT c.id AS "start", p.id AS "end", 'HAS_CATEGORY' AS type,
         'Category' AS start_label, a.category AS start_dbpedia, 'Page' AS end_label, a.member AS end_dbpedia
  FROM art a JOIN cats c ON c.dbpedia = a.category JOIN pages p ON p.dbpedia = a.member
)""",
        "hierarchy_edges": """hierarchy_edges AS (
  SELECT c.id AS "start", k.id AS "end", 'HAS_CATEGORY' AS type,
         'Category' AS start_label, s.category AS start_dbpedia, 'Category' AS end_label, s.member AS end_dbpedia
  FROM skos s JOIN cats c ON c.dbpedia = s.category JOIN cats k ON k.dbpedia = s.member
)""",
        "type_edges": """type_edges AS (
  SELECT o.id AS "start", p.id AS "end", 'HAS_ONTOLOGY' AS type,
         'Ontology' AS start_label, y.class AS start_dbpedia, 'Page' AS end_label, y.instance AS end_dbpedia
  FROM types y JOIN classes o ON o.dbpedia = y.class JOIN pages p ON p.dbpedia = y.instance
)""",
        "all_edges": """all_edges AS (
  SELECT * FROM link_edges UNION ALL SELECT * FROM member_edges
  UNION ALL SELECT * FROM hierarchy_edges UNION ALL SELECT * FROM type_edges
)""",
        "nodes": """nodes AS (
  SELECT label, dbpedia, id FROM pages UNION ALL SELECT label, dbpedia, id FROM cats
  UNION ALL SELECT label, dbpedia, id FROM classes
)""",
        "candidates": """candidates AS (
  SELECT 'HAS_LINK' AS type, source AS start_dbpedia, target AS end_dbpedia,
         source IN (SELECT dbpedia FROM pages) AS has_start, target IN (SELECT dbpedia FROM pages) AS has_end
  FROM links
  UNION ALL
  SELECT 'HAS_CATEGORY', category, member,
         category IN (SELECT dbpedia FROM cats), member IN (SELECT dbpedia FROM pages)
  FROM art
  UNION ALL
  SELECT 'HAS_CATEGORY', category, member,
         category IN (SELECT dbpedia FROM cats), member IN (SELECT dbpedia FROM cats)
  FROM skos
  UNION ALL
  SELECT 'HAS_ONTOLOGY', class, instance,
         class IN (SELECT dbpedia FROM classes), instance IN (SELECT dbpedia FROM pages)
  FROM types
)""",
        "parsed": "parsed AS (\n  "
        + "\n  UNION ALL ".join(
            f"SELECT dump, subject, predicate, object, is_literal, lang, datatype FROM t_{d}" for d in DUMPS
        )
        + "\n)",
        "lines": "lines AS (\n  "
        + "\n  UNION ALL ".join(f"SELECT '{d}' AS dump, value FROM {d}" for d in DUMPS)
        + "\n)",
    }
)

# What each building block reads.
_NEEDS = {
    "wiki": ["t_wikipedia_links_en"],
    "lab": ["t_labels_en"],
    "attrs": ["wiki", "lab"],
    "merged": ["attrs"],
    "pages": ["merged"],
    "links": ["t_page_links_en"],
    "art": ["t_article_categories_en"],
    "skos": ["t_skos_categories_en"],
    "types": ["t_instance_types_en"],
    "cats": ["art", "pages"],
    "classes": ["types", "pages", "cats"],
    "link_edges": ["links", "pages"],
    "member_edges": ["art", "cats", "pages"],
    "hierarchy_edges": ["skos", "cats"],
    "type_edges": ["types", "classes", "pages"],
    "all_edges": ["link_edges", "member_edges", "hierarchy_edges", "type_edges"],
    "nodes": ["pages", "cats", "classes"],
    "candidates": ["links", "art", "skos", "types", "pages", "cats", "classes"],
    "parsed": [f"t_{d}" for d in DUMPS],
}


def _query(body: str, *uses: str) -> str:
    order: list[str] = []

    def visit(name: str) -> None:
        for dep in _NEEDS.get(name, []):
            visit(dep)
        if name not in order:
            order.append(name)

    for name in uses:
        visit(name)
    if not order:
        return body.strip()
    return "WITH " + ",\n".join(_CTES[n] for n in order) + "\n" + body.strip()


def _headered(header_sql: str, body_sql: str) -> str:
    return f"SELECT {header_sql} AS line UNION ALL {body_sql}"


PAGE_NODES_HEADER_SQL = "'dbpedia' || chr(9) || 'id' || chr(9) || 'l:label' || chr(9) || 'wikipedia' || chr(9) || 'title'"
BLOCK_NODES_HEADER_SQL = "'id' || chr(9) || 'l:label' || chr(9) || 'dbpedia' || chr(9) || 'title'"
RELS_HEADER_SQL = "'start' || chr(9) || 'end' || chr(9) || 'type'"

SCAN_DUMP_LINES = _query("SELECT dump, value FROM lines", "lines")
PARSE_TRIPLES = _query("SELECT * FROM parsed", "parsed")
FILTER_PREDICATE = _query(
    f"""SELECT * FROM parsed WHERE predicate IN ('{PRIMARY_TOPIC}', '{LABEL}', '{WIKI_PAGE_LINK}',
    '{SUBJECT}', '{BROADER}', '{RDF_TYPE}')""",
    "parsed",
)
EXCLUDE_NAMESPACES = f"""
SELECT 'wikipedia_links_en' AS dump, value FROM wikipedia_links_en WHERE strpos(value, '{FILE_NS}') = 0
UNION ALL
SELECT 'labels_en', value FROM labels_en WHERE strpos(value, '{FILE_NS}') = 0
UNION ALL
SELECT 'page_links_en', value FROM page_links_en
WHERE strpos(value, '{FILE_NS}') = 0 AND strpos(value, '{CATEGORY_NS}') = 0
""".strip()
UNPARSED_LINES = _query(
    f"""SELECT dump, value,
       CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank'
            WHEN regexp_matches(value, '^\\s*#') THEN 'comment'
            ELSE 'malformed' END AS reason
FROM lines WHERE NOT regexp_matches(value, '{TRIPLE_RE}')""",
    "lines",
)
WIKI_LINKS = _query("SELECT dbpedia, wikipedia FROM wiki", "wiki")
PAGE_LABELS = _query("SELECT dbpedia, title FROM lab", "lab")
DECODE_TITLES = _query(
    f"""SELECT subject AS dbpedia, object AS literal, {_decode('object')} AS title
FROM t_labels_en WHERE predicate = '{LABEL}' AND is_literal""",
    "t_labels_en",
)
UNDECODABLE_TITLES = _query("SELECT dbpedia, literal FROM lab WHERE literal <> '' AND title = ''", "lab")
PAGE_LINKS = _query("SELECT source, target FROM links", "links")
CATEGORY_PAIRS = _query("SELECT * FROM art UNION ALL SELECT * FROM skos", "art", "skos")
TYPE_PAIRS = _query('SELECT class, "instance" FROM types', "types")
DROP_INCOMPLETE = _query("SELECT dbpedia, kind, value FROM attrs", "attrs")
CATEGORY_TITLES = _query(
    f"""SELECT dbpedia, {_category_title('dbpedia')} AS title FROM (
  SELECT DISTINCT dbpedia FROM (
    SELECT subject AS dbpedia FROM t_article_categories_en
    UNION ALL SELECT object FROM t_article_categories_en WHERE NOT is_literal
    UNION ALL SELECT subject FROM t_skos_categories_en
    UNION ALL SELECT object FROM t_skos_categories_en WHERE NOT is_literal)
  WHERE strpos(dbpedia, 'Category:') > 0)""",
    "t_article_categories_en",
    "t_skos_categories_en",
)
CLASS_TITLES = _query("SELECT dbpedia, title FROM classes", "classes")
MERGE_PAGE_ATTRIBUTES = _query("SELECT dbpedia, wikipedia, title FROM merged", "merged")
PAGE_ATTRIBUTE_LISTS = _query(
    """SELECT dbpedia,
       list_sort(coalesce(list(value) FILTER (WHERE kind = 'wikipedia'), [])) AS urls,
       list_sort(coalesce(list(value) FILTER (WHERE kind = 'title'), [])) AS titles
FROM attrs GROUP BY dbpedia""",
    "attrs",
)
GROUP_MEMBERS = _query(
    "SELECT category, list_sort(list(member)) AS members, count(*) AS n_members FROM art GROUP BY category",
    "art",
)
FLATTEN_MEMBERS = _query("SELECT category, member FROM art", "art")
CLASS_INSTANCE_LISTS = _query(
    'SELECT class, list_sort(list("instance")) AS instances, count(*) AS n_instances FROM types GROUP BY class',
    "types",
)
DISTINCT_KEYS = _query(
    """SELECT DISTINCT 'category' AS kind, category AS dbpedia FROM art
UNION ALL SELECT DISTINCT 'class', class FROM types""",
    "art",
    "types",
)
ASSIGN_IDS = _query(
    """SELECT iri, CAST(row_number() OVER (ORDER BY iri) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT subject AS iri FROM parsed)""",
    "parsed",
)
OFFSET_IDS = _query(
    """SELECT 'Category' AS label, dbpedia, id - (SELECT count(*) FROM pages) AS local_id, id FROM cats
UNION ALL
SELECT 'Ontology', dbpedia, id - (SELECT count(*) FROM pages) - (SELECT count(*) FROM cats), id FROM classes""",
    "cats",
    "classes",
)
NODE_DICTIONARY = _query("SELECT dbpedia, id FROM pages", "pages")
MAX_NODE_ID = _query("SELECT label, max(id) AS max_id FROM nodes GROUP BY label", "nodes")
ID_BLOCK_RANGES = _query(
    "SELECT label, min(id) AS first_id, max(id) AS last_id, count(*) AS nodes FROM nodes GROUP BY label",
    "nodes",
)
GRAPH_NODE_DICTIONARY = _query("SELECT label, dbpedia, id FROM nodes", "nodes")
PAGE_NODES = _query("SELECT dbpedia, id, label, wikipedia, title FROM pages", "pages")
CATEGORY_NODES = _query("SELECT id, label, dbpedia, title FROM cats", "cats")
ONTOLOGY_NODES = _query("SELECT id, label, dbpedia, title FROM classes", "classes")
PAGE_RELS = _query('SELECT "start", "end", type FROM link_edges', "link_edges")
ENCODE_PAGE_LINKS = _query('SELECT "start", "end" FROM link_edges', "link_edges")
CATEGORY_RELS = _query(
    'SELECT "start", "end", type FROM member_edges UNION ALL SELECT "start", "end", type FROM hierarchy_edges',
    "member_edges",
    "hierarchy_edges",
)
ENCODE_CATEGORY_MEMBERS = _query('SELECT "start", "end" FROM member_edges', "member_edges")
ENCODE_CATEGORY_HIERARCHY = _query('SELECT "start", "end" FROM hierarchy_edges', "hierarchy_edges")
UNION_EDGES = _query(
    """SELECT "start", "end", 'membership' AS kind FROM member_edges
UNION ALL SELECT "start", "end", 'hierarchy' FROM hierarchy_edges""",
    "member_edges",
    "hierarchy_edges",
)
ONTOLOGY_RELS = _query('SELECT "start", "end", type FROM type_edges', "type_edges")
ENCODE_PAGE_TYPES = _query('SELECT "start", "end" FROM type_edges', "type_edges")
GRAPH_EDGE_LIST = _query('SELECT "start", "end", type FROM all_edges', "all_edges")
DROP_DANGLING_EDGES = _query(
    "SELECT type, start_dbpedia, end_dbpedia FROM candidates WHERE has_start AND has_end", "candidates"
)
DANGLING_EDGE_REPORT = _query(
    """SELECT type, start_dbpedia, end_dbpedia,
       CASE WHEN NOT has_start AND NOT has_end THEN 'both' WHEN NOT has_start THEN 'start' ELSE 'end' END AS missing
FROM candidates WHERE NOT (has_start AND has_end)""",
    "candidates",
)
PAGE_LINK_TITLES = _query(
    """SELECT e."start", e."end", e.start_dbpedia AS source, s.title AS source_title,
       e.end_dbpedia AS target, t.title AS target_title
FROM link_edges e JOIN pages s ON s.id = e."start" JOIN pages t ON t.id = e."end\"""",
    "link_edges",
)
CATEGORY_MEMBERSHIP_TITLES = _query(
    """SELECT e."start" AS category_id, e."end" AS page_id, e.start_dbpedia AS category, c.title AS category_title,
       e.end_dbpedia AS page, p.title AS page_title
FROM member_edges e JOIN cats c ON c.id = e."start" JOIN pages p ON p.id = e."end\"""",
    "member_edges",
)
ONTOLOGY_MEMBERSHIP_TITLES = _query(
    """SELECT e."start" AS class_id, e."end" AS page_id, e.start_dbpedia AS class, o.title AS class_title,
       e.end_dbpedia AS page, p.title AS page_title
FROM type_edges e JOIN classes o ON o.id = e."start" JOIN pages p ON p.id = e."end\"""",
    "type_edges",
)
FORMAT_ROWS = _query(
    f"SELECT {_line('dbpedia', 'id', 'label', 'wikipedia', 'title')} AS line FROM pages", "pages"
)
WRITE_GRAPH_TSV = _query(
    _headered(PAGE_NODES_HEADER_SQL, f"SELECT {_line('dbpedia', 'id', 'label', 'wikipedia', 'title')} FROM pages"),
    "pages",
)
READ_GRAPH_TSV = _query(
    f"""SELECT NULLIF({_field('dbpedia')}, '') AS dbpedia, id, label,
       NULLIF({_field('wikipedia')}, '') AS wikipedia, NULLIF({_field('title')}, '') AS title
FROM pages""",
    "pages",
)
_EDGE_RETURN = 'SELECT "start", "end", type, start_dbpedia, end_dbpedia FROM'
IMPORT_PAGES = _query(f"{_EDGE_RETURN} link_edges", "link_edges")
IMPORT_CATEGORIES = _query(
    f"{_EDGE_RETURN} member_edges UNION ALL {_EDGE_RETURN} hierarchy_edges", "member_edges", "hierarchy_edges"
)
IMPORT_ONTOLOGY = _query(f"{_EDGE_RETURN} type_edges", "type_edges")
IMPORT_GRAPH = _query(
    'SELECT "start", "end", type, start_label, start_dbpedia, end_label, end_dbpedia FROM all_edges', "all_edges"
)
EXPORT_MERGED_TSV = _query(
    f"""SELECT 'page_nodes.csv' AS file, {PAGE_NODES_HEADER_SQL} AS line, true AS is_header
UNION ALL SELECT 'page_nodes.csv', {_line('dbpedia', 'id', 'label', 'wikipedia', 'title')}, false FROM pages
UNION ALL SELECT 'page_rels.csv', {RELS_HEADER_SQL}, true
UNION ALL SELECT 'page_rels.csv', {_line('"start"', '"end"', 'type')}, false FROM link_edges
UNION ALL SELECT 'category_nodes.csv', {BLOCK_NODES_HEADER_SQL}, true
UNION ALL SELECT 'category_nodes.csv', {_line('id', 'label', 'dbpedia', 'title')}, false FROM cats
UNION ALL SELECT 'category_rels.csv', {RELS_HEADER_SQL}, true
UNION ALL SELECT 'category_rels.csv', {_line('"start"', '"end"', 'type')}, false FROM member_edges
UNION ALL SELECT 'category_rels.csv', {_line('"start"', '"end"', 'type')}, false FROM hierarchy_edges
UNION ALL SELECT 'ontology_nodes.csv', {BLOCK_NODES_HEADER_SQL}, true
UNION ALL SELECT 'ontology_nodes.csv', {_line('id', 'label', 'dbpedia', 'title')}, false FROM classes
UNION ALL SELECT 'ontology_rels.csv', {RELS_HEADER_SQL}, true
UNION ALL SELECT 'ontology_rels.csv', {_line('"start"', '"end"', 'type')}, false FROM type_edges""",
    "all_edges",
)
STREAM_PARSE_TRIPLES = _query(
    "SELECT subject, predicate, object, is_literal, lang, datatype FROM t_page_links_en", "t_page_links_en"
)
STREAM_PAGE_RELS = PAGE_RELS
HOT_LINK_TARGETS = _query(
    """SELECT t.target, p.title, t.links, t.links / (SELECT sum(links) FROM (
         SELECT count(*) AS links FROM links GROUP BY target)) AS share
FROM (SELECT target, count(*) AS links FROM links GROUP BY target
      ORDER BY links DESC, target ASC LIMIT 100) t
LEFT JOIN pages p ON p.dbpedia = t.target""",
    "links",
    "pages",
)
IMPORT_SUMMARY = _query(
    f"""SELECT 'page_nodes' AS item, count(*) AS rows FROM pages
UNION ALL SELECT 'page_rels', count(*) FROM link_edges
UNION ALL SELECT 'category_nodes', count(*) FROM cats
UNION ALL SELECT 'category_rels', (SELECT count(*) FROM member_edges) + (SELECT count(*) FROM hierarchy_edges)
UNION ALL SELECT 'ontology_nodes', count(*) FROM classes
UNION ALL SELECT 'ontology_rels', count(*) FROM type_edges
UNION ALL SELECT 'unparsed:' || dump, count(*) FROM lines WHERE NOT regexp_matches(value, '{TRIPLE_RE}') GROUP BY dump
UNION ALL SELECT 'dangling:' || type || ':' ||
       CASE WHEN NOT has_start AND NOT has_end THEN 'both' WHEN NOT has_start THEN 'start' ELSE 'end' END,
       count(*)
FROM candidates WHERE NOT (has_start AND has_end) GROUP BY 1""",
    "all_edges",
    "candidates",
    "lines",
)

ALL: dict[str, str] = {
    "import_graph": IMPORT_GRAPH,
    "import_pages": IMPORT_PAGES,
    "import_categories": IMPORT_CATEGORIES,
    "import_ontology": IMPORT_ONTOLOGY,
    "export_merged_tsv": EXPORT_MERGED_TSV,
    "write_graph_tsv": WRITE_GRAPH_TSV,
    "read_graph_tsv": READ_GRAPH_TSV,
    "scan_dump_lines": SCAN_DUMP_LINES,
    "parse_triples": PARSE_TRIPLES,
    "filter_predicate": FILTER_PREDICATE,
    "exclude_namespaces": EXCLUDE_NAMESPACES,
    "wiki_links": WIKI_LINKS,
    "page_labels": PAGE_LABELS,
    "page_links": PAGE_LINKS,
    "category_pairs": CATEGORY_PAIRS,
    "type_pairs": TYPE_PAIRS,
    "drop_incomplete": DROP_INCOMPLETE,
    "decode_titles": DECODE_TITLES,
    "category_titles": CATEGORY_TITLES,
    "class_titles": CLASS_TITLES,
    "merge_page_attributes": MERGE_PAGE_ATTRIBUTES,
    "assign_ids": ASSIGN_IDS,
    "offset_ids": OFFSET_IDS,
    "node_dictionary": NODE_DICTIONARY,
    "max_node_id": MAX_NODE_ID,
    "distinct_keys": DISTINCT_KEYS,
    "group_members": GROUP_MEMBERS,
    "flatten_members": FLATTEN_MEMBERS,
    "union_edges": UNION_EDGES,
    "page_nodes": PAGE_NODES,
    "page_rels": PAGE_RELS,
    "category_nodes": CATEGORY_NODES,
    "category_rels": CATEGORY_RELS,
    "encode_page_links": ENCODE_PAGE_LINKS,
    "encode_category_members": ENCODE_CATEGORY_MEMBERS,
    "encode_category_hierarchy": ENCODE_CATEGORY_HIERARCHY,
    "encode_page_types": ENCODE_PAGE_TYPES,
    "drop_dangling_edges": DROP_DANGLING_EDGES,
    "format_rows": FORMAT_ROWS,
    "ontology_nodes": ONTOLOGY_NODES,
    "ontology_rels": ONTOLOGY_RELS,
    "page_link_titles": PAGE_LINK_TITLES,
    "category_membership_titles": CATEGORY_MEMBERSHIP_TITLES,
    "ontology_membership_titles": ONTOLOGY_MEMBERSHIP_TITLES,
    "graph_node_dictionary": GRAPH_NODE_DICTIONARY,
    "graph_edge_list": GRAPH_EDGE_LIST,
    "dangling_edge_report": DANGLING_EDGE_REPORT,
    "unparsed_lines": UNPARSED_LINES,
    "undecodable_titles": UNDECODABLE_TITLES,
    "page_attribute_lists": PAGE_ATTRIBUTE_LISTS,
    "class_instance_lists": CLASS_INSTANCE_LISTS,
    "id_block_ranges": ID_BLOCK_RANGES,
    "stream_parse_triples": STREAM_PARSE_TRIPLES,
    "stream_page_rels": STREAM_PAGE_RELS,
    "hot_link_targets": HOT_LINK_TARGETS,
    "import_summary": IMPORT_SUMMARY,
}
