"""Plan checks: no Python in the import, pushed-down scans, one regex pass and no single-task exchange."""

from __future__ import annotations

import os

from rdfloom import jobs, vocab
from rdfloom.operators.extract import page_links
from rdfloom.sources.dumps import read_dump


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_jobs_use_no_python_and_no_single_partition(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("page_rels", "category_rels", "ontology_rels", "page_nodes", "import_graph"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "Python" not in plan, name
        assert "SinglePartition" not in plan, name


def test_link_scan_pushes_the_prefilter_and_matches_once(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", vocab.PAGE_LINKS + ".parquet")
    df = page_links(read_dump(spark, path))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(value), Not(StringContains(value,http://dbpedia.org/resource/File:))" in plan
    assert "Contains(value#" in plan and "<http://dbpedia.org/ontology/wikiPageWikiLink>)" in plan
    assert plan.count("regexp_replace") == 1
    assert "Generate inline" in plan
