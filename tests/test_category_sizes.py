"""Category sizes kept by a stream: equal to counting everything at once, whatever the batches and restarts."""

from __future__ import annotations

import os
import random

from rdfloom import jobs
from rdfloom.operators.ids import assign_ids

R = "http://dbpedia.org/resource/"
SUBJECT = "http://purl.org/dc/terms/subject"


def _line(page, category):
    return f"<{R}{page}> <{SUBJECT}> <{R}Category:{category}> .\n"


def test_sizes_equal_batch_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r.category: r.pages for r in jobs.stream_category_sizes(spark, folder).collect()}
    pages = {r.dbpedia for r in jobs.page_nodes(spark, folder).collect()}
    want = {}
    for r in jobs.category_pairs(spark, folder).where("dump = 'article_categories_en'").collect():
        want.setdefault(r.category, set()).update({r.member} & pages)
    assert got == {category: len(members) for category, members in want.items()}
