"""Exact vector search and URL filtering on rows built here, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rareclass.llm import nearest, url_filter
from rareclass.llm.queries import SITE_RULES


@pytest.mark.parametrize("query_block, candidate_block", [(1024, 8192), (16, 32)])
def test_top_products_equal_brute_force(spark, monkeypatch, query_block, candidate_block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", candidate_block)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (400, 40))
    vectors[7] = vectors[8]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (910, [None, 1])], "vec_id long, vector array<long>")
    got = {tuple(r) for r in nearest.top_inner_products(table, F.col("vec_id") % 10 == 0, 5).collect()}
    scores, want = vectors @ vectors.T, set()
    for q in range(0, 400, 10):
        best = sorted((-scores[q, c], c) for c in range(400) if c != q)[:5]
        want |= {(q, k + 1, c, -s) for k, (s, c) in enumerate(best)}
    assert got == want
    assert nearest.top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_repeated_queries_do_not_meet_in_the_driver(spark):
    rows = [(k, [k % 7, 1]) for k in range(50)]
    found = nearest.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.lit(True), 2)
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_urls(spark):
    """The addresses are made up."""
    urls = {"http://www.example.com/en/1": ("allow", "www.example.com/en/"), "http://a.EXAMPLE.com/en/x?q": ("block", "example.com/en/"),
            "https://b.com/": ("allow", "com/"), "https://b.com": ("allow", None), "http://x.net/es/5#t": ("block", "net/es/"),
            "http://notcom/": ("allow", None), None: ("allow", None), "": ("allow", None), "no scheme": ("allow", None)}
    rows = [(k, u) for k, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = url_filter.judge_urls(pages, SITE_RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.verdict, r["rule"]) == list(urls.values())[r.page_id]
    assert url_filter.judge_urls(pages.limit(0), SITE_RULES).count() == 0


def test_mined_rule_blocks_an_unlisted_host(spark):
    """The addresses are made up: pages below /win/ are blocked wherever a rule speaks."""
    rows = [f"http://h{chr(97 + k % 20)}.net/win/{k}" for k in range(60)]
    rows += [f"http://h{chr(97 + k % 20)}.net/news/{k}" for k in range(60)] + ["http://other.org/win/now"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [("block", "net/win/")], 0.05).collect()}
    assert got[120] == "block" and got[60] == "allow"
