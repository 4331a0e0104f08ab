"""The search-cost report agrees with the request matches and a direct scan of the catalog."""

from __future__ import annotations

from collections import Counter

from ledgerlink.functions.text import ONE_CASE
from ledgerlink.plans import catalog


def test_candidates_cover_matches_and_equal_a_scan(spark, sf0001):
    report = {r["term_key"]: r for r in catalog.catalog_search_candidates(spark, sf0001).collect()}
    keyed = catalog.cat.keyed_requests(spark.read.parquet(f"{sf0001}/article_requests.parquet"))
    per_key = Counter(r["term_key"] for r in keyed.select("term_key").collect())
    assert {k: r["requests"] for k, r in report.items()} == dict(per_key)

    counts = catalog.count_matches(spark, sf0001).join(keyed.select("request_id", "term_key"), "request_id")
    matches = {r["term_key"]: r["n_matches"] for r in counts.select("term_key", "n_matches").distinct().collect()}
    assert {k: r["matches"] for k, r in report.items()} == matches

    lines, _, _ = catalog.catalog_lines(spark, sf0001)
    table = str.maketrans(*ONE_CASE)
    folded = [r["line"].translate(table).lower() for r in lines.select("line").collect()]
    for key, row in report.items():
        if key is None:
            continue
        assert row["matches"] <= row["candidates"]
        assert row["candidates"] == sum(1 for line in folded if row["index_gram"] in line)
