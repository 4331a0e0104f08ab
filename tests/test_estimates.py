"""Queries whose result is an estimate or a learned choice, checked against exact values."""

from __future__ import annotations

import math
from collections import Counter

from ledgerlink.plans import catalog, invoices
from oracle import duck_rows


def test_distinct_owners_per_month_within_five_percent(spark, sf001):
    got = {r["month_start"]: r for r in invoices.approx_distinct_owners_by_month(spark, sf001).collect()}
    _, exact = duck_rows(
        "SELECT date_trunc('month', date_opened AT TIME ZONE 'UTC') AS m, count(*), count(DISTINCT owner_guid) "
        "FROM invoices GROUP BY 1",
        sf001,
    )
    assert len(got) == len(exact)
    for month, n, owners in exact:
        row = got[month]
        assert row["invoices"] == n
        assert abs(row["owners"] - owners) <= 0.05 * owners


def test_distinct_terms_per_month_within_five_percent(spark, sf001):
    got = {r["month_start"]: r for r in catalog.approx_distinct_search_terms(spark, sf001).collect()}
    _, exact = duck_rows(
        "SELECT date_trunc('month', requested_at AT TIME ZONE 'UTC') AS m, count(*), "
        "count(DISTINCT trim(regexp_replace(lower(coalesce(search_term, '')), ' +', ' ', 'g'), ' ')) "
        "FROM article_requests GROUP BY 1",
        sf001,
    )
    assert len(got) == len(exact)
    for month, n, terms in exact:
        assert got[month]["requests"] == n
        assert abs(got[month]["distinct_terms"] - terms) <= 0.05 * terms


def test_owner_quantiles_are_counts_with_rank_error_below_one_percent(spark, sf001):
    _, rows = duck_rows("SELECT owner_type, owner_guid, count(*) FROM invoices GROUP BY 1, 2", sf001)
    per_type: dict[int, list[int]] = {}
    for owner_type, _, n in rows:
        per_type.setdefault(owner_type, []).append(n)
    got = {r["owner_type"]: r for r in invoices.approx_owner_invoice_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_type)
    for owner_type, counts in per_type.items():
        counts.sort()
        n = len(counts)
        row = got[owner_type]
        assert row["owners"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = row[name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert ranks, f"{name} {value} is not an actual count"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_default_picks_beat_always_first_hit(spark, sf001):
    suggestions = {r["term"]: r for r in catalog.default_pick_suggestion(spark, sf001).collect()}
    from ledgerlink.operators import catalog as cat

    lines, _, _ = catalog.catalog_lines(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/article_requests.parquet")
    search = cat.SearchResult(requests, lines)
    selected = cat.select_article(search, keep=("search_term",)).where("status = 'ok' AND n_matches >= 2")
    first_hits = {r["term_key"]: r["line_no"] for r in search.ranked().where("place = 1").collect()}
    training = selected.join(search.requests.select("request_id", "term_key"), "request_id").collect()
    assert training
    forms = Counter()
    hits_suggested = hits_first = 0
    for r in training:
        form = " ".join(w for w in (r["search_term"] or "").lower().split(" ") if w)
        forms[form] += 1
        hits_suggested += suggestions[form]["suggested_line_no"] == r["line_no"]
        hits_first += first_hits[r["term_key"]] == r["line_no"]
    assert hits_suggested >= hits_first
    assert {f: suggestions[f]["choices"] for f in forms} == dict(forms)
