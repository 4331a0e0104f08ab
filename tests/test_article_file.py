"""Invoice lines from an article file, its failures, and months in other time zones."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlink.functions.graph import connected_components
from ledgerlink.functions.text import utc_month
from ledgerlink.plans.catalog import invoice_lines_from_file
from ledgerlink.sources.catalog_file import CatalogHeaderError


def test_lines_are_found_by_their_number_in_the_file(spark, scratch):
    with open(f"{scratch}/articles.csv", "w", newline="") as f:
        f.write("id;description;price;unit;vat\n\nA1;red\rnuts;1,50;kg;7\nA2;bolts;2,00;kg;7\n")
    requests = spark.createDataFrame(
        [(1, "nuts", "2"), (2, "bolts", "1"), (3, "description", "1")], "request_id long, search_term string, quantity string"
    ).selectExpr("*", "cast(null as int) pick", "true autocomplete", "false dry_run", "'g' invoice_guid", "timestamp'2026-01-01' requested_at")
    got = {r.request_id: (r.status, r.line_no) for r in invoice_lines_from_file(spark, f"{scratch}/articles.csv", requests).collect()}
    assert got == {1: ("ok", 3), 2: ("ok", 4), 3: ("no_match", None)}
    open(f"{scratch}/empty.csv", "w").close()
    with pytest.raises(CatalogHeaderError):
        invoice_lines_from_file(spark, f"{scratch}/empty.csv", requests)
    with pytest.raises(AnalysisException):
        invoice_lines_from_file(spark, f"{scratch}/missing.csv", requests)


def test_months_are_utc_in_any_session(spark):
    times = spark.sql("select timestamp'2026-02-01 00:30:00 UTC' t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert times.select(F.unix_timestamp(utc_month(F.col("t")))).first()[0] == 1_769_904_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_long_chain_is_one_component_in_few_rounds(spark):
    """The smallest node at one end, the second smallest at the other, rising towards the first."""
    order, rounds = [0, *range(1_023, 0, -1)], []
    found = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"), rounds.append)
    assert found.select("component").distinct().count() == 1 and found.count() == 1_024
    assert len(rounds) <= 20
