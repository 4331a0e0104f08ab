"""Hand-written edge cases of extraction, quantities, search and address mapping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import catalog as cat
from ledgerlink.operators.addresses import format_address, has_shipping_address
from ledgerlink.operators.references import extract_reference
from ledgerlink.profiles import CUSTOMER
from ledgerlink.sources.catalog_file import read_catalog_file
from ledgerlink.sources.tables import ACCOUNT_FIELDS

ACCOUNT_SCHEMA = ", ".join(f"{c} string" for c in ["id", *ACCOUNT_FIELDS])


def accounts(spark, descriptions):
    rows = [(f"a{i:02d}", f"n{i}", "Customer", d, *([None] * 10)) for i, d in enumerate(descriptions)]
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


EXTRACTION = [
    ("Kundennummer: 000042", "000042"),
    ("KUNDENNUMMER: 000042", "000042"),
    ("Kundennummer:000042\nx", "000042\n"),
    ("Kundennummer:  000042", "00004"),
    ("Kundennummer: 0000427", "000042"),
    ("Kundennummer: 42 Bonn", "42 Bon"),
    ("Kundennummer: 000001 Kundennummer: 000002", "000001"),
    ("Kundennummer:", ""),
    ("Kundennummer:\t000042", "\t000042"),
    ("x kundennummer: ÄÖÜß12 y", "ÄÖÜß12"),
]


def test_reference_window(spark):
    got = {
        r["account_id"]: r["ref"]
        for r in extract_reference(accounts(spark, [d for d, _ in EXTRACTION] + ["hello", None]), CUSTOMER).collect()
    }
    assert got == {f"a{i:02d}": ref for i, (_, ref) in enumerate(EXTRACTION)}


QUANTITIES = [
    (None, 1, True), ("3", 3, True), ("0", 0, True), ("007", 7, True), ("", None, False),
    ("-1", None, False), ("1.5", None, False), (" 2", None, False), ("2 ", None, False),
    ("٣", None, False), ("9223372036854775807", 9223372036854775807, True),
    ("9223372036854775808", None, False), ("5\n", None, False), ("+4", None, False),
]


def test_quantity_validation(spark):
    df = spark.createDataFrame([(i, q) for i, (q, _, _) in enumerate(QUANTITIES)], "request_id bigint, quantity string")
    got = {r["request_id"]: (r["quantity"], r["valid"]) for r in cat.validate_quantity(df).collect()}
    assert got == {i: (v, ok) for i, (_, v, ok) in enumerate(QUANTITIES)}


CATALOG = ["id;description;price", "1;Steel nuts M4;0,10", "2;Brass nuts M4;0,25", "3;Bolt;1,00;x;y", "4;Washer",
           "5;Größe Übermaß [x] a.b*c;9", "6;Spring K-9 ſign;1"]

# (term, quantity, pick, status, line chosen, quantity out)
REQUESTS = [
    ("steel m4", "3", None, "ok", 2, 3),
    ("m4 steel", None, None, "no_match", None, 1),
    ("nuts", None, None, "nothing_selected", None, 1),
    ("nuts", None, 1, "ok", 2, 1),
    ("NUTS", None, 2, "ok", 3, 1),
    ("nuts", None, 3, "nothing_selected", None, 1),
    ("bolt 1,00", None, None, "ok", 4, 1),
    ("washer", None, None, "ok", 5, 1),
    ("price", None, None, "no_match", None, 1),
    ("bolt", "0", None, "ok", 4, 0),
    ("bolt", "-1", None, "invalid_quantity", None, None),
    ("bolt", "1.5", None, "invalid_quantity", None, None),
    ("bolt", "", None, "invalid_quantity", None, None),
    ("gröSSe", None, None, "no_match", None, 1),
    ("GRÖSSE übermaß", None, None, "no_match", None, 1),
    ("größe ÜBERMASS", None, None, "no_match", None, 1),
    ("GRÖßE   übermaß", None, None, "ok", 6, 1),
    ("[x]", None, None, "ok", 6, 1),
    ("a.b*c", None, None, "ok", 6, 1),
    ("a.c", None, None, "no_match", None, 1),
    ("k-9 SIGN", None, None, "ok", 7, 1),
    ("", None, 4, "ok", 5, 1),
    (None, None, None, "nothing_selected", None, 1),
    ("   ", None, 7, "nothing_selected", None, 1),
]


def test_catalog_requests(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(CATALOG)], "line_no bigint, line string")
    header_no, _ = cat.header_line(lines)
    reqs = spark.createDataFrame(
        [(i, t, q, p, False) for i, (t, q, p, *_) in enumerate(REQUESTS)],
        "request_id bigint, search_term string, quantity string, pick int, autocomplete boolean",
    )
    selected = cat.select_article(cat.SearchResult(reqs, cat.article_lines(lines, header_no)))
    got = {r["request_id"]: (r["status"], r["line_no"], r["quantity"]) for r in selected.collect()}
    assert got == {i: (s, ln, q) for i, (_, _, _, s, ln, q) in enumerate(REQUESTS)}
    built = {r["request_id"]: tuple(r)[1:] for r in cat.build_invoice_lines(selected).collect()}
    assert built[0] == ("1 - Steel nuts M4", cat.INVOICE_ACTION, cat.INCOME_ACCOUNT, 3, "0,10")
    assert built[7][-1] == ""


def test_empty_catalog_fails(spark):
    empty = spark.createDataFrame([], "line_no bigint, line string")
    with pytest.raises(cat.CatalogHeaderError):
        cat.header_line(empty)


def test_catalog_file_round_trip(spark, scratch):
    lines = ["id;description;price"] + [f"A{i:07d};Artikel {i} ü;{i},50" for i in range(5000)] + ["", "x;y"]
    path = f"{scratch}/articles.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_catalog_file(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r["line_no"], r["line"]) for r in got] == [(i + 1, line) for i, line in enumerate(lines)]


def test_address_lines_and_shipping_flag(spark):
    rows = [
        ("a1", "N", None, None, "B1", None, "Bonn", "NRW", "DE", None, None, None, None, None),
        ("a2", "N", None, None, "B2", "", "", None, None, " ", "", "", "ST", ""),
        ("a3", None, None, None, None, "5", "X", None, None, None, None, None, "ST", None),
        ("a4", "N", None, None, None, None, None, None, None, "\t", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ACCOUNT_SCHEMA)
    billing = {r["account_id"]: tuple(r)[1:] for r in format_address(df, "billing").collect()}
    assert billing["a1"] == ("N", "B1", None, "NRW", "DE")
    assert billing["a2"] == ("N", "B2", " ", None, None)
    assert billing["a3"] == (None, None, "5 X", None, None)
    flags = {r["account_id"]: r["has_shipping"] for r in has_shipping_address(df).collect()}
    assert flags == {"a1": False, "a2": False, "a3": False, "a4": True}


def test_no_python_udf_or_cartesian_in_search_plan(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(CATALOG)], "line_no bigint, line string")
    reqs = spark.createDataFrame([(1, "nuts", None, None, False)], "request_id bigint, search_term string, quantity string, pick int, autocomplete boolean")
    plan = cat.select_article(cat.SearchResult(reqs, lines.where(F.col("line_no") > 1)))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
