"""The document job on small tables made up for the test."""

from __future__ import annotations

from decimal import Decimal

from ledgerlink.plans.invoices import run_document_job


def test_totals_and_the_list_for_correction(spark, scratch):
    invoices = spark.createDataFrame([("g1", "1", None, 2, "c"), ("g2", "2", None, 2, "lost"), ("g3", "3", None, 4, "c")], "guid string, id string, date_opened timestamp, owner_type int, owner_guid string")
    customers = spark.createDataFrame([("c", "Name", "1", "2", "3", "4")], "guid string, addr_name string, addr_addr1 string, addr_addr2 string, addr_addr3 string, addr_addr4 string")
    priced, unpriced = "A1;Bolt;0,05;pc; 10 ", "A2;Nut;free;pc;19"
    selected = spark.createDataFrame(
        [(2, "ok", priced, 1, "g1", False), (1, "ok", priced, 2, "g1", False), (3, "ok", priced, 9, "g1", True), (4, "ok", priced, 1, "g2", False), (5, "ok", unpriced, 1, "g2", False), (6, "ok", priced, 1, "g3", False)],
        "request_id long, status string, line string, quantity long, invoice_guid string, dry_run boolean",
    )
    paths = run_document_job(invoices, customers, selected, f"{scratch}/out")
    rows = {r["guid"]: r for r in spark.read.parquet(paths["documents"]).collect()}
    assert set(rows) == {"g1", "g2"}
    first = rows["g1"]
    assert [x["quantity"] for x in first["lines"]] == [2, 1]
    # 10 % of 0.15 is 0.015, rounded half up.
    assert (first["recipient"], first["net"], first["tax"], first["gross"]) == ("Name", Decimal("0.15"), Decimal("0.02"), Decimal("0.17"))
    assert (rows["g2"]["recipient"], rows["g2"]["net"], rows["g2"]["gross"]) == (None, None, None)
    assert [r["guid"] for r in spark.read.parquet(paths["without_totals"]).collect()] == ["g2"]
