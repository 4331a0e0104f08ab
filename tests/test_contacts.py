"""Contact sync and shipping chains on small hand-built tables."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from ledgerlink.operators import contacts as con
from ledgerlink.sources.tables import ACCOUNT_FIELDS

T0 = datetime(2020, 1, 1)


def account(spark_rows, id_, name, description, billing=("B St", "11111", "Bcity", "BS", "DE"), shipping=(None,) * 5):
    fields = dict(zip(ACCOUNT_FIELDS, [name, "Customer", description, *billing, *shipping]))
    spark_rows.append({"id": id_, **fields})


def accounts_df(spark, rows):
    cols = ["id", *ACCOUNT_FIELDS]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))


CONTACT_COLS = "id bigint, dtype string, customernumber string, suppliernumber string, company string, " \
    "firstname string, name string, email string, fk_address bigint, fk_alternatecontact bigint, dateadded timestamp"
ADDRESS_COLS = "id bigint, name string, street string, zip string, city string, countrycode string, dateadded timestamp"


def contact(id_, dtype, number, fk_address=None, fk_alt=None):
    return (id_, dtype, number, None, "old", None, None, None, fk_address, fk_alt, T0)


@pytest.fixture()
def tables(spark):
    rows = []
    # a1 and a2 share number 000001; the smaller id a1 wins.
    account(rows, "a1", "Alpha", "Kundennummer: 000001", shipping=("Dock 1", "22222", "Port", "PS", "DE"))
    account(rows, "a2", "Alpha twin", "Kundennummer: 000001")
    # a3: debtor 3 has an existing shipping contact 30 without address.
    account(rows, "a3", "Gamma", "x\nKUNDENNUMMER: 000003", shipping=(None, None, None, None, None))
    # a4: only a shipping state is set, so no shipping contact is created.
    account(rows, "a4", None, "Kundennummer: 000004", shipping=(None, None, None, "PS", None))
    # a5: number of a creditor only; a6: no number at all.
    account(rows, "a5", "Epsilon", "Kundennummer: 000005")
    account(rows, "a6", "Zeta", "nothing here")
    accounts = accounts_df(spark, rows)
    contacts = spark.createDataFrame(
        [
            contact(1, "Debitor", "000001", fk_address=10),
            contact(3, "debitor ", "000003", fk_alt=30),
            contact(30, None, None),
            contact(4, "Debitor", "000004"),
            contact(5, "Creditor", "000005", fk_address=11),
        ],
        CONTACT_COLS,
    )
    addresses = spark.createDataFrame(
        [(10, "old", "old", "old", "old", "old", T0), (11, "old", "old", "old", "old", "old", T0)], ADDRESS_COLS
    )
    return accounts, contacts, addresses


def test_lookup_and_new_ids(spark, tables):
    accounts, contacts, addresses = tables
    sync = con.ContactSync(accounts, contacts, addresses)
    lookup = {r["contact_id"]: (r["account_id"], r["ref"]) for r in sync.lookup.collect()}
    assert lookup == {1: ("a1", "000001"), 3: ("a3", "000003"), 4: ("a4", "000004")}
    new = [tuple(r) for r in sync.new_contacts.collect()]
    assert new == [(31, 1, "Alpha")]
    allocated = sorted(tuple(r) for r in sync.allocated.collect())
    # owners: 3 and 4 (no address), shipping contact 30 (no address), new contact 31.
    assert allocated == [(3, 12), (4, 13), (30, 14), (31, 15)]


def test_companies_addresses_and_new_contacts(spark, tables):
    accounts, contacts, addresses = tables
    sync = con.ContactSync(accounts, contacts, addresses)
    new_contacts = {r["id"]: r for r in sync.new_contacts_table().collect()}
    assert new_contacts[1]["company"] == "Alpha" and new_contacts[1]["fk_alternatecontact"] == 31
    assert new_contacts[3]["company"] == "Gamma" and new_contacts[3]["fk_address"] == 12
    assert new_contacts[30]["company"] == "Gamma" and new_contacts[30]["fk_address"] == 14
    assert new_contacts[4]["company"] is None and new_contacts[4]["fk_alternatecontact"] is None
    assert new_contacts[5]["company"] == "old"
    assert new_contacts[31]["company"] == "Alpha" and new_contacts[31]["fk_address"] == 15
    assert new_contacts[31]["dtype"] is None and new_contacts[31]["dateadded"] is not None
    addr = {r["id"]: tuple(r)[1:6] for r in sync.new_addresses_table().collect()}
    assert addr[10] == ("Alpha", "B St", "11111", "Bcity", "DE")
    assert addr[11] == ("old",) * 5
    assert addr[12] == ("Gamma", "B St", "11111", "Bcity", "DE")
    assert addr[14] == ("Gamma", None, None, None, None)
    assert addr[15] == ("Alpha", "Dock 1", "22222", "Port", "DE")
    assert addr[13] == (None, "B St", "11111", "Bcity", "DE")
    assert len(addr) == 6


def test_rerun_on_output_changes_nothing(spark, tables, scratch):
    accounts, contacts, addresses = tables
    sync = con.ContactSync(accounts, contacts, addresses)
    c1, a1 = sync.new_contacts_table(), sync.new_addresses_table()
    c1.write.parquet(f"{scratch}/c1")
    a1.write.parquet(f"{scratch}/a1")
    c1, a1 = spark.read.parquet(f"{scratch}/c1"), spark.read.parquet(f"{scratch}/a1")
    again = con.ContactSync(accounts, c1, a1)
    assert again.new_contacts.count() == 0 and again.allocated.count() == 0
    assert sorted(map(tuple, again.new_contacts_table().collect())) == sorted(map(tuple, c1.collect()))
    assert sorted(map(tuple, again.new_addresses_table().collect())) == sorted(map(tuple, a1.collect()))


def test_change_preview_matches_what_the_sync_writes(spark, tables):
    accounts, contacts, addresses = tables
    got = {r["ref"]: r.asDict() for r in con.sync_changes(accounts, contacts, addresses).collect()}
    view = lambda r: (r["status"], r["debtors"], r["contact_id"], r["company_changes"], r["billing_address"],
                      r["billing_fields"], r["shipping_contact"], r["shipping_address"], r["shipping_fields"])
    assert {k: view(r) for k, r in got.items()} == {
        "000001": ("ready", 1, 1, 1, "update", 5, "create", "create", 5),
        "000003": ("ready", 1, 3, 2, "create", 5, "existing", "create", 1),
        "000004": ("ready", 1, 4, 1, "create", 4, "none", None, 0),
        "000005": ("no_contact", 0, None, None, None, None, None, None, None),
    }
    sync = con.ContactSync(accounts, contacts, addresses)
    rows = got.values()
    assert sync.new_contacts.count() == sum(r["shipping_contact"] == "create" for r in rows)
    creates = sum(r["billing_address"] == "create" for r in rows) + sum(r["shipping_address"] == "create" for r in rows)
    assert sync.allocated.count() == creates
    old = {r["id"]: r["company"] for r in contacts.collect()}
    new = {r["id"]: r["company"] for r in sync.companies().collect()}
    assert sum(old[i] != new[i] for i in old) == sum(r["company_changes"] or 0 for r in rows)


def test_change_preview_lists_ambiguous_numbers(spark, tables):
    accounts, contacts, addresses = tables
    twin = spark.createDataFrame([contact(7, "Debitor", "000003")], CONTACT_COLS)
    got = {r["ref"]: r for r in con.sync_changes(accounts, contacts.unionByName(twin), addresses).collect()}
    assert (got["000003"]["status"], got["000003"]["debtors"], got["000003"]["contact_id"]) == ("ambiguous", 2, None)
    assert got["000001"]["status"] == "ready"


def test_ambiguous_number_is_left_out_and_reported(spark, tables):
    accounts, contacts, addresses = tables
    twin = contacts.unionByName(spark.createDataFrame([contact(2, "Debitor", "000001 ")], CONTACT_COLS))
    sync = con.ContactSync(accounts, twin, addresses)
    assert {r["contact_id"] for r in sync.lookup.collect()} == {3, 4}
    assert sync.new_contacts_table().where("id in (1, 2) and company = 'old'").count() == 2
    reported = sorted(tuple(r) for r in con.ambiguous_contacts(accounts, twin).collect())
    assert reported == [("000001", "a1", 1), ("000001", "a1", 2)]


def test_a_write_to_a_missing_address_is_lost_though_its_id_is_new(spark, tables):
    accounts, contacts, addresses = tables
    # Contact 1 links to address 12, which doesn't exist and is then given to contact 3.
    moved = contacts.where("id <> 1").unionByName(spark.createDataFrame([contact(1, "Debitor", "000001", fk_address=12)], CONTACT_COLS))
    sync = con.ContactSync(accounts, moved, addresses)
    assert (3, 12) in {tuple(r) for r in sync.allocated.collect()}
    assert [r["name"] for r in sync.new_addresses_table().where("id = 12").collect()] == ["Gamma"]


def walk(links: dict[int, int | None], start: int) -> tuple[int, int, str]:
    """Brute-force walk of one shipping chain: (hops, end, status)."""
    seen = {start}
    cur, hops = start, 0
    while True:
        nxt = links[cur]
        if nxt is None:
            return hops, cur, "ends"
        if nxt not in links:
            return hops, cur, "dangling"
        if nxt in seen:
            return hops, cur, "cycle"
        seen.add(nxt)
        cur, hops = nxt, hops + 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shipping_chains_match_brute_force(spark, seed):
    rng = random.Random(seed)
    ids = list(range(1, 61))
    links: dict[int, int | None] = {}
    for i in ids:
        r = rng.random()
        links[i] = None if r < 0.3 else rng.randint(1, 75)  # ids above 60 dangle
    links[61] = 61  # a self-link
    links[62], links[63], links[64] = 63, 64, 62  # a three-cycle
    links[65] = 62  # a tail into that cycle
    rows = [contact(i, None, None, fk_alt=n) for i, n in links.items()]
    got = {r["contact_id"]: (r["hops"], r["end_contact_id"], r["status"])
           for r in con.shipping_chains(spark, spark.createDataFrame(rows, CONTACT_COLS)).collect()}
    expected = {i: walk(links, i) for i, n in links.items() if n is not None}
    assert got == expected
