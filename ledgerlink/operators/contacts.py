"""Syncing CRM accounts into the billing program's contacts and addresses.

A debtor contact carries the ledger customer number that CRM accounts
reference.  For each winning reference the sync

* finds the debtor contact with that number (a number that two debtors carry is left
  out and reported),
* sets the company of the contact and of its shipping contact to the
  account name,
* creates a shipping contact where the account has a shipping address but
  the contact has none,
* writes the billing address to the contact's address and the shipping
  address to the shipping contact's, creating addresses where needed.

Everything is a fixed number of joins and aggregations; there is no loop
over links.  New ids are the table's largest id plus a distributed rank, so
they are unique, deterministic and above all existing ones.  A target
written several times takes the write of the smallest main contact id,
billing before shipping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions.ranking import allocate_ids
from ledgerlink.functions.text import norm
from ledgerlink.operators.addresses import has_shipping_expr
from ledgerlink.operators.references import extract_reference, pick_winner
from ledgerlink.profiles import CONTACT, SyncProfile
from ledgerlink.sources.store import materialize
from ledgerlink.sources.tables import ACCOUNT_FIELDS

ADDRESS_VALUE_COLUMNS = ("name", "street", "zip", "city", "countrycode")


def winners(accounts: DataFrame, profile: SyncProfile = CONTACT) -> DataFrame:
    """Winning account per customer number, with the fields the sync writes."""
    carry = [f for f in ACCOUNT_FIELDS if f.startswith(("billing_", "shipping_"))]
    refs = extract_reference(accounts, profile, carry=carry)
    return pick_winner(refs).withColumn("has_shipping", has_shipping_expr())


def debtors(contacts: DataFrame, profile: SyncProfile = CONTACT) -> DataFrame:
    """Debtor contacts with their normalised customer number as ``key``."""
    return contacts.where(norm(F.col("dtype")) == "debitor").withColumn(
        "key", norm(F.col("customernumber"), profile.ignore_accents)
    )


def _matched_debtors(accounts: DataFrame, contacts: DataFrame, profile: SyncProfile) -> DataFrame:
    """Each winner with every debtor contact of its number, and how many there are."""
    deb = debtors(contacts, profile).select(
        F.col("id").alias("contact_id"), "key", F.col("fk_address"), F.col("fk_alternatecontact")
    )
    per_key = deb.groupBy(F.col("key").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    win = winners(accounts, profile)
    win = win.join(per_key, win["ref_key"] == F.col("_k")).drop("_k")
    return win.join(deb, win["ref_key"] == deb["key"]).drop("key")


def lookup_contacts(accounts: DataFrame, contacts: DataFrame, profile: SyncProfile = CONTACT) -> DataFrame:
    """``contact_id, account_id, ref`` plus the winner's fields, per matched debtor.

    A number that several debtor contacts carry gives no row: none of them is
    chosen, and ``ambiguous_contacts`` reports it.
    """
    return _matched_debtors(accounts, contacts, profile).where("_n = 1").drop("_n")


def ambiguous_contacts(accounts: DataFrame, contacts: DataFrame, profile: SyncProfile = CONTACT) -> DataFrame:
    """``ref, account_id, contact_id``: each debtor contact of a number that several carry."""
    return _matched_debtors(accounts, contacts, profile).where("_n > 1").select("ref", "account_id", "contact_id")


def contact_links(contacts: DataFrame) -> DataFrame:
    """Each contact with its address, shipping contact and that contact's address."""
    ship = contacts.select(F.col("id").alias("_ship_id"), F.col("fk_address").alias("shipping_address_id"))
    joined = contacts.join(ship, F.col("fk_alternatecontact") == F.col("_ship_id"), "left")
    return joined.select(
        F.col("id").alias("contact_id"),
        F.col("fk_address").alias("address_id"),
        F.col("fk_alternatecontact").alias("shipping_contact_id"),
        "shipping_address_id",
    )


def ensure_shipping_contact(lookup: DataFrame, taken: DataFrame) -> DataFrame:
    """``new_contact_id, main_contact_id, company`` for debtors needing a shipping contact.

    New ids are above every ``id`` of ``taken``.
    """
    need = lookup.where(F.col("fk_alternatecontact").isNull() & F.col("has_shipping")).select(
        F.col("contact_id").alias("main_contact_id"), F.col("account_name").alias("company")
    )
    ranked = allocate_ids(need, taken, "main_contact_id", "new_contact_id")
    return ranked.select("new_contact_id", "main_contact_id", "company")


def _existing_shipping(lookup: DataFrame, contacts: DataFrame) -> DataFrame:
    """Existing shipping contacts of matched debtors: ``main_contact_id, ship_id, ship_fk_address``."""
    ship = contacts.select(F.col("id").alias("ship_id"), F.col("fk_address").alias("ship_fk_address"))
    return lookup.select(F.col("contact_id").alias("main_contact_id"), "fk_alternatecontact").join(
        ship, F.col("fk_alternatecontact") == F.col("ship_id"), "inner"
    ).drop("fk_alternatecontact")


def allocate_address_ids(
    lookup: DataFrame, contacts: DataFrame, taken: DataFrame, new_contacts: DataFrame
) -> DataFrame:
    """``owner_contact_id, address_id`` for every written contact without an address.

    New ids are above every ``id`` of ``taken``.
    """
    owners = (
        lookup.where(F.col("fk_address").isNull()).select(F.col("contact_id").alias("owner_contact_id"))
        .unionByName(
            _existing_shipping(lookup, contacts)
            .where(F.col("ship_fk_address").isNull())
            .select(F.col("ship_id").alias("owner_contact_id"))
        )
        .unionByName(new_contacts.select(F.col("new_contact_id").alias("owner_contact_id")))
        .distinct()
    )
    return allocate_ids(owners, taken, "owner_contact_id", "address_id")


def _company_writes(lookup: DataFrame, contacts: DataFrame) -> DataFrame:
    """``target_id, main, prio, company`` for billing (0) and existing shipping (1) contacts."""
    billing = lookup.select(
        F.col("contact_id").alias("target_id"), F.col("contact_id").alias("main"),
        F.lit(0).alias("prio"), F.col("account_name").alias("company"),
    )
    shipping = _existing_shipping(lookup, contacts).join(
        lookup.select(F.col("contact_id").alias("_m"), "account_name"), F.col("main_contact_id") == F.col("_m")
    ).select(
        F.col("ship_id").alias("target_id"), F.col("main_contact_id").alias("main"),
        F.lit(1).alias("prio"), F.col("account_name").alias("company"),
    )
    return billing.unionByName(shipping)


def _first_write(writes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per ``key``, the values of the write with the smallest (main, prio)."""
    best = writes.groupBy(key).agg(F.min(F.struct("main", "prio", *values)).alias("_w"))
    return best.select(key, *[F.col("_w")[v].alias(v) for v in values])


def set_company(lookup: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every contact; matched debtors and their shipping contacts get the account name."""
    first = _first_write(_company_writes(lookup, contacts), "target_id", ["company"]).select(
        F.col("target_id").alias("_t"), F.col("company").alias("_company")
    )
    joined = contacts.join(first, F.col("id") == F.col("_t"), "left")
    return joined.select(
        *[
            F.when(F.col("_t").isNotNull(), F.col("_company")).otherwise(F.col(c)).alias(c) if c == "company" else F.col(c)
            for c in contacts.columns
        ]
    )


def _address_values(kind: str) -> list[Column]:
    p = f"{kind}_address_"
    return [
        F.col("account_name").alias("name"),
        F.col(p + "street").alias("street"),
        F.col(p + "postal_code").alias("zip"),
        F.col(p + "city").alias("city"),
        F.col(p + "country").alias("countrycode"),
    ]


def address_writes(
    lookup: DataFrame, contacts: DataFrame, new_contacts: DataFrame, allocated: DataFrame
) -> DataFrame:
    """``address_id, creates, main, prio, name, street, zip, city, countrycode`` per write.

    Billing values go to the debtor's address, shipping values to its
    existing or new shipping contact's address; a contact without an
    address writes to its allocated id.
    """
    alloc = allocated.select(F.col("owner_contact_id").alias("_owner"), F.col("address_id").alias("_alloc"))
    billing = lookup.select(
        F.col("contact_id").alias("_target"), F.col("fk_address").alias("_fk"),
        F.col("contact_id").alias("main"), F.lit(0).alias("prio"), *_address_values("billing"),
    )
    existing = _existing_shipping(lookup, contacts).join(
        lookup.select(F.col("contact_id").alias("_m"), *[c for c in lookup.columns if c.startswith("shipping_")], "account_name"),
        F.col("main_contact_id") == F.col("_m"),
    ).select(
        F.col("ship_id").alias("_target"), F.col("ship_fk_address").alias("_fk"),
        F.col("main_contact_id").alias("main"), F.lit(1).alias("prio"), *_address_values("shipping"),
    )
    created = new_contacts.join(
        lookup.select(F.col("contact_id").alias("_m"), *[c for c in lookup.columns if c.startswith("shipping_")], "account_name"),
        F.col("main_contact_id") == F.col("_m"),
    ).select(
        F.col("new_contact_id").alias("_target"), F.lit(None).cast("bigint").alias("_fk"),
        F.col("main_contact_id").alias("main"), F.lit(1).alias("prio"), *_address_values("shipping"),
    )
    writes = billing.unionByName(existing).unionByName(created)
    with_alloc = writes.join(alloc, F.col("_target") == F.col("_owner"), "left")
    return with_alloc.select(
        F.coalesce(F.col("_fk"), F.col("_alloc")).alias("address_id"), F.col("_fk").isNull().alias("creates"),
        "main", "prio", *ADDRESS_VALUE_COLUMNS,
    )


def upsert_address(addresses: DataFrame, writes: DataFrame, allocated: DataFrame) -> DataFrame:
    """The whole new addresses table: written rows updated, allocated ids added.

    A write through a contact's own link to an address that isn't in the table
    is lost, also if that id is now given to a new address.  New rows get the
    current time as ``dateadded``.
    """
    first = _first_write(writes.where("not creates"), "address_id", list(ADDRESS_VALUE_COLUMNS))
    new = _first_write(writes.where("creates"), "address_id", list(ADDRESS_VALUE_COLUMNS))
    upd = first.select(F.col("address_id").alias("_a"), *[F.col(c).alias(f"_new_{c}") for c in ADDRESS_VALUE_COLUMNS])
    joined = addresses.join(upd, F.col("id") == F.col("_a"), "left")
    updated = joined.select(
        *[
            F.when(F.col("_a").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in ADDRESS_VALUE_COLUMNS else F.col(c)
            for c in addresses.columns
        ]
    )
    new_ids = allocated.select(F.col("address_id").alias("_a"))
    created = new.join(new_ids, F.col("address_id") == F.col("_a"), "left_semi")
    types = dict(addresses.dtypes)
    new_rows = created.select(
        *[
            (F.col("address_id") if c == "id" else F.current_timestamp() if c == "dateadded"
             else F.col(c) if c in ADDRESS_VALUE_COLUMNS else F.lit(None)).cast(types[c]).alias(c)
            for c in addresses.columns
        ]
    )
    return updated.unionByName(new_rows)


def sync_contacts(
    companies: DataFrame, new_contacts: DataFrame, allocated: DataFrame
) -> DataFrame:
    """The whole new contacts table.

    ``companies`` is ``set_company``'s output; allocated address ids fill
    ``fk_address``, new shipping contacts are linked from their main
    contact and appended with only id, company and address set.
    """
    alloc = allocated.select(F.col("owner_contact_id").alias("_o"), F.col("address_id").alias("_addr"))
    links = new_contacts.select(F.col("main_contact_id").alias("_main"), F.col("new_contact_id").alias("_new"))
    joined = companies.join(alloc, F.col("id") == F.col("_o"), "left").join(links, F.col("id") == F.col("_main"), "left")
    existing = joined.select(
        *[
            F.coalesce(F.col("_addr"), F.col("fk_address")).alias(c) if c == "fk_address"
            else F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c) if c == "fk_alternatecontact"
            else F.col(c)
            for c in companies.columns
        ]
    )
    types = dict(companies.dtypes)
    created = new_contacts.join(alloc, F.col("new_contact_id") == F.col("_o"), "left")
    values = {"id": F.col("new_contact_id"), "company": F.col("company"), "fk_address": F.col("_addr"),
              "dateadded": F.current_timestamp()}
    new_rows = created.select(
        *[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in companies.columns]
    )
    return existing.unionByName(new_rows)


def contact_cards(contacts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each contact with its company and address, and its shipping contact's.

    What no link leads to is NULL.
    """
    address = lambda prefix: addresses.select(
        F.col("id").alias(f"_{prefix}id"), F.col("name").alias(f"{prefix}address_name"),
        *[F.col(c).alias(prefix + c) for c in ADDRESS_VALUE_COLUMNS if c != "name"],
    )
    shipping = contacts.select(F.col("id").alias("_ship"), F.col("company").alias("shipping_company"), F.col("fk_address").alias("_ship_fk"))
    values = lambda prefix: [f"{prefix}{c}" for c in ("address_name", *[c for c in ADDRESS_VALUE_COLUMNS if c != "name"])]
    return (
        contacts.join(address(""), F.col("fk_address") == F.col("_id"), "left")
        .join(shipping, F.col("fk_alternatecontact") == F.col("_ship"), "left")
        .join(address("shipping_"), F.col("_ship_fk") == F.col("_shipping_id"), "left")
        .select(
            contacts["id"].alias("contact_id"), contacts["company"], F.col("fk_address").alias("address_id"), *values(""),
            F.col("fk_alternatecontact").alias("shipping_contact_id"), "shipping_company", *values("shipping_"),
        )
    )


def _address_change(fk: Column, found: Column, new: list[Column], old: list[Column]) -> tuple[Column, Column]:
    """What a write does to one address: 'create', 'update', 'same' or 'lost',
    and how many of its five fields change (against NULLs when created)."""
    diffs = [(~n.eqNullSafe(o)).cast("int") for n, o in zip(new, old)]
    created = [n.isNotNull().cast("int") for n in new]
    changed = F.when(fk.isNull(), sum(created[1:], created[0])).when(found, sum(diffs[1:], diffs[0]))
    kind = (
        F.when(fk.isNull(), "create").when(~found, "lost")
        .when(changed > 0, "update").otherwise("same")
    )
    return kind, F.coalesce(changed, F.lit(0))


def sync_changes(accounts: DataFrame, contacts: DataFrame, addresses: DataFrame) -> DataFrame:
    """What the contact sync would change, per winning customer number.

    One row per winning number: ``ref, account_id, debtors`` (debtor
    contacts with the number), ``contact_id`` and ``status``: 'ready' for
    exactly one debtor, 'no_contact' for none and 'ambiguous' for several.
    The sync leaves ambiguous numbers out; this report lists them with the
    others, so they can be fixed before a run.  For ready
    links: ``company_changes`` counts the existing contacts (debtor and its
    shipping contact) whose company changes; ``billing_address`` and
    ``shipping_address`` are 'create', 'update', 'same' or 'lost' (a link
    to a missing address row, whose write is dropped), with the number of
    fields that change; ``shipping_contact`` is 'existing', 'create',
    'dangling' (a link to a missing contact, left alone) or 'none'.  Each
    link reports its own writes; where two links write one row the sync
    keeps the smallest debtor's.
    """
    win = winners(accounts)
    deb = debtors(contacts).select(
        F.col("id").alias("contact_id"), F.col("key").alias("_key"), F.col("company").alias("_company"),
        "fk_address", "fk_alternatecontact",
    )
    counts = deb.groupBy(F.col("_key").alias("_ck")).agg(F.count(F.lit(1)).alias("_debtors"))
    linked = win.join(counts, win["ref_key"] == counts["_ck"], "left").withColumn(
        "debtors", F.coalesce(F.col("_debtors"), F.lit(0)).cast("bigint")
    )
    single = linked.where(F.col("debtors") == 1).join(deb, F.col("ref_key") == F.col("_key"))
    others = linked.where(F.col("debtors") != 1)

    addr = addresses.select(F.col("id").alias("_aid"), *[F.col(c).alias(f"_old_{c}") for c in ADDRESS_VALUE_COLUMNS])
    ship_addr = addresses.select(F.col("id").alias("_said"), *[F.col(c).alias(f"_sold_{c}") for c in ADDRESS_VALUE_COLUMNS])
    ship = contacts.select(
        F.col("id").alias("_sid"), F.col("company").alias("_scompany"), F.col("fk_address").alias("_sfk")
    )
    ready = (
        single.join(addr, F.col("fk_address") == F.col("_aid"), "left")
        .join(ship, F.col("fk_alternatecontact") == F.col("_sid"), "left")
        .join(ship_addr, F.col("_sfk") == F.col("_said"), "left")
    )
    billing_new = [c for c in _address_values("billing")]
    shipping_new = [c for c in _address_values("shipping")]
    billing_kind, billing_fields = _address_change(
        F.col("fk_address"), F.col("_aid").isNotNull(), billing_new,
        [F.col(f"_old_{c}") for c in ADDRESS_VALUE_COLUMNS],
    )
    existing_ship = F.col("_sid").isNotNull()
    ship_kind = (
        F.when(existing_ship, "existing")
        .when(F.col("fk_alternatecontact").isNotNull(), "dangling")
        .when(F.col("has_shipping"), "create")
        .otherwise("none")
    )
    ship_fk = F.when(existing_ship, F.col("_sfk"))
    ship_found = F.col("_said").isNotNull()
    ship_addr_kind, ship_fields = _address_change(
        ship_fk, ship_found, shipping_new, [F.col(f"_sold_{c}") for c in ADDRESS_VALUE_COLUMNS]
    )
    writes_shipping = existing_ship | (ship_kind == "create")
    company_changes = (~F.col("_company").eqNullSafe(F.col("account_name"))).cast("int") + F.when(
        existing_ship, (~F.col("_scompany").eqNullSafe(F.col("account_name"))).cast("int")
    ).otherwise(0)
    ready_rows = ready.select(
        "ref", "account_id", "debtors", "contact_id", F.lit("ready").alias("status"),
        company_changes.cast("int").alias("company_changes"),
        billing_kind.alias("billing_address"), billing_fields.cast("int").alias("billing_fields"),
        ship_kind.alias("shipping_contact"),
        F.when(writes_shipping, ship_addr_kind).alias("shipping_address"),
        F.when(writes_shipping, ship_fields).otherwise(0).cast("int").alias("shipping_fields"),
    )
    other_rows = others.select(
        "ref", "account_id", "debtors", F.lit(None).cast("bigint").alias("contact_id"),
        F.when(F.col("debtors") == 0, "no_contact").otherwise("ambiguous").alias("status"),
        F.lit(None).cast("int").alias("company_changes"),
        F.lit(None).cast("string").alias("billing_address"), F.lit(None).cast("int").alias("billing_fields"),
        F.lit(None).cast("string").alias("shipping_contact"),
        F.lit(None).cast("string").alias("shipping_address"), F.lit(None).cast("int").alias("shipping_fields"),
    )
    return ready_rows.unionByName(other_rows)


class ContactSync:
    """All parts of one contact sync, computed from one input snapshot.

    New ids are above all existing ones, and with ``above_links`` also above those that
    only links name, so that no broken link ever leads to a new row.
    """

    def __init__(self, accounts: DataFrame, contacts: DataFrame, addresses: DataFrame, above_links: bool = False):
        self.contacts = contacts
        self.addresses = addresses
        taken_contacts, taken_addresses = contacts.select("id"), addresses.select("id")
        if above_links:
            taken_contacts = taken_contacts.union(contacts.select("fk_alternatecontact"))
            taken_addresses = taken_addresses.union(contacts.select("fk_address"))
        self.lookup = materialize(lookup_contacts(accounts, contacts))
        self.new_contacts = materialize(ensure_shipping_contact(self.lookup, taken_contacts))
        self.allocated = materialize(allocate_address_ids(self.lookup, contacts, taken_addresses, self.new_contacts))

    def companies(self) -> DataFrame:
        return set_company(self.lookup, self.contacts)

    def new_contacts_table(self) -> DataFrame:
        return sync_contacts(self.companies(), self.new_contacts, self.allocated)

    def new_addresses_table(self) -> DataFrame:
        writes = address_writes(self.lookup, self.contacts, self.new_contacts, self.allocated)
        return upsert_address(self.addresses, writes, self.allocated)


# Shipping-contact chains


def _jump_to_terminal(spark: SparkSession, state: DataFrame) -> DataFrame:
    """Pointer doubling until every node whose walk ends has reached its end.

    ``state`` is ``u, ptr, d, done, status``: after round k every node whose
    walk ends within 2^k steps is done.  A round that finishes no node
    proves that the remaining nodes never reach an end.
    """
    while True:
        other = state.select(
            F.col("u").alias("_b"), F.col("ptr").alias("_bptr"), F.col("d").alias("_bd"),
            F.col("done").alias("_bdone"), F.col("status").alias("_bstatus"),
        )
        moved = state.join(other, F.col("ptr") == F.col("_b"), "left")
        active = ~F.col("done") & F.col("_b").isNotNull()
        nxt = moved.select(
            "u",
            F.when(active, F.col("_bptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(active, F.col("d") + F.col("_bd")).otherwise(F.col("d")).alias("d"),
            F.when(active, F.col("_bdone")).otherwise(F.col("done")).alias("done"),
            F.when(active, F.col("_bstatus")).otherwise(F.col("status")).alias("status"),
        )
        nxt = materialize(nxt)
        before = state.where("done").count()
        after = nxt.where("done").count()
        state = nxt
        if after == before:
            return state


def shipping_chains(spark: SparkSession, contacts: DataFrame) -> DataFrame:
    """Walk each shipping link to its end: ``contact_id, hops, end_contact_id, status``.

    Status is 'ends' (a NULL link), 'dangling' (a link to no contact) or
    'cycle' (back at a visited contact).  Walks are followed by pointer
    doubling, so the number of rounds grows with the logarithm of the
    longest walk, not its length.
    """
    nodes = contacts.select(F.col("id").alias("u"), F.col("fk_alternatecontact").alias("nxt"))
    ids = nodes.select(F.col("u").alias("_id"))
    edges = nodes.join(ids, F.col("nxt") == F.col("_id"), "left")
    terminal = F.col("nxt").isNull() | F.col("_id").isNull()
    state = edges.select(
        "u",
        F.when(terminal, F.col("u")).otherwise(F.col("nxt")).alias("ptr"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("d"),
        terminal.alias("done"),
        F.when(F.col("nxt").isNull(), "ends").when(F.col("_id").isNull(), "dangling").alias("status"),
    )
    state = _jump_to_terminal(spark, materialize(state))
    finished = state.where("done").select(
        F.col("u").alias("contact_id"), F.col("d").alias("hops"), F.col("ptr").alias("end_contact_id"), "status"
    )
    looping = state.where(~F.col("done")).select("u")
    if looping.isEmpty():
        cyc = spark.createDataFrame([], finished.schema)
    else:
        cyc = _cycle_walks(spark, nodes.join(looping, "u", "left_semi"))
    starts = contacts.where(F.col("fk_alternatecontact").isNotNull()).select(F.col("id").alias("contact_id"))
    out = finished.unionByName(cyc).join(starts, "contact_id", "left_semi")
    return out.select(
        "contact_id", F.col("hops").cast("int").alias("hops"), "end_contact_id", "status"
    )


def _cycle_walks(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Walk results for nodes whose walk runs into a cycle (``u, nxt`` given)."""
    # 1. The cycle nodes are the image of f^(2^k) once that image stops shrinking.
    jump = materialize(nodes.select("u", F.col("nxt").alias("j")))
    size = jump.select("j").distinct().count()
    while True:
        twice = jump.join(jump.select(F.col("u").alias("_v"), F.col("j").alias("_jj")), F.col("j") == F.col("_v"))
        jump = materialize(twice.select("u", F.col("_jj").alias("j")))
        new_size = jump.select("j").distinct().count()
        if new_size == size:
            break
        size = new_size
    on_cycle = jump.select(F.col("j").alias("u")).distinct()
    cyc_nodes = materialize(nodes.join(on_cycle, "u", "left_semi"))

    # 2. Cycle id (smallest member) by doubling a window minimum, then length and predecessor.
    state = cyc_nodes.select("u", F.col("nxt").alias("j"), F.least("u", "nxt").alias("mn"))
    while True:
        other = state.select(F.col("u").alias("_v"), F.col("j").alias("_jj"), F.col("mn").alias("_mn"))
        nxt = state.join(other, F.col("j") == F.col("_v")).select(
            "u", F.col("_jj").alias("j"), F.least("mn", "_mn").alias("mn")
        )
        nxt = materialize(nxt)
        changed = nxt.join(state.select(F.col("u").alias("_u"), F.col("mn").alias("_old")), F.col("u") == F.col("_u")).where(
            F.col("mn") != F.col("_old")
        )
        state = nxt
        if changed.isEmpty():
            break
    lengths = state.groupBy(F.col("mn").alias("cycle")).agg(F.count(F.lit(1)).alias("length"))
    pred = cyc_nodes.select(F.col("nxt").alias("_succ"), F.col("u").alias("pred"))
    cycle_info = materialize(state.select("u", F.col("mn").alias("cycle"))
        .join(lengths, "cycle")
        .join(pred, F.col("u") == F.col("_succ"))
        .select("u", "length", "pred"),
    )
    on_cycle_rows = cycle_info.select(
        F.col("u").alias("contact_id"), (F.col("length") - 1).alias("hops"),
        F.col("pred").alias("end_contact_id"), F.lit("cycle").alias("status"),
    )

    # 3. Tail nodes: distance to their cycle's entry node, by doubling with cycle nodes as ends.
    tails = nodes.join(cycle_info.select("u"), "u", "left_anti")
    if tails.isEmpty():
        return on_cycle_rows
    entry = cycle_info.select(F.col("u").alias("_c"))
    tail_state = tails.join(entry, F.col("nxt") == F.col("_c"), "left").select(
        "u", F.col("nxt").alias("ptr"), F.lit(1).cast("bigint").alias("d"),
        F.col("_c").isNotNull().alias("done"), F.lit("cycle").alias("status"),
    )
    cycle_self = cycle_info.select(
        F.col("u"), F.col("u").alias("ptr"), F.lit(0).cast("bigint").alias("d"),
        F.lit(True).alias("done"), F.lit("cycle").alias("status"),
    )
    reached = _jump_to_terminal(spark, materialize(tail_state.unionByName(cycle_self)))
    tail_rows = reached.join(tails.select(F.col("u").alias("_t")), F.col("u") == F.col("_t"), "left_semi").join(
        cycle_info.select(F.col("u").alias("_e"), "length", "pred"), F.col("ptr") == F.col("_e")
    ).select(
        F.col("u").alias("contact_id"), (F.col("d") + F.col("length") - 1).alias("hops"),
        F.col("pred").alias("end_contact_id"), F.lit("cycle").alias("status"),
    )
    return on_cycle_rows.unionByName(tail_rows)
