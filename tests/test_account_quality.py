"""Duplicate-account groups and type suggestions, checked by brute force and by the quality rule."""

from __future__ import annotations

import re
from collections import Counter

from ledgerlink.plans import reconcile
from oracle import duck_rows


def brute_force_groups(folder: str) -> dict[str, tuple[str, int]]:
    _, accounts = duck_rows("SELECT id, name FROM crm_accounts", folder)
    _, refs = duck_rows(
        "SELECT id, lower(rtrim(trim(substr(description, strpos(lower(description), 'kundennummer:') + 13, 7), ' '), ' ')) "
        "FROM crm_accounts WHERE strpos(lower(description), 'kundennummer:') > 0",
        folder,
    )
    parent = {a: a for a, _ in accounts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first: dict[str, str] = {}
    keys = [("ref:" + r, a) for a, r in refs]
    keys += [("name:" + re.sub(r"[ \t\n\x0b\f\r]+", " ", n.lower()).strip(" "), a) for a, n in accounts if n is not None]
    for k, a in keys:
        if k in first:
            union(first[k], a)
        else:
            first[k] = a
    roots = {a: find(a) for a in parent}
    sizes = Counter(roots.values())
    return {a: (r, sizes[r]) for a, r in roots.items() if sizes[r] >= 2}


def test_duplicate_groups_match_union_find(spark, sf001):
    got = {r["account_id"]: (r["group_id"], r["group_size"]) for r in reconcile.duplicate_account_groups(spark, sf001).collect()}
    assert got == brute_force_groups(sf001)


def test_duplicate_groups_on_odd_rows(spark, odd):
    got = {r["account_id"]: (r["group_id"], r["group_size"]) for r in reconcile.duplicate_account_groups(spark, odd).collect()}
    assert got == brute_force_groups(odd)


def test_type_suggestions_beat_the_most_common_type(spark, sf001):
    from ledgerlink.operators.typing import label_expr, predict, suggest_types, train

    accounts = spark.read.parquet(f"{sf001}/crm_accounts.parquet")
    out = {r["account_id"]: r["suggested_type"] for r in suggest_types(accounts).collect()}
    _, unlabelled = duck_rows("SELECT id FROM crm_accounts WHERE type IS NULL OR trim(type, ' ') = ''", sf001)
    assert set(out) == {u for (u,) in unlabelled}
    labels = {r[0] for r in accounts.where(label_expr() != "").select(label_expr()).distinct().collect()}
    assert set(out.values()) <= labels
    labelled = accounts.where(label_expr() != "")
    truth = {r["id"]: r["l"] for r in labelled.select("id", label_expr().alias("l")).collect()}
    fitted = {r["account_id"]: r["suggested_type"] for r in predict(train(labelled), labelled).collect()}
    majority = Counter(truth.values()).most_common(1)[0][1]
    model_hits = sum(fitted[a] == t for a, t in truth.items())
    constant = len(set(out.values())) <= 1
    assert model_hits >= majority or constant
