"""Command line: list the queries, or run one over a folder of tables.

    python -m ledgerlink list
    python -m ledgerlink run audit_report_customer /data/tables --show 20
    python -m ledgerlink run customer_sync /data/tables --out /data/out/customers
    python -m ledgerlink explain invoice_overview /data/tables

The folder holds one Parquet table per name (``crm_accounts.parquet``, ...).
``--out`` writes the result as Parquet to a new location.  Jobs that publish
versions write below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlink")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    for name in ("run", "explain"):
        p = sub.add_parser(name, help=f"{name} one query")
        p.add_argument("query")
        p.add_argument("folder")
        p.add_argument("--master", default=None)
        if name == "run":
            p.add_argument("--show", type=int, default=0, help="print this many rows")
            p.add_argument("--out", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)

    from ledgerlink.plans.registry import QUERIES

    if args.command == "list":
        for name, fn in QUERIES.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.query not in QUERIES:
        print(f"unknown query {args.query}; see 'python -m ledgerlink list'", file=sys.stderr)
        return 2

    from ledgerlink.session import build_session

    spark = build_session(args.master)
    df = QUERIES[args.query](spark, args.folder)
    if args.command == "explain":
        df.explain("formatted")
    elif args.out:
        df.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
