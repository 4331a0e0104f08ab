"""Index of the named queries: name -> function of (session, table folder).

Every public function of the plan modules that takes a session and a folder and
returns a DataFrame is a query under its own name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.plans import catalog, contacts, feeds, invoices, ledger, reconcile

Query = Callable[[SparkSession, str], DataFrame]


def queries_of(module: ModuleType) -> dict[str, Query]:
    """The queries that ``module`` defines."""
    found = inspect.getmembers(module, lambda f: inspect.isfunction(f) and f.__module__ == module.__name__)
    return {
        name: f for name, f in found
        if not name.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
        and f.__annotations__.get("return") == "DataFrame"
    }


QUERIES: dict[str, Query] = {
    name: query for module in (reconcile, ledger, catalog, contacts, invoices, feeds) for name, query in queries_of(module).items()
}
