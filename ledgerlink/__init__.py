"""Master-data reconciliation and invoicing on Spark.

The library links CRM accounts to ledger customers, vendors and billing
contacts through the business numbers written into account descriptions,
audits those links, synchronises addresses, turns catalog searches into
invoice lines and applies posting requests to invoices.  Every operator is a
DataFrame-to-DataFrame function built from Spark's own expressions, so that
Catalyst can prune, push down and re-plan it.

Layout:

* ``functions``  - column expressions shared by the operators
* ``sources``    - reading tables, the article file and versioned outputs
* ``operators``  - the DataFrame operators, grouped by subject
* ``plans``      - whole jobs and the named queries over a table folder
* ``streaming``  - Structured Streaming versions of the recurring jobs
"""

from ledgerlink.profiles import CONTACT, CUSTOMER, VENDOR, SyncProfile

__all__ = ["CONTACT", "CUSTOMER", "VENDOR", "SyncProfile"]
