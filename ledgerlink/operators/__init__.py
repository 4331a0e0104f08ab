"""DataFrame operators, grouped by subject: links, audit, sync, catalog,
contacts, invoices and the CRM change feed."""
