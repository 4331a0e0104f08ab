-- Each edit once.
SELECT DISTINCT * FROM account_edits
