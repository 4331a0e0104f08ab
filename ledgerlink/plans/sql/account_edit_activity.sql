-- Per account over distinct edits: count, first and last commit time, action of the greatest edit_id.
WITH de AS (SELECT DISTINCT * FROM account_edits)
SELECT account_id, count(*) AS edits, min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       arg_max(action, edit_id) AS last_action
FROM de GROUP BY account_id
