SELECT * EXCLUDE (origin, change_id, op, changed_at, logged_at, reason)
FROM {{judged_rows}}
WHERE origin = 'lead' AND reason = 'kept'
