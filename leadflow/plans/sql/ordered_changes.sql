-- Each change once, numbered from the start and from the end of its lead's changes.
SELECT *,
    reason = 'kept' AND op <> 'delete' AS counts,
    timezone('America/Cancun', timezone('UTC', changed_at))::DATE AS change_day,
    row_number() OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS nth,
    row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, change_id DESC) AS nth_last
FROM {{judged_rows}}
WHERE origin = 'change'
