SELECT lead_id, changed_at AS deleted_at,
    (SELECT count(*) FROM lead_report WHERE lead_id = e.lead_id) AS report_rows,
    (SELECT count(*) FROM lead_changes WHERE lead_id = e.lead_id AND op <> 'delete') AS change_rows,
    (SELECT count(*) FROM lead_touches WHERE lead_id = e.lead_id) AS touch_rows,
    (SELECT count(*) FROM sales_calls WHERE lead_id = e.lead_id) AS call_rows,
    (SELECT count(*) FROM lead_changes WHERE lead_id = e.lead_id AND op = 'delete') AS markers
FROM {{ordered_changes}} e
WHERE nth_last = 1 AND op = 'delete'
