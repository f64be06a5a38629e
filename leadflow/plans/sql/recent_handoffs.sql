SELECT
    (row_number() OVER (ORDER BY last_activity_at DESC NULLS LAST, lead_id))::INT AS position,
    detail.* EXCLUDE (lead_id)
FROM {{lead_detail}} detail JOIN lead_report USING (lead_id)
WHERE was_handed_off
QUALIFY position <= 80
