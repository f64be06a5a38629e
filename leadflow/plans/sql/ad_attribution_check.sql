WITH chats AS (
    SELECT DISTINCT touch_id, t.lead_id, c.source,
        CASE
            WHEN reason IS NULL THEN 'none'
            WHEN reason <> 'kept' THEN 'test'
            WHEN l.source = c.source THEN 'same'
            ELSE 'other'
        END AS fate
    FROM lead_touches t
    JOIN ad_campaigns c USING (campaign_id)
    LEFT JOIN {{judged_rows}} l ON l.lead_id = t.lead_id AND origin = 'lead'
    WHERE kind = 'chat' AND c.source IS NOT NULL
)
SELECT source, count(*) AS ad_chats,
    count(*) FILTER (fate = 'none') AS no_lead,
    count(*) FILTER (fate = 'test') AS test_lead,
    count(*) FILTER (fate = 'same') AS same_source,
    count(*) FILTER (fate = 'other') AS other_source,
    count(DISTINCT lead_id) FILTER (fate = 'same') AS matched_leads
FROM chats
GROUP BY source
