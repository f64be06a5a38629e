WITH campaign_cents AS (
    SELECT run_id, run_at, source, last(cents ORDER BY fetched_at, reply_id) AS cents
    FROM report_runs
    JOIN ad_campaigns c ON source IS NOT NULL
    LEFT JOIN {{reply_cents}} r
        ON r.campaign_id = c.campaign_id AND fetched_at <= run_at AND cents IS NOT NULL
    GROUP BY run_id, run_at, source, c.campaign_id
), source_cents AS (
    SELECT run_id, run_at, source, coalesce(sum(cents), 0) AS cents FROM campaign_cents GROUP BY ALL
)
SELECT run_id, s.source, cents / 100 AS spend, count(lead_id) AS leads,
    if(leads = 0, 0, round(cents / leads) / 100) AS cpl
FROM source_cents s
LEFT JOIN {{clean_leads}} l ON l.source = s.source AND first_contact_at <= run_at
GROUP BY run_id, s.source, cents
