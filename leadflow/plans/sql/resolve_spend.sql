WITH newest AS (
    SELECT * FROM {{reply_cents}}
    WHERE fetched_at <= TIMESTAMP '2024-03-22 15:00'
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT campaign_id, source,
    coalesce(cents, round(fallback_spend::DECIMAL(24, 6) * 100)::BIGINT) / 100 AS spend,
    if(cents IS NULL, fallback_date, spend_day) AS updated,
    cents IS NOT NULL AS auto
FROM ad_campaigns LEFT JOIN newest USING (campaign_id)
