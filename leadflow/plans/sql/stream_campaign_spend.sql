WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY fetched_at, reply_id) AS nth
    FROM {{reply_cents}}
)
SELECT campaign_id, count(*) AS replies,
    arg_max(cents, nth) FILTER (cents IS NOT NULL) / 100 AS spend,
    max(fetched_at) FILTER (cents IS NOT NULL) AS spend_at,
    count(*) - coalesce(max(nth) FILTER (cents IS NOT NULL), 0) AS failures_since
FROM numbered
GROUP BY campaign_id
