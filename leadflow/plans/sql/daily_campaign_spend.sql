WITH closing AS (
    SELECT campaign_id, spend_day, last(cents ORDER BY fetched_at, reply_id) AS cents
    FROM {{reply_cents}}
    WHERE cents IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, spend_day,
    cents / 100 AS lifetime_spend,
    (cents - lag(cents, 1, 0) OVER by_day) / 100 AS day_spend,
    (spend_day - lag(spend_day) OVER by_day)::INT AS days_covered
FROM closing
WINDOW by_day AS (PARTITION BY campaign_id ORDER BY spend_day)
