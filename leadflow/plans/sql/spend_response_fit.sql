WITH weekly AS (
    SELECT source, date_trunc('week', spend_day) AS week, sum(round(day_spend * 100)) / 100 AS x
    FROM {{daily_campaign_spend}} JOIN ad_campaigns USING (campaign_id)
    WHERE source IS NOT NULL
    GROUP BY ALL
), points AS (
    SELECT w.source, week, x, count(lead_id) AS y
    FROM weekly w
    LEFT JOIN {{clean_leads}} l ON l.source = w.source AND date_trunc('week', d) = week
    GROUP BY ALL
)
SELECT source, count(*) AS weeks,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM points
GROUP BY source
