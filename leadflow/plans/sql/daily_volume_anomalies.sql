WITH judged AS (
    SELECT day.fuente, day.d, day.leads, median(earlier.leads)::BIGINT AS baseline
    FROM {{filled_daily_trend}} day
    JOIN {{filled_daily_trend}} earlier
        ON earlier.fuente = day.fuente AND day.d - earlier.d IN (7, 14, 21)
    WHERE day.d BETWEEN DATE '2023-09-22' AND DATE '2024-03-21'
    GROUP BY ALL
)
SELECT *, if(leads > baseline, 'spike', 'drop') AS direction
FROM judged
WHERE abs(leads - baseline) >= 3 AND greatest(leads, baseline) >= 2 * least(leads, baseline)
