WITH uploads AS (
    SELECT site_id, usable, timezone('America/Cancun', timezone('UTC', published_at))::DATE AS day
    FROM {{typed_documents}}
), gaps AS (
    SELECT site_id, day + 1 AS first_day,
        lead(day) OVER (PARTITION BY site_id ORDER BY day) - 1 AS last_day
    FROM uploads
    WHERE usable
    QUALIFY last_day >= first_day
)
SELECT g.site_id, first_day, last_day, (last_day - first_day + 1)::INT AS days,
    count(u.day) AS broken_documents
FROM gaps g
LEFT JOIN uploads u ON u.site_id = g.site_id AND u.day BETWEEN first_day AND last_day
GROUP BY ALL
