WITH leads AS {{clean_leads}}, grid AS (
    SELECT fuente,
        unnest(generate_series(DATE '2023-09-01', DATE '2024-03-22', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT fuente FROM leads)
)
SELECT g.fuente, day AS d,
    count(*) FILTER (l.d = day) AS leads,
    count(*) FILTER (l.d = day AND was_handed_off) AS ventas,
    count(*) FILTER (l.d >= day - 6) AS leads_7d,
    count(*) FILTER (l.d >= date_trunc('month', day)) AS leads_mtd
FROM grid g LEFT JOIN leads l ON l.fuente = g.fuente AND l.d BETWEEN day - 31 AND day
GROUP BY g.fuente, day
