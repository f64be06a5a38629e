SELECT (row_number() OVER (ORDER BY count(*) DESC, fuente))::INT AS position, fuente,
    count(*) FILTER (this_month) AS mtd,
    count(*) FILTER (this_month AND disposition IS NULL) AS act,
    count(*) FILTER (this_month AND was_handed_off) AS ventas,
    count(*) AS total
FROM (SELECT *, d >= DATE '2024-03-01' AS this_month FROM {{clean_leads}})
GROUP BY fuente
