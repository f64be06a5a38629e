SELECT d, strftime(d, '%d/%m') AS lbl, count(*) AS leads, count(*) FILTER (was_handed_off) AS ventas
FROM {{clean_leads}}
WHERE d >= DATE '2024-03-02'
GROUP BY d
