WITH stays AS (
    SELECT * FROM {{ordered_changes}}
    WHERE counts AND odoo_stage IS NOT NULL
    QUALIFY odoo_stage IS DISTINCT FROM lag(odoo_stage) OVER (PARTITION BY lead_id ORDER BY nth)
), moves AS (
    SELECT lead_id, odoo_stage AS from_stage, lead(odoo_stage) OVER in_order AS to_stage,
        (epoch_us(lead(changed_at) OVER in_order) - epoch_us(changed_at)) / 3.6e9 AS hours
    FROM stays
    WINDOW in_order AS (PARTITION BY lead_id ORDER BY nth)
)
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT lead_id) AS leads,
    avg(hours) AS mean_hours, median(hours) AS median_hours
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY ALL
