WITH calls AS (
    SELECT lead_id, occurred_at, crm_name FROM sales_calls JOIN staff_directory USING (staff_id)
    UNION
    SELECT lead_id, occurred_at, crm_name FROM lead_touches JOIN staff_directory ON agent = login
    WHERE kind = 'outbound_call'
), waits AS (
    SELECT h.lead_id,
        coalesce(nullif(odoo_salesperson, ''), '(sin asignar)') AS cerrador,
        coalesce(odoo_probability >= 50, false) AS hot,
        min(epoch_us(occurred_at) - epoch_us(changed_at)) / 6e7 AS minutes
    FROM {{first_handoffs}} h LEFT JOIN calls c
        ON c.lead_id = h.lead_id AND crm_name = odoo_salesperson AND crm_name <> ''
        AND occurred_at >= changed_at
    GROUP BY ALL
)
SELECT cerrador, hot, count(*) AS handoffs, count(minutes) AS called,
    count(*) FILTER (minutes <= 60) AS within_1h,
    quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM waits
GROUP BY ALL
