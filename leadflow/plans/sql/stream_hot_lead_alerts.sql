SELECT lead_id, threshold, changed_at AS hot_at, odoo_probability,
    if(odoo_salesperson <> '', odoo_salesperson, '(sin asignar)') AS cerrador
FROM {{ordered_changes}}
JOIN (VALUES (50), (70)) thresholds(threshold) ON odoo_probability >= threshold
WHERE counts AND disposition IS NULL AND odoo_won IS NOT TRUE
QUALIFY nth = min(nth) OVER (PARTITION BY lead_id, threshold)
