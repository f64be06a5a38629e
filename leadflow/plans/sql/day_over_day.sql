SELECT * EXCLUDE (as_of) FROM {{period_totals}}
WHERE as_of = DATE '2024-03-22' AND period IN ('hoy', 'ayer')
