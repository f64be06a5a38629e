SELECT period, leads, ventas, llamadas, chats FROM {{period_totals}}
WHERE as_of = DATE '2024-03-22' AND period IN ('mtd', 'pm_full')
