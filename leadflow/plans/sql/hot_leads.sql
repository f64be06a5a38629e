SELECT p50, p70 FROM {{funnel_totals}}
