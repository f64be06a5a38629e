SELECT count(*) AS pm_mtd_leads FROM {{period_flags}} WHERE pm_mtd
