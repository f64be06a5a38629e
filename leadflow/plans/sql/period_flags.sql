SELECT lead_id, d,
    (d = DATE '2024-03-22') IS TRUE AS hoy,
    (d = DATE '2024-03-21') IS TRUE AS ayer,
    (d BETWEEN DATE '2024-03-01' AND DATE '2024-03-22') IS TRUE AS mtd,
    (d BETWEEN DATE '2024-02-01' AND DATE '2024-02-29') IS TRUE AS pm_full,
    (d BETWEEN DATE '2024-02-01' AND DATE '2024-02-22') IS TRUE AS pm_mtd
FROM {{clean_leads}}
