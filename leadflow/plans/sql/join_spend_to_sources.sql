SELECT source,
    coalesce(sum(round(spend * 100)::BIGINT), 0) / 100 AS spend,
    max(updated) AS updated,
    bool_and(auto) AS auto,
    (SELECT count(*) FROM {{clean_leads}} l WHERE l.source = c.source) AS leads
FROM {{resolve_spend}} c
WHERE source IS NOT NULL
GROUP BY source
