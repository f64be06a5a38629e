WITH outcomes AS (
    SELECT fuente, date_trunc('month', d) AS month, ai,
        unnest(['ventas', 'abandono', 'ganados']) AS outcome,
        unnest([was_handed_off, abandoned, odoo_won]) AS reached
    FROM {{clean_leads}}
    WHERE d IS NOT NULL
), strata AS (
    SELECT outcome, count(*) AS size,
        avg(if(reached, 1, 0)) FILTER (ai) AS with_ai,
        avg(if(reached, 1, 0)) FILTER (NOT ai) AS without_ai
    FROM outcomes
    GROUP BY outcome, fuente, month
    HAVING count(DISTINCT ai) = 2
)
SELECT outcome, coalesce(sum(size), 0)::BIGINT AS leads,
    sum(with_ai * size) / sum(size) AS rate_ai,
    sum(without_ai * size) / sum(size) AS rate_sin_ai
FROM (VALUES ('ventas'), ('abandono'), ('ganados')) names(outcome) LEFT JOIN strata USING (outcome)
GROUP BY outcome
