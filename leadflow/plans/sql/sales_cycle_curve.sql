WITH ends AS (
    SELECT h.fuente,
        ((epoch_us(coalesce(e.changed_at, (SELECT max(changed_at) FROM lead_changes)))
            - epoch_us(h.changed_at)) // 86400000000)::INT AS days,
        CASE WHEN e.op IS NULL OR e.op = 'delete' THEN 'censored'
            WHEN e.odoo_won THEN 'won' ELSE 'closed' END AS ending
    FROM {{first_handoffs}} h LEFT JOIN {{ordered_changes}} e
        ON e.lead_id = h.lead_id AND e.nth >= h.nth
        AND (e.op = 'delete' OR e.odoo_won OR e.disposition IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY h.lead_id ORDER BY e.nth) = 1
), by_day AS (
    SELECT fuente, days,
        (sum(count(*)) OVER (PARTITION BY fuente ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (ending = 'won') AS won,
        count(*) FILTER (ending = 'closed') AS closed,
        count(*) FILTER (ending = 'censored') AS censored
    FROM ends GROUP BY fuente, days
), surviving AS (
    SELECT *, product(1 - (won + closed) / at_risk) OVER so_far AS open_share,
        coalesce(product(1 - (won + closed) / at_risk)
            OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS open_before
    FROM by_day WINDOW so_far AS (PARTITION BY fuente ORDER BY days)
)
SELECT * EXCLUDE (open_before),
    sum(won / at_risk * open_before) OVER so_far AS won_share,
    sum(closed / at_risk * open_before) OVER so_far AS closed_share
FROM surviving WINDOW so_far AS (PARTITION BY fuente ORDER BY days)
