WITH changes AS (
    SELECT *,
        first(op) OVER whole AS first_op,
        first(change_day) OVER whole AS arrival_day,
        nth = max(nth) OVER (PARTITION BY lead_id, change_day) AS closes_day
    FROM {{ordered_changes}}
    WINDOW whole AS (PARTITION BY lead_id ORDER BY nth)
), marked AS (
    SELECT *,
        counts AND closes_day AND change_day = arrival_day AS back_then,
        counts AND nth_last = 1 AS by_now
    FROM changes
    WHERE first_op = 'insert'
)
SELECT arrival_day,
    count(*) FILTER (back_then) AS leads_then,
    count(*) FILTER (back_then AND disposition IS NULL) AS activos_then,
    count(*) FILTER (back_then AND was_handed_off) AS ventas_then,
    count(*) FILTER (back_then AND abandoned) AS abandono_then,
    count(*) FILTER (by_now) AS leads_now,
    count(*) FILTER (by_now AND disposition IS NULL) AS activos_now,
    count(*) FILTER (by_now AND was_handed_off) AS ventas_now,
    count(*) FILTER (by_now AND abandoned) AS abandono_now
FROM marked
GROUP BY ALL
