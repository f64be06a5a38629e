WITH leads AS (
    SELECT min(changed_at) AS started_at, date_trunc('week', min(change_day))::DATE AS cohort,
        min(changed_at) FILTER (was_handed_off) AS handed_at,
        unnest([1, 3, 7, 14]) AS days
    FROM {{ordered_changes}}
    GROUP BY lead_id
    HAVING bool_or(nth = 1 AND op = 'insert') AND bool_or(nth_last = 1 AND counts)
), deadlines AS (
    SELECT *, started_at + to_days(days) AS deadline,
        (SELECT max(changed_at) FROM lead_changes) AS newest
    FROM leads
)
SELECT cohort, days,
    count(*) FILTER (deadline <= newest) AS eligible,
    count(*) FILTER (deadline <= newest AND handed_at <= deadline) AS handed,
    handed / nullif(eligible, 0) AS share
FROM deadlines
GROUP BY cohort, days
