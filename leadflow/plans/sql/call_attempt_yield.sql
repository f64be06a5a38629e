WITH attempts AS (
    SELECT outcome, (row_number() OVER in_order)::INT AS attempt,
        count(*) FILTER (outcome = 'answered')
            OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_answers
    FROM {{clean_touches}}
    WHERE kind = 'outbound_call'
    WINDOW in_order AS (PARTITION BY lead_id ORDER BY occurred_at, touch_id)
), counted AS (
    SELECT attempt, count(*) AS calls, count(*) FILTER (outcome = 'answered') AS reached
    FROM attempts
    WHERE earlier_answers = 0
    GROUP BY attempt
)
SELECT *, reached / calls AS reach_rate,
    sum(reached) OVER so_far / first(calls) OVER so_far AS cumulative_share
FROM counted
WINDOW so_far AS (ORDER BY attempt)
