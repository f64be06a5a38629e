-- The change that first handed each clean lead to sales, where the feed shows that moment.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY nth) > 1 AS is_later
    FROM {{ordered_changes}} WHERE op <> 'delete'
)
WHERE was_handed_off
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY nth) = 1
    AND counts AND (op = 'insert' OR is_later)
