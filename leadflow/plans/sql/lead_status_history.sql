WITH statuses AS (
    SELECT *,
        if(op = 'delete', 'gone', json_array(
            disposition, was_handed_off, odoo_stage, odoo_won, odoo_salesperson
        )::VARCHAR) AS status
    FROM {{ordered_changes}}
), turns AS (
    SELECT * FROM statuses
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY lead_id ORDER BY nth)
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY lead_id ORDER BY nth) AS valid_to FROM turns
)
SELECT lead_id, (row_number() OVER (PARTITION BY lead_id ORDER BY nth))::INT AS version,
    disposition, was_handed_off, odoo_stage, odoo_won, odoo_salesperson,
    changed_at AS valid_from, valid_to
FROM spans
WHERE op <> 'delete'
