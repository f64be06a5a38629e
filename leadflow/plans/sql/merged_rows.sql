-- The lead table with the changes since the extract applied.
WITH decisive AS (
    SELECT * FROM {{ordered_changes}}
    WHERE nth_last = 1 AND changed_at > TIMESTAMP '2024-03-22 15:00'
)
SELECT * FROM {{judged_rows}} ANTI JOIN decisive USING (lead_id) WHERE origin = 'lead'
UNION ALL BY NAME
SELECT * FROM decisive WHERE op <> 'delete'
