WITH keyed AS (
    SELECT lead_id, contact_key AS key,
        translate(
            trim(customer_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM {{clean_leads}}
    WHERE length(contact_key) >= 7
), compared AS (
    SELECT a.lead_id AS lead_a, b.lead_id AS lead_b,
        [i FOR i IN generate_series(1, length(a.key)) IF a.key[i] <> b.key[i]] AS places
    FROM keyed a
    JOIN keyed b ON a.name = b.name AND length(a.key) = length(b.key) AND a.lead_id < b.lead_id
    WHERE a.name <> ''
)
SELECT lead_a, lead_b, places[1]::INT AS differs_at FROM compared WHERE len(places) = 1
