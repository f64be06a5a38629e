-- Every lead and every change, with its local arrival date and the test filter's verdict.
WITH all_rows AS (
    SELECT 'lead' AS origin, * FROM lead_report
    UNION ALL BY NAME
    SELECT DISTINCT 'change' AS origin, * FROM lead_changes
)
SELECT *,
    timezone('America/Cancun', timezone('UTC', first_contact_at))::DATE AS d,
    coalesce(source, '(sin fuente)') AS fuente,
    coalesce(conversation_count, 0) AS cc,
    coalesce(outbound_call_count, 0) AS oc,
    coalesce(ai_handled, false) AS ai,
    coalesce(disposition IN ('no_answer', 'not_interested', 'spam', 'other'), false) AS abandoned,
    CASE
        WHEN regexp_matches(lower(customer_phone), '^(eval-|audit|test-|post)') THEN 'test_phone'
        WHEN contains(lower(customer_name), 'test') THEN 'test_name'
        WHEN starts_with(translate(customer_name, 'WEBVISTOR', 'webvistor'), 'web visitor')
            THEN 'web_visitor'
        WHEN regexp_matches(lower(customer_email), '@test\.(com|example)$') THEN 'test_email'
        WHEN regexp_full_match(contact_key, '\+?[0-9]{1,3}') THEN 'short_key'
        WHEN coalesce(customer_name, customer_phone, customer_email) IS NULL THEN 'no_contact'
        WHEN customer_name IS NULL THEN 'null_name'
        WHEN contact_key IS NULL THEN 'null_key'
        ELSE 'kept'
    END AS reason
FROM all_rows
