-- Each reply once, with its amount in whole cents.
WITH amounts AS (
    SELECT DISTINCT reply_id, campaign_id, fetched_at,
        trim(json_extract_string(if(json_valid(payload), payload, NULL), '$.data[0].spend')) AS text
    FROM spend_replies
)
SELECT * EXCLUDE (text),
    CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN round(try_cast(text AS DECIMAL(30, 12)) * 100)::BIGINT
    END AS cents,
    timezone('America/Cancun', timezone('UTC', fetched_at))::DATE AS spend_day
FROM amounts
