WITH covered AS (
    SELECT document_id, site_id, published_at,
        try_strptime(doc ->> '$.today_lbl', '%d/%m/%Y')::DATE - unnest(range(1, 21))::INT AS d
    FROM {{typed_documents}}
    WHERE usable
), listed AS (
    SELECT document_id, value ->> 'lbl' AS lbl, first(value ORDER BY key::INT) AS counts
    FROM (SELECT * FROM {{typed_documents}} WHERE usable), json_each(doc -> 'daily')
    GROUP BY ALL
), published AS (
    SELECT c.*,
        coalesce((counts ->> 'leads')::BIGINT, 0) AS day_leads,
        coalesce((counts ->> 'ventas')::BIGINT, 0) AS day_ventas
    FROM covered c
    LEFT JOIN listed l ON l.document_id = c.document_id AND lbl = strftime(d, '%d/%m')
    WHERE d IS NOT NULL
)
SELECT site_id, d,
    last(day_leads ORDER BY published_at, document_id) AS leads,
    last(day_ventas ORDER BY published_at, document_id) AS ventas,
    first(day_leads ORDER BY published_at, document_id) AS first_leads,
    first(day_ventas ORDER BY published_at, document_id) AS first_ventas,
    count(*) AS reports
FROM published
GROUP BY site_id, d
