WITH listed AS (
    SELECT document_id, key::INT + 1 AS position, value ->> 'fuente' AS fuente,
        coalesce((value ->> 'total')::BIGINT, 0) AS total
    FROM (SELECT * FROM {{typed_documents}} WHERE usable), json_each(doc -> 'fuentes')
), with_grand AS (
    SELECT *, sum(total) OVER (PARTITION BY document_id) AS grand FROM listed
)
SELECT * EXCLUDE (grand), floor(total / if(grand = 0, 1, grand) * 100 + 0.5)::BIGINT AS pct
FROM with_grand
