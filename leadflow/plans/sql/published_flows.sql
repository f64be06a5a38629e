-- The flow diagrams to draw, each with its counts as JSON.
SELECT document_id, key::INT + 1 AS position, value ->> 'fuente' AS fuente, value AS counts
FROM (SELECT * FROM {{typed_documents}} WHERE usable), json_each(doc -> 'sankey')
WHERE (value ->> 'total')::BIGINT > 0
