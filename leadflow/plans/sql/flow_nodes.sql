WITH nodes(node, label, fields) AS (
    VALUES ('src', NULL, ['total']),
        ('ai', 'Atendido AI', ['ai']),
        ('sinai', 'Sin AI', ['sin_ai']),
        ('activo', 'Activo', ['ai_activo', 'sinai_activo']),
        ('aband', 'Abandonó', ['ai_aband', 'sinai_aband']),
        ('dup', 'Duplicado', ['ai_dup', 'sinai_dup']),
        ('call', 'Llamada humana', ['call']),
        ('chat', 'Solo chat', ['chat']),
        ('cer', 'Asignado cerrador', ['call_cer', 'chat_cer']),
        ('sincer', 'Sin cerrador', ['call_sin', 'chat_sin'])
)
SELECT document_id, position, fuente, node, coalesce(label, fuente) AS name,
    sum((counts ->> field)::BIGINT)::BIGINT AS value
FROM {{published_flows}}
JOIN (SELECT node, label, unnest(fields) AS field FROM nodes) ON json_exists(counts, field)
GROUP BY ALL
HAVING value > 0
