WITH edges(src, dst, field) AS (
    VALUES ('src', 'ai', 'ai'), ('src', 'sinai', 'sin_ai'),
        ('ai', 'activo', 'ai_activo'), ('ai', 'aband', 'ai_aband'), ('ai', 'dup', 'ai_dup'),
        ('sinai', 'activo', 'sinai_activo'), ('sinai', 'aband', 'sinai_aband'),
        ('sinai', 'dup', 'sinai_dup'),
        ('activo', 'call', 'call'), ('activo', 'chat', 'chat'),
        ('call', 'cer', 'call_cer'), ('call', 'sincer', 'call_sin'),
        ('chat', 'cer', 'chat_cer'), ('chat', 'sincer', 'chat_sin')
), drawn AS (
    SELECT document_id, position, list(node) AS nodes FROM {{flow_nodes}} GROUP BY ALL
)
SELECT document_id, position, fuente, src, dst, (counts ->> field)::BIGINT AS value
FROM {{published_flows}}
JOIN drawn USING (document_id, position)
JOIN edges ON list_has_all(nodes, [src, dst])
WHERE value > 0
