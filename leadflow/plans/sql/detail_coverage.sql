SELECT document_id,
    coalesce(json_array_length(doc, '$.detalle_nuevos'), 0)::BIGINT AS new_count,
    coalesce(json_array_length(doc, '$.detalle_ventas'), 0)::BIGINT AS shown,
    coalesce((doc ->> '$.funnel.ventas')::BIGINT, 0) AS total_handoffs
FROM {{typed_documents}}
WHERE usable
