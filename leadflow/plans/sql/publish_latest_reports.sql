SELECT site_id, document_id, published_at, report_date, strlen(body) AS file_bytes, body
FROM {{read_snapshot}} JOIN report_documents USING (document_id, site_id)
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY site_id ORDER BY report_date DESC NULLS LAST, published_at DESC, document_id DESC
) = 1
