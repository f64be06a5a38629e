-- Each published document as JSON, with whether it has the sections the dashboard needs.
SELECT document_id, site_id, published_at,
    if(json_valid(body), body, NULL)::JSON AS doc,
    coalesce(
        json_type(doc, ['/hoy', '/ayer', '/mtd', '/pm_full', '/funnel', '/fuentes', '/daily'])
            = ['OBJECT', 'OBJECT', 'OBJECT', 'OBJECT', 'OBJECT', 'ARRAY', 'ARRAY'],
        false
    ) AS usable
FROM report_documents
