SELECT lead_id,
    CASE
        WHEN disposition IS NULL THEN 'active'
        WHEN abandoned THEN 'abandoned'
        WHEN disposition = 'duplicate' THEN 'duplicate'
        ELSE 'unclassified'
    END AS status,
    CASE status WHEN 'active' THEN 'activo' WHEN 'duplicate' THEN 'dup' ELSE 'aband' END AS bucket,
    CASE WHEN status <> 'active' THEN NULL WHEN oc > 0 THEN 'call' WHEN oc = 0 THEN 'chat' END
        AS channel,
    CASE
        WHEN channel IS NULL THEN NULL
        WHEN was_handed_off THEN 'cer'
        WHEN NOT was_handed_off THEN 'sincer'
    END AS closer
FROM {{clean_leads}}
