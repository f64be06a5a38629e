SELECT
    coalesce(sum("call"), 0)::BIGINT AS called,
    coalesce(sum(call_cer + chat_cer), 0)::BIGINT AS assigned
FROM {{source_flow_matrix}}
