SELECT d,
    count(*) AS leads,
    count(*) FILTER (disposition IS NULL) AS activos,
    count(*) FILTER (was_handed_off) AS ventas,
    count(*) FILTER (abandoned) AS abandono,
    sum(oc)::BIGINT AS llamadas,
    sum(cc)::BIGINT AS chats
FROM {{ordered_changes}}
WHERE nth_last = 1 AND counts AND d >= DATE '2024-03-02'
GROUP BY d
