SELECT isodow(d)::INT AS weekday,
    hour(timezone('America/Cancun', timezone('UTC', first_contact_at)))::INT AS hour,
    count(*) AS leads,
    count(*) FILTER (was_handed_off) AS ventas,
    count(*) FILTER (disposition = 'no_answer') AS no_answer,
    count(*) FILTER (odoo_won) AS ganados,
    count(*) FILTER (wait < INTERVAL 1 HOUR) AS called_under_1h,
    count(*) FILTER (wait IS NULL) AS never_called
FROM {{first_call_waits}}
GROUP BY ALL
