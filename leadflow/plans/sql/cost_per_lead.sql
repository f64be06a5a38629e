SELECT source, spend, strftime(updated, '%d/%m/%Y') AS updated, leads,
    if(leads = 0, 0, round(round(spend * 100) / leads) / 100) AS cpl,
    auto
FROM {{join_spend_to_sources}}
