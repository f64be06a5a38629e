SELECT lead_id,
    if(odoo_lead_id <> '', odoo_lead_id, '-') AS ref,
    strftime(d, '%d/%m') AS fecha,
    fuente,
    ifnull(odoo_stage, '(sin etapa)') AS etapa,
    ifnull(disposition, 'Activo') AS estatus,
    round(ifnull(odoo_probability, 0))::INT AS prob,
    if(odoo_salesperson <> '', odoo_salesperson, '(sin asignar)') AS cerrador
FROM {{clean_leads}}
