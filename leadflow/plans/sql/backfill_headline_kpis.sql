SELECT * FROM {{headlines}}
WHERE as_of IN (SELECT timezone('America/Cancun', timezone('UTC', run_at))::DATE FROM report_runs)
