SELECT * EXCLUDE (as_of) FROM {{headlines}} WHERE as_of = DATE '2024-03-22'
