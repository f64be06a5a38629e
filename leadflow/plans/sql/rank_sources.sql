SELECT position, fuente, total FROM {{source_breakdown}}
