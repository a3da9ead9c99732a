"""Table-level operators: schema binding, casting, joins, grouped statistics."""
