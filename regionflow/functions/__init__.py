"""Column expressions that use only built-in Spark functions, avoiding per-row Python overhead."""
