"""Column expressions: strict casts, exact aggregates, text normalisation, ranking helpers."""
