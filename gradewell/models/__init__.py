"""Statistical models of the valid evaluations. Each is fitted from aggregates made in one pass over the rows."""
