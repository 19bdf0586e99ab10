"""DataFrame operators: each takes a DataFrame first and returns a DataFrame
(or a fitted model), leaving the physical plan to Catalyst."""
