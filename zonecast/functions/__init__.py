"""Column expression helpers. Inputs are strings containing a column name or a SQL expression."""
