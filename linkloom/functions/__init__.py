"""Column expressions for dump statements, delimited lines and titles."""
