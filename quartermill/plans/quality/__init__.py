"""Data quality checks on the inputs before a period close, and report diagnostics after it."""
