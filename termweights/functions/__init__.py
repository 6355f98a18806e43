"""Column expressions, constant tables and small per-record helpers."""
