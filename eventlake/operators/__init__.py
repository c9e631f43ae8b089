"""DataFrame-to-DataFrame operators, one module per domain; each module also holds DuckDB
statements (``*_SQL``) of what its operators return on the source tables."""
