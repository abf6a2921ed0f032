"""DataFrame-to-DataFrame operators, one module per kind of record."""
