"""Column expressions for hex words, loosely typed JSON, UTC timestamps and exact amounts."""
