"""Storage layer: table definitions, raw feeds, the store and shared scratch space."""
