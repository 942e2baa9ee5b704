"""Jobs that modify or publish the store: syncs, indexing, corrections and exports."""
