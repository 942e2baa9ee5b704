"""Parse raw feeds into typed rows and flag invalid rows with a rejection reason."""
