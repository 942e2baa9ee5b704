"""Reports over fills: volume, prices, execution, positions, traders and data quality."""
