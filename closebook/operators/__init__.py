"""Report operators: DataFrame-to-DataFrame steps of the monthly review."""
