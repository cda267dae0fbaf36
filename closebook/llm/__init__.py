"""Training-data preparation: scans, deduplication, filters, mixing and sharding of text tables."""
