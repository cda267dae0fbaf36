"""Source tables: contracts, typed loading, extracts and SQL views."""
