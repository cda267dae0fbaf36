"""Column helpers: exact money arithmetic, ranking and lineage."""
