"""Storage for results and intermediate data: output tables, upserts and scratch space."""
