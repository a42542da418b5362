"""A layered data warehouse for video catalogues: source batches, staging tables, a versioned fact table and KPIs."""
