"""DataFrame-to-DataFrame operators: ingest, staging, rollups, insights, checks and reports."""
