"""Post-reconciliation audit reports: data quality checks, worklists and rule tuning metrics."""
