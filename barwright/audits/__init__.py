"""Post-load data quality checks: bar validation, reconciliation with other data, and run log audits."""
