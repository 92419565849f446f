"""Data quality audits for the source tables, their backups, and records excluded from the reports."""
