"""Incremental backups of live tables to a backup store."""
