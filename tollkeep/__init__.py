"""Incremental table backups and telecom billing analytics on PySpark."""

__version__ = "0.1.0"
