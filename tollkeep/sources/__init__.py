"""Data sources and sinks: databases, backup directories, stored tables and reports."""
