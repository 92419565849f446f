"""Individual steps of the backup and report jobs, runnable in isolation to trace how a result is derived."""
