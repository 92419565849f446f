"""Exceptions that callers may want to handle separately."""


class MissingHistoryError(LookupError):
    """A table has no backup history, or a requested batch does not exist."""


class MalformedRecordError(ValueError):
    """A record failed strict validation."""


class RowCountMismatchError(RuntimeError):
    """A rewritten table failed row count reconciliation against its input and was not published."""
