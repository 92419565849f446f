"""Quoting for identifiers and literals in SQL expressions."""


def quote_identifier(name: str) -> str:
    """Quote a column name so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Format ``value`` as a SQL string literal, also escaping ``${...}`` to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
