"""Business rules shared by all billing jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_on_time() -> Column:
    """Return whether a bill was paid on or before its due date. Never null."""
    return F.expr("coalesce(payment_date <= due_date, false)")


def is_late() -> Column:
    """Return whether a bill is late. A null payment or due date counts as late, even if the bill is not yet due."""
    return ~is_on_time()


def total_amount(column: str = "bill_amount") -> Column:
    """Sum amounts as an exact decimal, returning 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({column}), 0) AS {MONEY_TOTAL_TYPE})")
