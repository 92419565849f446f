"""Time-based splitting of training and scoring data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.functions.times import timestamp_literal
from tollkeep.operators.joins import salted_join
from tollkeep.plans.current import current_bills, find_hot_customers
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import Table

# Training sums floating-point values in task completion order, which is nondeterministic. Round scores well
# above that noise so reruns are reproducible.
SCORE_DIGITS = 5


@dataclass(frozen=True)
class PointInTimeHistories:
    """A history source limited to batches before ``cut_off``, so later data cannot leak into training."""

    histories: HistorySource
    cut_off: datetime

    def history(self, table: Table) -> DataFrame:
        """Read the table's batches from before the cut-off."""
        return self.histories.history(table).filter(
            F.col("batch_ts") < timestamp_literal(self.cut_off)
        )


def join_predictions_to_new_bills(
    predictions: DataFrame,
    histories: HistorySource,
    cut_off: datetime,
    columns: Sequence[str],
) -> DataFrame:
    """Left join current bills issued at or after ``cut_off`` to the per-customer predictions."""
    bills = current_bills(histories, [*columns, "created_at"]).filter(
        "billing_id IS NOT NULL"
    )
    new_bills = bills.filter(F.col("created_at") >= timestamp_literal(cut_off))
    return salted_join(
        new_bills, predictions, find_hot_customers(histories), ["billing_id"], "left"
    )
