"""Change feeds and slowly changing dimensions, derived from backups that contain only full row images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.operators.ordered import (
    last_before,
    next_value,
    add_window_measures,
    sum_before,
)
from tollkeep.operators.skew import repartition_unless_skewed, find_hot_keys
from tollkeep.operators.versions import (
    CHANGE_TIME,
    get_latest_per_step,
    get_latest_per_key,
)
from tollkeep.plans.current import BILL_VALUE_COLUMNS, CUSTOMER_GROUP_COLUMNS


def build_bill_change_feed(billing_history: DataFrame) -> DataFrame:
    """Return each bill's ``insert`` and every later ``update`` of its customer, amount or dates, per batch.

    Old and new values come from the current row before and after the batch, so resent and stale row images
    produce no change events.
    """
    batch_states = get_latest_per_step(
        billing_history, "billing_id", F.col("batch_ts"), BILL_VALUE_COLUMNS
    )
    unchanged_sql = " AND ".join(
        f"previous.{name} <=> current.{name}" for name in BILL_VALUE_COLUMNS
    )
    image_prefixes = (("previous", "old"), ("current", "new"))
    return (
        batch_states.withColumn(
            "previous",
            F.lag("current").over(Window.partitionBy("billing_id").orderBy("step")),
        )
        .filter(f"previous IS NULL OR NOT ({unchanged_sql})")
        .selectExpr(
            "billing_id",
            "step AS batch_ts",
            "IF(previous IS NULL, 'insert', 'update') AS change_type",
            *(
                f"{image}.{name} AS {prefix}_{name}"
                for name in BILL_VALUE_COLUMNS
                for image, prefix in image_prefixes
            ),
        )
    )


def get_customer_versions(
    customer_history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each customer's ``columns`` at every ``change_time`` in the history.

    The change time is ``updated_at``, falling back to ``created_at``. Rows with neither cannot be ordered and are
    dropped. Ties on change time are resolved in favor of the latest batch.
    """
    timestamped = customer_history.withColumn(
        "change_time", F.expr(CHANGE_TIME)
    ).filter("change_time IS NOT NULL")
    return get_latest_per_key(
        timestamped, ["customer_id", "change_time"], columns, nulls_win=False
    )


def customer_intervals(customer_history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension that tracks value segment and connection type.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the latest ``version_no``.
    """
    keyed_history = customer_history.filter("customer_id IS NOT NULL")
    hot_keys = find_hot_keys(keyed_history, ["customer_id"])
    attributes_sql = f"struct({', '.join(CUSTOMER_GROUP_COLUMNS)})"
    versions = get_customer_versions(
        repartition_unless_skewed(keyed_history, hot_keys), CUSTOMER_GROUP_COLUMNS
    )
    with_previous = add_window_measures(
        versions, hot_keys, ["change_time"], before=last_before(attributes_sql)
    )
    interval_starts = with_previous.filter(f"NOT before <=> {attributes_sql}").drop(
        "before"
    )
    intervals = add_window_measures(
        interval_starts,
        hot_keys,
        ["change_time"],
        earlier=sum_before("1"),
        valid_to=next_value("change_time"),
    )
    return intervals.selectExpr(
        "customer_id",
        "int(earlier + 1) AS version_no",
        *CUSTOMER_GROUP_COLUMNS,
        "change_time AS valid_from",
        "valid_to",
    )
