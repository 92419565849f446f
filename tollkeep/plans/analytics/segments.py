"""Value segment analytics: customer transitions and segment mix forecasts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.functions.times import timestamp_literal
from tollkeep.operators.versions import (
    get_latest_per_key,
    build_ranking_struct,
    build_snapshot_intervals,
)
from tollkeep.runtime import materialize

UNKNOWN_SEGMENT = "unknown"

# Every segment has a self-transition, which carries forward its expected counts for earlier months.
_MARKOV_STEP_EXPR = """
    array_append(max(IF(segment = next_segment, expected, NULL)), sum(element_at(expected, -1) * share))"""


def count_segment_transitions(
    customer_history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count customers by their latest segment in the batches before ``cutoff`` and their current segment."""
    history = customer_history.filter("customer_id IS NOT NULL")
    ranking_struct = build_ranking_struct(history, ["customer_id"], ["value_segment"])
    version_at_cutoff = F.max(
        F.when(F.col("batch_ts") < timestamp_literal(cutoff), ranking_struct)
    )
    origin_window = Window.partitionBy("is_new", "from_segment")
    return (
        get_latest_per_key(
            history, ["customer_id"], ["value_segment"], earlier=version_at_cutoff
        )
        .selectExpr(
            "earlier IS NULL AS is_new",
            "earlier.value_segment AS from_segment",
            "value_segment AS to_segment",
        )
        .groupBy("is_new", "from_segment", "to_segment")
        .agg(F.expr("count(*) AS customer_count"))
        .withColumn(
            "from_share",
            F.col("customer_count") / F.sum("customer_count").over(origin_window),
        )
    )


def project_segment_mix(
    customer_history: DataFrame, snapshot_months: Sequence[datetime], horizon: int = 12
) -> DataFrame:
    """Forecast the customer count per segment for ``horizon`` months after the last snapshot.

    The model is a Markov chain fitted on the transitions between snapshots at the start of ``snapshot_months``.
    """
    probability = F.coalesce(
        F.try_divide("moves", F.sum("moves").over(Window.partitionBy("segment"))),
        F.lit(1.0),
    )
    transitions = materialize(
        _count_monthly_transitions(customer_history, snapshot_months).withColumn(
            "share", probability
        )
    )
    transition_matrix = transitions.select("segment", "next_segment", "share")
    forecast = transitions.filter("segment = next_segment").selectExpr(
        "segment", "array(double(final_customers)) AS expected"
    )
    for _ in range(horizon):
        forecast = (
            forecast.join(transition_matrix, "segment")
            .groupBy("next_segment")
            .agg(F.expr(_MARKOV_STEP_EXPR))
            .toDF("segment", "expected")
        )
    return forecast.selectExpr(
        "segment", "posexplode(expected) AS (months_ahead, expected_customers)"
    ).select("months_ahead", "segment", "expected_customers")


def _count_monthly_transitions(
    customer_history: DataFrame, snapshot_months: Sequence[datetime]
) -> DataFrame:
    """Count transitions per segment pair, including self-transitions, and customers in the last snapshot."""
    history = customer_history.filter("customer_id IS NOT NULL")
    segment = F.coalesce("value_segment", F.lit(UNKNOWN_SEGMENT))
    next_segment = F.lead(segment).over(
        Window.partitionBy("customer_id").orderBy("first_snapshot")
    )
    return (
        build_snapshot_intervals(
            history, "customer_id", snapshot_months, ["value_segment"]
        )
        .withColumns({"segment": segment, "following": next_segment})
        .selectExpr(
            "segment",
            """stack(2, segment,   last_snapshot - first_snapshot, following IS NULL,
                        following, 1,                              false) AS (next_segment, moves, is_final)""",
        )
        .filter("next_segment IS NOT NULL")
        .groupBy("segment", "next_segment")
        .agg(
            F.expr("sum(moves) AS moves"),
            F.expr("count_if(is_final) AS final_customers"),
        )
    )
