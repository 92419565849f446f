"""Null-safe equi-joins, with salting and broadcasting to handle hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tollkeep.functions.sql_text import quote_identifier
from tollkeep.operators.skew import HotKeys, find_hot_keys
from tollkeep.runtime import materialize

BROADCAST_BYTES_SETTING = "spark.tollkeep.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Join using null-safe key equality. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    A join key with the same name on both sides is returned once. Other overlapping columns get the suffix ``_x``
    on the left and ``_y`` on the right.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how!r}")
    key_pairs = list(zip(on, right_on or on, strict=True))
    condition = " AND ".join(
        f"_left.{quote_identifier(left_key)} <=> _right.{quote_identifier(right_key)}"
        for left_key, right_key in key_pairs
    )
    joined_df = left.alias("_left").join(right.alias("_right"), F.expr(condition), how)
    if how in ("semi", "anti"):
        return joined_df

    right_cols = [name for name in right.columns if (name, name) not in key_pairs]
    overlapping_cols = set(left.columns) & set(right_cols)
    return joined_df.selectExpr(
        *(
            f"{side}.{quote_identifier(name)} AS {quote_identifier(name + suffix if name in overlapping_cols else name)}"
            for side, names, suffix in (
                ("_left", left.columns, "_x"),
                ("_right", right_cols, "_y"),
            )
            for name in names
        )
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a dimension table many-to-one on ``hot_keys.keys``, salting the hot keys.

    Fact rows with a hot key are salted by a hash of the ``spread_by`` columns, which should distinguish those rows.
    Only dimension rows with a hot key are replicated.
    """
    if not hot_keys:
        return null_safe_join(fact_df, dim_df, hot_keys.keys, how)
    salted_df = fact_df.withColumn("_salt", hot_keys.salt(spread_by))
    # Equal numbers of different widths hash differently, so cast the dimension keys to the fact table's key types.
    cast_dim_df = dim_df.withColumns(
        {key: F.col(key).cast(fact_df.schema[key].dataType) for key in hot_keys.keys}
    )
    replicated_dim_df = cast_dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.slice_count() - 1))
    )
    return null_safe_join(
        salted_df, replicated_dim_df, [*hot_keys.keys, "_salt"], how
    ).drop("_salt")


def broadcast_or_salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a dimension table, broadcasting the dimension to avoid a shuffle if it is small enough.

    The dimension is materialized once and its size is estimated in the same pass. Falls back to
    :func:`salted_join` above ``spark.tollkeep.maxBroadcastBytes``.
    """
    max_broadcast_bytes = int(
        fact_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes_sql = f"octet_length(to_json(struct({', '.join(map(quote_identifier, dim_df.columns))})))"
    stats = Observation()
    materialized_dim_df = materialize(
        dim_df.observe(stats, F.expr(f"coalesce(sum({row_bytes_sql}), 0) AS bytes"))
    )
    if stats.get["bytes"] <= max_broadcast_bytes:
        return null_safe_join(fact_df, F.broadcast(materialized_dim_df), on, how)
    return salted_join(
        fact_df, materialized_dim_df, find_hot_keys(fact_df, on), spread_by, how
    )
