"""Classify URLs by explicit rules, falling back to a tree of path templates learned per host.

The tree is built one path level at a time. Numbers and hexadecimal ids in a segment become ``{n}`` and ``{id}``, and
if a node has many rare children they collapse into one ``*``. Siblings with statistically similar labels are merged,
along with their subtrees. A template's purity is the fraction of its labelled pages that are unwanted, smoothed
towards its host's purity so that a few labels alone cannot block it.

Every step is a DataFrame aggregation or equi-join. No step requires all of a host's rows in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tollkeep.llm.frames import salted_lookup_join
from tollkeep.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host,
    find_longest_matching_rule,
    extract_path,
)
from tollkeep.runtime import materialize

_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
_NODE_KEYS = ["host", "template"]
_RARE = -1


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and applying the template tree.

    Attributes:
        levels: Maximum tree depth. The remainder of a longer path is treated as one final segment.
        min_urls: A child with fewer URLs than this is considered rare.
        min_variants: Minimum number of rare children needed to collapse them into a wildcard.
        bands: Number of equal-width buckets of the unwanted rate. Only siblings in the same bucket can merge.
        max_deviation: Maximum deviation from the bucket's pooled rate, in standard errors, for a sibling to merge.
        smoothing: Weight of the host's purity in each of its templates, as a pseudo-count of labels.
        base_purity: Prior purity of a host, before any of its labels are observed.
        reject_purity: Purity threshold at or above which a template is blocked.
    """

    levels: int = 6
    min_urls: int = 5
    min_variants: int = 4
    bands: int = 5
    max_deviation: float = 2.0
    smoothing: float = 4.0
    base_purity: float = 0.1
    reject_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``, and ``unwanted``, which is null for unlabelled pages).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, and the page's ``template``
    with its ``purity``. Rules take precedence. URLs that are null or lack ``://`` have an empty host and path and are
    classified as one group. Null ids are preserved. Duplicate rows are all returned, and each counts as a label.
    Without labels, only rules can block a page. Empty input produces empty output. Other columns are ignored.
    """
    url = F.col("url").cast("string")
    url_parts_df = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "unwanted",
    )
    parsed_df = materialize(
        url_parts_df.withColumn("shape", _normalise_path(F.col("path")))
    )
    templates_df = _learn_templates(parsed_df, settings)
    scored_df = salted_lookup_join(
        parsed_df, templates_df, ["host", "shape"], ["page_id", "path"]
    )
    matched_rule = find_longest_matching_rule(F.col("host"), F.col("path"), rules)
    purity_verdict = F.when(F.col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("ruling.verdict", purity_verdict).alias("verdict")
    with_rule_df = scored_df.withColumn("ruling", matched_rule)
    return with_rule_df.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def _learn_templates(urls_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each distinct ``host`` and ``shape`` from the ``unwanted`` labels."""
    depth_observation = Observation()
    label = F.col("unwanted").cast("boolean")
    shapes_df = materialize(
        urls_df.groupBy("host", "shape")
        .agg(
            F.count("*").alias("urls"),
            F.count(label).alias("labelled"),
            F.count_if(label).alias("unwanted"),
        )
        .withColumns(
            {
                "segments": F.split("shape", "/", settings.levels + 1),
                "template": F.lit(""),
            }
        )
        .observe(
            depth_observation, F.expr("coalesce(max(size(segments)), 0) AS segments")
        )
    )
    for level in range(1, depth_observation.get["segments"]):
        suffix_hash = F.xxhash64(F.slice("segments", level + 2, settings.levels))
        level_df = shapes_df.withColumns(
            {"segment": F.get("segments", level), "rest": suffix_hash}
        )
        branches_df = _grow_level(level_df.dropna(subset=["segment"]), settings)
        with_branch_df = salted_lookup_join(
            level_df, branches_df, [*_NODE_KEYS, "segment"], ["shape"], "left"
        )
        extended_df = with_branch_df.withColumn(
            "template", F.concat_ws("/", "template", "branch")
        )
        shapes_df = materialize(extended_df.select(*shapes_df.columns))

    template_counts_df = materialize(shapes_df.groupBy(*_NODE_KEYS).agg(*_sum_counts()))
    host_counts_df = template_counts_df.groupBy("host").agg(*_sum_counts())
    priors_df = host_counts_df.select(
        "host",
        _smoothed_unwanted_rate(F.lit(settings.base_purity), settings).alias("prior"),
    )
    with_prior_df = salted_lookup_join(
        template_counts_df, priors_df, ["host"], ["template"]
    )
    purities_df = with_prior_df.select(
        *_NODE_KEYS, _smoothed_unwanted_rate(F.col("prior"), settings).alias("purity")
    )
    return salted_lookup_join(shapes_df, purities_df, _NODE_KEYS, ["shape"]).select(
        "host", "shape", "template", "purity"
    )


def _normalise_path(path: Column) -> Column:
    """Replace ids and numbers with wildcards, after percent-encoding any literal wildcard characters."""
    for character in "{*":
        path = F.replace(path, F.lit(character), F.lit(f"%{ord(character):02X}"))
    without_ids = F.regexp_replace(
        path, r"(?i)(?<![0-9a-z%-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![0-9a-z])", "{id}"
    )
    return F.regexp_replace(without_ids, r"(?<!%)(?<!%[0-9A-Fa-f])[0-9]+", "{n}")


def _grow_level(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each ``segment`` under each node to a ``branch``: a wildcard, a group of merged siblings, or itself."""
    unwanted_rate = F.try_divide("unwanted", "labelled")
    bucket = F.least(F.floor(unwanted_rate * settings.bands), F.lit(settings.bands - 1))
    # Don't merge a child with mixed labels and several shapes below it, as the next level may still separate them.
    is_mergeable = unwanted_rate.isNotNull() & (
        F.col("one_shape") | bucket.isin(0, settings.bands - 1)
    )
    children_df = materialize(
        shapes_df.groupBy(*_NODE_KEYS, "segment")
        .agg(*_sum_counts(), (F.min("rest") == F.max("rest")).alias("one_shape"))
        .withColumn(
            "pool",
            F.when(F.col("urls") < settings.min_urls, _RARE).when(is_mergeable, bucket),
        )
    )
    pool_stats_df = (
        children_df.dropna(subset=["pool"])
        .groupBy(*_NODE_KEYS, "pool")
        .agg(
            F.count("*").alias("members"),
            F.try_divide(F.sum("unwanted"), F.sum("labelled")).alias("pooled"),
            F.format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias(
                "merged"
            ),
        )
    )
    standard_error = F.expr("sqrt(labelled * pooled * (1 - pooled))")
    is_similar = (
        F.expr("abs(unwanted - labelled * pooled)")
        <= settings.max_deviation * standard_error
    )
    wildcard = F.when(F.col("members") >= settings.min_variants, "*")
    merged_branch = F.when(F.col("pool") == _RARE, wildcard).when(
        is_similar & (F.col("members") > 1), F.col("merged")
    )
    pooled_df = salted_lookup_join(
        children_df, pool_stats_df, [*_NODE_KEYS, "pool"], ["segment"], "left"
    )
    return pooled_df.select(
        *_NODE_KEYS, "segment", F.coalesce(merged_branch, "segment").alias("branch")
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smoothed_unwanted_rate(prior: Column, settings: TreeSettings) -> Column:
    return (F.col("unwanted") + settings.smoothing * prior) / (
        F.col("labelled") + settings.smoothing
    )
