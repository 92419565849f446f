"""Reports published as timestamped CSV, with one directory per report and run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.sql_text import quote_identifier
from tollkeep.functions.times import TimestampStyle, format_timestamp
from tollkeep.runtime import create_small_dataframe, get_shuffle_partitions
from tollkeep.sources.csv_files import build_csv_writer, read_csv, overwrite_partitions
from tollkeep.sources.files import HadoopPath
from tollkeep.tables import to_ddl, is_id_column

_PARTITION_COLUMN = "run_stamp"


@dataclass(frozen=True)
class ReportLayout:
    """The schema, sort order and formatting of a published report.

    Attributes:
        name: The report's directory name.
        columns: Column names and SQL types, in order.
        order_by: The columns to sort by.
        descending: The ``order_by`` columns to sort in descending order.
        labels: Header labels, where they differ from the column names.
        stamp_style: The run timestamp format used in directory names.
    """

    name: str
    columns: Mapping[str, str]
    order_by: Sequence[str]
    descending: Sequence[str] = ()
    labels: Mapping[str, str] = field(default_factory=dict)
    stamp_style: TimestampStyle = TimestampStyle.COMPACT

    @property
    def header(self) -> list[str]:
        """The published column names."""
        return [self.labels.get(name, name) for name in self.columns]

    def with_ids_of(self, df: DataFrame) -> "ReportLayout":
        """Return a copy of this layout with the ID column types of ``df``. IDs may be numeric or strings."""
        id_types = {
            name: sql_type
            for name, sql_type in df.dtypes
            if name in self.columns and is_id_column(name)
        }
        return replace(self, columns={**self.columns, **id_types})

    def order(self) -> list[Column]:
        """Return the report's sort expressions."""
        return [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in self.order_by
        ]

    def labelled(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the report's columns aliased to their header labels, followed by ``extra_columns``."""
        aliases = zip(self.columns, self.header, strict=True)
        return df.selectExpr(
            *(f"{name} AS {quote_identifier(label)}" for name, label in aliases),
            *extra_columns,
        )


class ReportStore:
    """Stores reports under ``<report>/run_stamp=<stamp>/``.

    Reading a run's part files in filename order yields the sorted report. Republishing a run overwrites only
    that run's report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def run_path(self, layout: ReportLayout, run_time: datetime) -> str:
        """Return the partition directory of one run's report."""
        return f"{self.path}/{layout.name}/{_PARTITION_COLUMN}={layout.stamp_style.format(run_time)}"

    def publish(
        self, layout: ReportLayout, df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Publish one run's report and read it back. An empty report is written with just its header."""
        sorted_df = layout.labelled(df.orderBy(*layout.order()))
        build_csv_writer(sorted_df).mode("overwrite").save(
            self.run_path(layout, run_time)
        )
        return self.read(layout.with_ids_of(df), run_time)

    def publish_runs(
        self, layout: ReportLayout, df: DataFrame, run_times: Sequence[datetime]
    ) -> None:
        """Publish reports for multiple runs in one write. The ``run_time`` column identifies each row's run.

        Rows are range-partitioned across all runs, so a large report spans multiple files. ``df`` is evaluated
        more than once.
        """
        non_empty_runs = {
            row.run_time for row in df.select("run_time").distinct().collect()
        }
        timestamped_df = df.withColumn(
            _PARTITION_COLUMN, format_timestamp(F.col("run_time"), layout.stamp_style)
        )
        sort_order = [F.asc(_PARTITION_COLUMN), *layout.order()]
        partitioned_df = timestamped_df.repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_order
        )
        writer = build_csv_writer(
            layout.labelled(
                partitioned_df.sortWithinPartitions(*sort_order), _PARTITION_COLUMN
            )
        )
        overwrite_partitions(writer, f"{self.path}/{layout.name}", _PARTITION_COLUMN)

        for run_time in set(run_times) - non_empty_runs:
            self._publish_empty(layout, run_time)

    def is_published(self, layout: ReportLayout, run_time: datetime) -> bool:
        """Return whether :meth:`publish` has completed for this run."""
        return HadoopPath(self.spark, self.run_path(layout, run_time)).has("_SUCCESS")

    def read(self, layout: ReportLayout, run_time: datetime) -> DataFrame:
        """Read one run's report, mapping header labels back to column names."""
        schema = to_ddl(dict(zip(layout.header, layout.columns.values(), strict=True)))
        return read_csv(self.spark.read, self.run_path(layout, run_time), schema).toDF(
            *layout.columns
        )

    def _publish_empty(self, layout: ReportLayout, run_time: datetime) -> None:
        """Write a header-only report. This runs a Spark job only if an existing report must be overwritten."""
        run_dir = HadoopPath(self.spark, self.run_path(layout, run_time))
        if run_dir.exists():
            self.publish(
                layout,
                create_small_dataframe(self.spark, [], to_ddl(layout.columns)),
                run_time,
            )
        else:
            run_dir.create_text("part-00000.csv", ",".join(layout.header) + "\n")
