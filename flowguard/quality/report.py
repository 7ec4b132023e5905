"""The quality report for a table of flows."""

from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    expr,
    least,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from flowguard.functions.columns import any_of, all_not_null
from flowguard.functions.numbers import total
from flowguard.functions.times import date_of, parse_time
from flowguard.schema import (
    COUNTER_COLUMNS,
    FLOW_COLUMNS,
    MAX_PORT,
    KNOWN_LABELS,
    NORMAL_LABEL,
    PROTOCOLS,
)
from flowguard.storage.workspace import materialize

# These are also the names of their SQL functions.
_STATISTICS = ("mean", "stddev", "min", "max")


@dataclass(frozen=True)
class QualityReport:
    """Size, labels, nulls and statistics of a flow table, each as a DataFrame.

    Each section computes just its own part when used. Call ``computed`` first to get them all from
    a single pass over the flows.
    """

    schema: StructType
    partitions: int
    by_label: DataFrame
    totals: DataFrame

    @classmethod
    def of(cls, flows: DataFrame) -> "QualityReport":
        """The report on a table that has at least ``label`` and the four counters."""
        wanted = [(column, "count") for column in flows.columns]
        wanted += product(COUNTER_COLUMNS, _STATISTICS)
        measures = [expr("count(*) AS flows")]
        measures += (
            expr(f"{name}(`{column}`) AS `{column}_{name}`") for column, name in wanted
        )
        by_label = flows.groupBy("label").agg(*measures)
        return cls(
            flows.schema, flows.rdd.getNumPartitions(), by_label, flows.agg(*measures)
        )

    def computed(self) -> "QualityReport":
        """The same report with the labels' figures stored, and the totals merged from those."""
        by_label = materialize(self.by_label)
        totals = by_label.sparkSession.createDataFrame(
            _merge_label_stats(by_label).toArrow()
        )
        return replace(self, by_label=by_label, totals=totals)

    def overview(self) -> DataFrame:
        """One row: the number of flows and of input partitions."""
        partitions = lit(self.partitions).cast("bigint").alias("input_partitions")
        return self.totals.select(col("flows").alias("total_flows"), partitions)

    def columns(self) -> DataFrame:
        """Each column's name, type and nullability, and the number of nulls found in it."""
        rows = ", ".join(
            f"{column.name!r}, {column.dataType.simpleString()!r}, {column.nullable},"
            f" flows - `{column.name}_count`"
            for column in self.schema
        )
        return self.totals.selectExpr(
            f"stack({len(self.schema)}, {rows}) AS (column_name, data_type, nullable, nulls)"
        )

    def labels(self) -> DataFrame:
        """Each label's ``count`` and percentage, rounded half up to two decimals; largest first."""
        count = col("count")
        all_flows = col("all_flows")
        hundredths = call_function("div", count * 20_000 + all_flows, 2 * all_flows)
        return (
            self.by_label.select("label", "flows", self.totals.select("flows").scalar())
            .toDF("label", "count", "all_flows")
            .select("label", count, (hundredths / 100).alias("pct"))
            .orderBy(count.desc(), "label")
        )

    def statistics(self) -> DataFrame:
        """Count, mean, sample standard deviation, minimum and maximum of each counter."""

        def row(column: str) -> str:
            figures = (f"{column}_{name} AS {name}" for name in ("count", *_STATISTICS))
            return f"struct('{column}' AS column_name, {', '.join(figures)})"

        return self.totals.selectExpr(
            f"inline(array({', '.join(map(row, COUNTER_COLUMNS))}))"
        )

    def figures(self) -> DataFrame:
        """The report in long form, for a metrics table: section, item, metric and value."""

        def section(name: str, rows: DataFrame, *metrics: str) -> DataFrame:
            values = rows.toDF("item", *metrics).unpivot(
                "item", list(metrics), "metric", "value"
            )
            return values.select(
                lit(name).alias("section"),
                "item",
                "metric",
                col("value").cast("double"),
            )

        return (
            section(
                "total", self.overview().select(lit("flows"), "total_flows"), "count"
            )
            .union(section("label", self.labels(), "count", "pct"))
            .union(
                section("nulls", self.columns().select("column_name", "nulls"), "count")
            )
            .union(section("stats", self.statistics(), "count", *_STATISTICS))
        )

    def show(self, max_labels: int = 100) -> None:
        """Print all sections, with the most frequent labels. ``figures`` has every label."""
        self.overview().show(truncate=False)
        self.columns().show(len(self.schema), truncate=False)
        self.labels().show(max_labels, truncate=False)
        self.statistics().show(truncate=False)


def _merge_label_stats(by_label: DataFrame) -> DataFrame:
    """The figures of all labels together. Squared deviations add up within and between labels."""
    counts = [
        name for name in by_label.columns if name == "flows" or name.endswith("_count")
    ]
    merged = [f"coalesce(sum(`{name}`), 0) AS `{name}`" for name in counts]
    means = []
    for column in COUNTER_COLUMNS:
        count, mean, stddev = (
            f"{column}_{name}" for name in ("count", "mean", "stddev")
        )
        within = f"({count} - 1) * pow(coalesce({stddev}, 0), 2)"
        between = f"{count} * pow({mean} - overall.{mean}, 2)"
        means.append(f"sum({count} * {mean}) / sum({count}) AS {mean}")
        merged.append(
            f"sqrt(try_divide(sum({within} + {between}), sum({count}) - 1)) AS {stddev}"
        )
        merged += (
            f"{name}({column}_{name}) AS {column}_{name}" for name in ("min", "max")
        )
    overall = by_label.selectExpr(f"struct({', '.join(means)})").scalar()
    return by_label.withColumn("overall", overall).selectExpr(*merged, *means)


def compute_label_shares(flows: DataFrame) -> DataFrame:
    """One row: the flows of each known label, and the percentage labelled other than normal."""
    label = col("label")
    return flows.agg(
        F.count("*").alias("total_flows"),
        *(count_if(label == known).alias(f"{known}_flows") for known in KNOWN_LABELS),
        try_divide(100 * count_if(label != NORMAL_LABEL), F.count("*")).alias(
            "anomaly_pct"
        ),
    )


def count_daily_defects(logged: DataFrame) -> DataFrame:
    """Per date, how many flows as logged are incomplete, repeated or hold impossible values."""

    def rows_with(defect: Column) -> Column:
        return total(when(defect, col("count")))

    bad_port = any_of(
        ~col(port).between(0, MAX_PORT) for port in ("src_port", "dst_port")
    )
    return (
        logged.groupBy(*FLOW_COLUMNS)
        .count()
        .groupBy(date_of(parse_time("timestamp")).alias("flow_date"))
        .agg(
            F.sum("count").alias("flow_count"),
            rows_with(~all_not_null(*FLOW_COLUMNS)).alias("rows_with_null"),
            (F.sum("count") - F.count("*")).alias("extra_copies"),
            rows_with(bad_port).alias("bad_port_rows"),
            rows_with(least(*COUNTER_COLUMNS) < 0).alias("negative_rows"),
            rows_with(~col("protocol").isin(*PROTOCOLS)).alias("odd_protocol_rows"),
        )
    )
