"""A case table that is updated incrementally each day, without reprocessing earlier flows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when

from flowguard.detection import tallies
from flowguard.detection.rules import DEFAULT_RULES, Rule
from flowguard.enrichment.features import enrich
from flowguard.functions.times import date_of, timestamp_ntz_literal
from flowguard.operators.lookup import Lookup
from flowguard.schema import FLOW_SCHEMA
from flowguard.sources.tables import with_parsed_time
from flowguard.storage.merge import append_and_compact, get_latest_per_key
from flowguard.storage.versioned import VersionedTable
from flowguard.storage.workspace import materialize, temporary_steps


class CaseTable:
    """All groups ever flagged as a case, evaluated against all flows applied so far.

    A case is ``open`` while its rule matches and ``withdrawn`` once later flows invalidate it, such
    as a reply to a suspected flood. The table also stores each group's metrics and the ports and
    sources already counted. Each day appends its metrics and new values, and only the affected
    groups are re-evaluated. A batch is merged with the stored rows in a shuffle, after a bitmap of
    its keys has filtered out most unrelated rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self._rules = rules
        self._key = tallies.get_key_columns(rules)
        self._value_key = [*self._key, *tallies.get_value_columns(rules)]
        empty_values = tallies.aggregate_by_value(
            self._tally(spark.createDataFrame([], FLOW_SCHEMA)), rules
        )
        empty_groups = tallies.aggregate_by_group(empty_values, rules)
        empty_cases = self._judge(empty_groups, date.max)
        self._values = VersionedTable(
            spark, f"{path}/values", empty_values[self._value_key].schema
        )
        self._groups = VersionedTable(spark, f"{path}/groups", empty_groups.schema)
        self._cases = VersionedTable(spark, f"{path}/cases", empty_cases.schema)
        if set(self._cases.changes()) - set(self._groups.changes()):
            raise ValueError(
                f"{path} has cases without the tallies that they were judged on"
            )

    @temporary_steps()
    def apply(self, day: date, raw_flows: DataFrame, part_name: str = "") -> None:
        """Apply one day's raw flows, or the part of them identified by ``part_name``.

        Batches must be applied in order of day, then part name; reapplying one is a no-op. Each
        table tracks its committed batches, so retrying an interrupted call completes the batch.
        """
        batch_id = f"{day} {part_name}".strip()
        committed_ids = self._cases.changes()
        if batch_id in committed_ids:
            return
        for other_id in self._groups.changes():
            if other_id > batch_id or (
                other_id < batch_id and other_id not in committed_ids
            ):
                raise ValueError(
                    f"cannot apply {batch_id}: {other_id} is later or is not finished"
                )

        batch_metrics = materialize(self._without_known_values(self._tally(raw_flows)))
        groups = Lookup(tallies.aggregate_by_group(batch_metrics, self._rules))
        new_values = batch_metrics.dropna(
            "all", subset=tallies.get_value_columns(self._rules)
        )
        # Write groups first: once the values are stored, a retry would no longer count them as new.
        append_and_compact(self._groups, groups.table, self._add_up, batch_id)
        append_and_compact(self._values, new_values, change=batch_id)

        evaluated = self._judge(self._totals_of(groups), day)
        self._cases.replace(self._revise_cases(evaluated, day), change=batch_id)

    def catch_up(self, feed: DataFrame) -> None:
        """Apply the feed's unprocessed records, batched by ``received_at`` date.

        A partially applied day is completed with the records received since. Raises ``ValueError``
        if an applied batch's record count has changed, as the new records can't be identified.
        """
        received_at = col("received_at")
        for (day,) in sorted(feed.select(date_of(received_at)).distinct().collect()):
            records = feed.filter(
                date_of(received_at) == lit(day.isoformat()).cast("date")
            )
            applied_ids = [
                batch_id
                for batch_id in self._groups.changes()
                if batch_id.startswith(f"{day} ")
            ]
            latest_time = (
                records.agg(F.max(received_at))
                .first()[0]
                .time()
                .isoformat("microseconds")
            )
            for batch_id in [*applied_ids, f"{day} {latest_time}"]:
                _, cutoff, *recorded_count = batch_id.split()
                in_batch = received_at <= timestamp_ntz_literal(f"{day} {cutoff}")
                batch = records.filter(in_batch)
                records = records.filter(~in_batch)
                if not (count := batch.count()):
                    continue
                if recorded_count and recorded_count != [str(count)]:
                    raise ValueError(
                        f"{day} had {recorded_count[0]} records up to {cutoff}, and now {count}"
                    )
                self.apply(day, batch, f"{cutoff} {count}")

    def read(self) -> DataFrame:
        """Return the cases: key, ``opened_on``, ``status``, ``score`` and ``total_connections``."""
        return self._cases.read()

    def _tally(self, raw_flows: DataFrame) -> DataFrame:
        return tallies.compute_flow_metrics(
            enrich(with_parsed_time(raw_flows)), self._rules
        )

    def _without_known_values(self, batch_metrics: DataFrame) -> DataFrame:
        """Aggregate metrics by group and value, nulling out values that were already counted."""
        batch_metrics = Lookup(tallies.aggregate_by_value(batch_metrics, self._rules))
        stored = batch_metrics.possible_matches(self._values.read(), self._value_key)
        known = stored.withColumn("known", lit(True))
        combined = batch_metrics.table.unionByName(known, allowMissingColumns=True)
        merged = tallies.aggregate_by_value(
            combined, self._rules, also=[bool_or("known").alias("known")]
        )
        new_value_cols = {
            name: when(isnull("known"), col(name))
            for name in tallies.get_value_columns(self._rules)
        }
        return merged.filter(isnotnull("flows")).withColumns(new_value_cols)

    def _totals_of(self, groups: Lookup) -> DataFrame:
        """Sum the stored metrics for the given groups only."""
        stored = groups.possible_matches(self._groups.read(), self._key)
        affected_keys = groups.table.select(*self._key, lit(True).alias("touched"))
        combined = stored.unionByName(affected_keys, allowMissingColumns=True)
        return self._add_up(combined, bool_or("touched").alias("touched")).filter(
            "touched"
        )

    def _add_up(self, groups: DataFrame, *extra_aggs: Column) -> DataFrame:
        distinct_count = F.sum("distinct_values").alias("distinct_values")
        return groups.groupBy(self._key).agg(
            *tallies.sum_metrics(), distinct_count, *extra_aggs
        )

    def _revise_cases(self, evaluated: DataFrame, day: date) -> DataFrame:
        """Merge evaluated groups into the cases, dropping any opened and withdrawn the same day."""
        evaluated = materialize(evaluated)
        cases = self.read()
        withdrawn = Lookup(cases.select(self._key)).join(
            evaluated.filter("status = 'withdrawn'"),
            self._key,
            "semi",
            nulls_match=True,
        )
        versions = cases.unionByName(evaluated.filter("status = 'open'")).unionByName(
            withdrawn
        )
        latest_cases = get_latest_per_key(
            versions, self._key, ["total_connections"], opened_on=F.min("opened_on")
        )
        return latest_cases.filter(f"status = 'open' OR opened_on < DATE '{day}'")

    def _judge(self, groups: DataFrame, day: date) -> DataFrame:
        flagged = col("flagged")
        return tallies.with_score_and_flag(groups, self._rules).select(
            *self._key,
            when(flagged, day.isoformat()).cast("date").alias("opened_on"),
            when(flagged, "open").otherwise("withdrawn").alias("status"),
            "score",
            col("flows").alias("total_connections"),
        )
