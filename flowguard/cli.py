"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowguard.catalog import discover_queries
from flowguard.detection.rules import ExfiltrationRule, FloodRule, Grain, PortScanRule
from flowguard.functions.addresses import INTERNAL_PREFIXES
from flowguard.learning.classifier import classify, train_classifier
from flowguard.learning.novelty import score_novelty, train_novelty_model
from flowguard.plans import log_jobs
from flowguard.plans.case_table import CaseTable
from flowguard.plans.dated_store import DatedFlowStore
from flowguard.plans.flow_state import FlowStateTable
from flowguard.plans.flow_store import load_new_files
from flowguard.plans.sharing import export_pseudonymized
from flowguard.quality.validation import audit_files, split_off_bad_lines
from flowguard.schema import TABLE_SCHEMAS
from flowguard.session import build_session
from flowguard.sources.csv_logs import read_flow_csv
from flowguard.sources.log_lines import read_log_lines
from flowguard.streaming import activity, alerts, records
from flowguard.streaming.feed import FeedInbox
from flowguard.streaming.job import catch_up, keep_running

Arguments = argparse.Namespace

_STREAM_JOBS = {
    "enrich": records.enriched_store,
    "drop-resends": records.distinct_reports,
    "drop-recent-resends": records.fresh_reports,
    "untimely": records.untimely_records,
    "port-scan": alerts.hourly_alerts,
    "ddos": alerts.hourly_alerts,
    "exfiltration": alerts.exfiltration_alerts,
    "watchlist": alerts.watchlist_alerts,
    "probes": alerts.probe_alerts,
    "rate-spikes": alerts.rate_spike_alerts,
    "sessions": activity.host_sessions,
    "health": activity.feed_health,
    "silences": activity.sensor_silences,
}


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Report on the quality of CSV logs."""
    report = log_jobs.ingest_logs(spark, args.logs, _build_job_settings(args))
    report.show(max_labels=args.rows)
    if args.save:
        report.figures().write.parquet(args.save)


def transform(spark: SparkSession, args: Arguments) -> None:
    """Show the schema and the first rows of CSV logs with their features."""
    log_jobs.transform_logs(spark, args.logs, _build_job_settings(args)).show()


def detect(spark: SparkSession, args: Arguments) -> None:
    """Show how many cases each rule finds in CSV logs, and the strongest ones."""
    log_jobs.detect_in_logs(spark, args.logs, _build_job_settings(args)).show()


def export(spark: SparkSession, args: Arguments) -> None:
    """Turn CSV logs into an enriched table, each rule's cases and a summary."""
    log_jobs.export_logs(
        spark, args.logs, args.output, _build_job_settings(args)
    ).show()


def share(spark: SparkSession, args: Arguments) -> None:
    """Export CSV logs as Parquet, with pseudonyms for addresses that keep subnets together."""
    secret = Path(args.secret_file).read_text(encoding="utf-8").rstrip("\r\n")
    export_pseudonymized(read_flow_csv(spark, args.logs), args.output, secret)


def audit(spark: SparkSession, args: Arguments) -> None:
    """Check each CSV file's header, field counts and time range; the worst files come first."""
    report = audit_files(read_log_lines(spark, args.logs))
    _output_result(
        report.orderBy("header_ok", report["wrong_width_lines"].desc(), "file_id"), args
    )


def validate(spark: SparkSession, args: Arguments) -> None:
    """Split CSV logs into clean flows and a quarantine of the lines that fail a check."""
    _, quarantine = split_off_bad_lines(read_log_lines(spark, args.logs), args.output)
    quarantine.groupBy("reason").count().orderBy("reason").show()


def load(spark: SparkSession, args: Arguments) -> None:
    """Append the CSV files that no earlier run has loaded to a store kept by protocol."""
    load_new_files(spark, args.logs, args.store, batch_bytes=args.batch_bytes)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Add CSV logs to a store kept by date, and refresh the summary of the dates they touch."""
    store = DatedFlowStore(spark, args.store)
    store.add(read_flow_csv(spark, args.logs), args.delivery, backfill=not args.initial)
    store.refresh_daily()


def age_out(spark: SparkSession, args: Arguments) -> None:
    """Replace a dated store's old flows by hourly summaries; list the folders left to purge."""
    store = DatedFlowStore(spark, args.store)
    store.age_out(args.before)
    for folder in store.flows.retired_folders():
        print(folder)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge feed records (Parquet) into the table of each flow's current state."""
    FlowStateTable(spark, args.table).merge(_read(spark, args.records, "flow_feed"))


def cases(spark: SparkSession, args: Arguments) -> None:
    """Apply feed records (Parquet) to the table of open and withdrawn cases."""
    table = CaseTable(spark, args.table, _rules(args))
    table.catch_up(_read(spark, args.records, "flow_feed"))
    _output_result(table.read(), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run streaming jobs on the collector's inbox, each into a folder of its own name."""
    port_scan, flood, exfiltration = _rules(args)
    options = {
        "port-scan": {"rule": port_scan},
        "ddos": {"rule": flood},
        "exfiltration": {"rule": exfiltration},
    }
    if "watchlist" in args.jobs:
        if not args.watchlist:
            raise SystemExit("the watchlist job needs --watchlist")
        options["watchlist"] = {"indicators": _read(spark, args.watchlist, "watchlist")}
    feed = FeedInbox(spark, args.inbox).open(args.batch_bytes)
    outputs = [
        _STREAM_JOBS[name](feed, f"{args.output}/{name}", **options.get(name, {}))
        for name in dict.fromkeys(args.jobs)
    ]
    run = partial(keep_running, every=args.every) if args.every else catch_up
    run(*outputs)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train the attack classifier and the novelty model on labelled CSV logs, into a new folder."""
    flows = read_flow_csv(spark, args.logs)
    train_classifier(flows, f"{args.models}/classifier")
    train_novelty_model(flows, f"{args.models}/novelty")


def score(spark: SparkSession, args: Arguments) -> None:
    """Give each flow of CSV logs a predicted label and a novelty score from trained models."""
    classified = classify(read_flow_csv(spark, args.logs), f"{args.models}/classifier")
    _output_result(score_novelty(classified, f"{args.models}/novelty"), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data folder."""
    _output_result(discover_queries()[args.name](spark, args.data), args)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _get_internal_prefixes(args: Arguments) -> tuple[str, ...]:
    return tuple(getattr(args, "internal_prefix", None) or INTERNAL_PREFIXES)


def _rules(args: Arguments) -> tuple[PortScanRule, FloodRule, ExfiltrationRule]:
    grain = Grain.CLOCK_HOUR if args.clock_hour else Grain.HOUR_OF_DAY
    return (
        PortScanRule(args.port_limit, grain=grain),
        FloodRule(args.source_limit, reply_tolerance=args.reply_tolerance, grain=grain),
        ExfiltrationRule(
            args.upload_limit,
            outbound_only=args.outbound_only,
            internal_prefixes=_get_internal_prefixes(args),
        ),
    )


def _build_job_settings(args: Arguments) -> log_jobs.JobSettings:
    rules = {"rules": _rules(args)} if "port_limit" in args else {}
    return log_jobs.JobSettings(
        **rules,
        internal_prefixes=_get_internal_prefixes(args),
        strict_header=args.strict_header,
    )


def _build_log_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument
    add(
        "--strict-header",
        action="store_true",
        help="fail on a file with a wrong header",
    )
    add(
        "--internal-prefix",
        action="append",
        help="start of your own addresses; repeatable",
    )
    return options


def _build_rule_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    limits = {
        "--port-limit": (PortScanRule.limit, "distinct ports that a scan exceeds"),
        "--source-limit": (FloodRule.limit, "distinct sources that a flood exceeds"),
        "--reply-tolerance": (
            FloodRule.reply_tolerance,
            "bytes a flooded target may send back",
        ),
        "--upload-limit": (
            ExfiltrationRule.limit,
            "bytes that an exfiltration exceeds",
        ),
    }
    add = options.add_argument
    for flag, (default, meaning) in limits.items():
        add(
            flag,
            type=int,
            default=default,
            metavar="N",
            help=f"{meaning} (default {default})",
        )
    add(
        "--clock-hour",
        action="store_true",
        help="keep the same hour of different days apart",
    )
    add(
        "--outbound-only",
        action="store_true",
        help="ignore uploads to internal targets",
    )
    return options


def _build_result_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument
    add("--save", metavar="FOLDER", help="write the whole result to this new folder")
    add("--rows", type=int, default=20, help="rows to show if nothing is saved")
    return options


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each leaves its function in ``job``."""
    parser = argparse.ArgumentParser(
        "flowguard", description="Network-flow analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    logs = _build_log_options()
    rules = _build_rule_options()
    result = _build_result_options()

    def command(
        job: Callable[[SparkSession, Arguments], None],
        *paths: str,
        options: Sequence[argparse.ArgumentParser] = (),
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        purpose = job.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        added.set_defaults(job=job)
        for path in paths:
            added.add_argument(path)
        return added

    command(ingest, "logs", options=[logs, result])
    command(transform, "logs", options=[logs])
    command(detect, "logs", options=[logs, rules])
    command(export, "logs", "output", options=[logs, rules])
    command(share, "logs", "output", "secret_file")
    command(audit, "logs", options=[result])
    command(validate, "logs", "output")
    command(merge, "records", "table")
    command(cases, "records", "table", options=[rules, result])
    command(train, "logs", "models")
    command(score, "logs", "models", options=[result])

    add = command(load, "logs", "store").add_argument
    add("--batch-bytes", type=int, help="commit a backlog in parts of about this size")

    add = command(backfill, "logs", "store").add_argument
    add(
        "--delivery",
        required=True,
        help="a name under which these logs are added only once",
    )
    add(
        "--initial",
        action="store_true",
        help="these logs are the archive itself, not late flows",
    )

    add = command(age_out, "store").add_argument
    add(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first date to keep in full",
    )

    add = command(stream, "inbox", "output", options=[rules]).add_argument
    add(
        "jobs",
        nargs="+",
        choices=_STREAM_JOBS,
        metavar="job",
        help=", ".join(_STREAM_JOBS),
    )
    add("--every", help="keep running with this trigger interval, such as '1 minute'")
    add(
        "--batch-bytes", type=int, help="work off a backlog in parts of about this size"
    )
    add("--watchlist", help="the Parquet table of hostile addresses")

    add = command(query, options=[result]).add_argument
    add(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the queries command",
    )
    add("data", help="the folder with flows.parquet and the other tables")

    commands.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, function in discover_queries().items():
            print(f"{name:<31}{inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.job(build_session(f"flowguard {args.job.__name__}", args.master), args)
