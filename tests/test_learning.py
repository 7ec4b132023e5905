"""Tests for model quality on held-out data and numerical correctness against NumPy."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from flowguard.learning import queries
from flowguard.learning.classifier import (
    classify,
    compute_label_metrics,
    train_classifier,
)
from flowguard.learning.forecast import forecast_hourly_flows
from flowguard.schema import ATTACK_LABELS, KNOWN_LABELS
from flowguard.sources.tables import read_table
from tests.support import flow, make_df, parsed, rows, run_sql, scan


def compute_activity_features(flows, key_func) -> dict:
    groups = defaultdict(list)
    for row in flows:
        groups[key_func(row)].append(row)
    return {
        key: np.log1p(
            [
                len(group),
                len({row.dst_ip for row in group} - {None}),
                len({row.dst_port for row in group} - {None}),
                sum(max(row.bytes_sent or 0, 0) for row in group),
                sum(max(row.bytes_received or 0, 0) for row in group),
            ]
        )
        for key, group in groups.items()
    }


def test_classifier_detects_rare_attacks_in_held_out_feed(spark, sample_dir):
    predictions = queries.classify_flows(spark, sample_dir).collect()
    assert len(predictions) == read_table(spark, sample_dir, "flow_feed").count()
    label_pairs = [
        (row.label, row.predicted_label)
        for row in predictions
        if row.label in KNOWN_LABELS
    ]
    f1_scores = [
        2
        * label_pairs.count((label, label))
        / sum(pair.count(label) for pair in label_pairs)
        for label in {actual for actual, _ in label_pairs}
    ]
    assert np.mean(f1_scores) >= 0.8


def test_predictions_cover_dirty_records_and_ignore_row_order(
    spark, awkward_dir, tmp_path
):
    flows_df, feed_df = (
        read_table(spark, awkward_dir, name) for name in ("flows", "flow_feed")
    )
    results = []
    for name, train_df in (
        ("as-stored", flows_df),
        ("shuffled", flows_df.repartition(5)),
    ):
        train_classifier(train_df, str(tmp_path / name), trees=3, depth=4)
        predictions_df = classify(feed_df.drop("label"), str(tmp_path / name))
        results.append(
            rows(predictions_df, "record_id", "predicted_label", "confidence")
        )
    assert results[0] == results[1] and len(results[0]) == feed_df.count()
    assert all(
        label in KNOWN_LABELS and 0 <= confidence <= 1
        for _, label, confidence in results[0]
    )


def test_precision_and_recall_exclude_unknown_labels(spark):
    pairs = [("ddos", "ddos"), ("ddos", "normal"), (None, "ddos"), ("Normal", "ddos")]
    metrics = rows(
        compute_label_metrics(
            make_df(spark, pairs, "label string, predicted_label string")
        )
    )
    assert metrics[:2] == [
        ("ddos", 2, 1.0, 0.5, 2 / 3),
        ("exfiltration", 0, None, None, None),
    ]


def test_novelty_scores_rank_attacks_above_normal_traffic(spark, sample_dir):
    scored_rows = queries.score_unusual_flows(spark, sample_dir).collect()
    attack_scores = np.array(
        [row.score for row in scored_rows if row.label in ATTACK_LABELS]
    )
    normal_scores = np.sort([row.score for row in scored_rows if row.label == "normal"])
    ranks = (
        normal_scores.searchsorted(attack_scores, "left")
        + normal_scores.searchsorted(attack_scores, "right")
    ) / 2
    assert ranks.mean() / len(normal_scores) >= 0.9


def test_novelty_scores_cover_dirty_records(spark, awkward_dir):
    scores = rows(queries.score_unusual_flows(spark, awkward_dir), "record_id", "score")
    expected_ids = rows(read_table(spark, awkward_dir, "flow_feed"), "record_id")
    assert [(record_id,) for record_id, _ in scores] == expected_ids
    assert all(0 <= score <= 1 for _, score in scores)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast = queries.forecast_host_activity(spark, sample_dir).collect()
    _, hourly_rows = run_sql(
        sample_dir,
        """SELECT src_ip, date_trunc('hour', try_cast(timestamp AS TIMESTAMP)), count(*) FROM flows
           WHERE strftime(try_cast(timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timestamp
           GROUP BY ALL""",
    )
    counts = defaultdict(
        int, {(host, hour): count for host, hour, count in hourly_rows}
    )
    actual = [counts[row.src_ip, row.hour_start] for row in forecast]
    baseline = [
        counts[row.src_ip, row.hour_start - timedelta(days=7)] for row in forecast
    ]

    def msle(predictions):
        return np.mean((np.log1p(predictions) - np.log1p(actual)) ** 2)

    assert [row.actual_flows for row in forecast] == actual
    assert msle([row.forecast_flows for row in forecast]) < min(
        0.75 * msle(baseline), msle(0)
    )


def test_forecast_learns_daily_seasonality_without_data_leakage(spark):
    start = datetime(2025, 3, 13)
    history = [
        flow(start - timedelta(days=day, hours=-3))
        for day in range(1, 11)
        for _ in range(20)
    ]
    history += [flow(None), flow("1970-01-01 00:00:00"), flow(src_ip="seen once")]
    future_flows = [flow(start + timedelta(hours=9))] * 500
    without_future, with_future = (
        rows(
            forecast_hourly_flows(parsed(spark, flows), start, 24),
            "hour_start",
            "forecast_flows",
        )
        for flows in (history, history + future_flows)
    )
    expected = [pytest.approx(20 if hour == 3 else 0, abs=5) for hour in range(24)]
    assert [prediction for _, prediction in without_future] == expected
    assert dict(with_future) == pytest.approx(dict(without_future))


@pytest.mark.parametrize(("days", "busy_day"), [(10, None), (10, 2), (75, None)])
def test_forecast_handles_weekly_seasonality_outlier_day_and_long_history(
    spark, days, busy_day
):
    start = datetime(2025, 3, 13)
    rng = np.random.default_rng(0)
    counts = defaultdict(int)
    for hour in (start + timedelta(hours=offset) for offset in range(-24 * days, 96)):
        rate = 4 * (hour.weekday() < 5 and 8 <= hour.hour < 18)
        rate += 400 * ((start.date() - hour.date()).days == busy_day)
        counts.update({(f"desk {n}", hour): int(rng.poisson(rate)) for n in range(60)})
        counts["backup", hour] = 200 * (hour.weekday() >= 5 and hour.hour == 3)
        counts["weekly", hour] = 200 * (
            days > 14 and hour.weekday() == 4 and hour.hour == 1
        )
    counts["desk 0", datetime(1970, 1, 1)] = counts[
        "desk 1", start - timedelta(days + 20)
    ] = 3
    hourly_rows = [(*key, count) for key, count in counts.items()]
    flows_df = make_df(
        spark, hourly_rows, "src_ip string, timestamp timestamp_ntz, n int"
    )
    flows_df = flows_df.selectExpr("*", "explode(array_repeat(0, n))")
    forecast = forecast_hourly_flows(flows_df, start, min_active_hours=2).collect()

    def msle(predict):
        return np.mean(
            [
                np.log((1 + predict(row)) / (1 + row.actual_flows)) ** 2
                for row in forecast
            ]
        )

    baseline_error = msle(
        lambda row: counts[row.src_ip, row.hour_start - timedelta(days=7)]
    )
    assert msle(lambda row: row.forecast_flows) < 0.75 * baseline_error
    backup_forecasts = [
        row.forecast_flows for row in forecast if row.actual_flows == 200
    ]
    assert backup_forecasts == pytest.approx([200] * (2 + (days > 14)), rel=0.1)
