"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from flowguard.catalog import discover_queries
from flowguard.detection.rules import DEFAULT_RULES
from flowguard.sources.tables import read_flows
from tests.support import flow, get_physical_plan, scan, write_tables

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("port_scan_all_groups", 2),
        ("ddos_all_groups", 2),
        ("exfiltration_all_groups", 1),
        ("detection_summary", 2),
        ("threshold_sweep", 2),
    ],
)
def test_rules_use_single_column_pruned_scan_and_hash_aggregation(
    spark, awkward_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("flag|packets|protocol|src_port", read_schema)
    assert plan.count("hashpartitioning") == shuffles
    assert plan.count("RLIKE") == 1
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(("rule", "shuffles"), list(zip(DEFAULT_RULES, (2, 2, 1))))
def test_rules_scan_once_and_aggregate_before_sorting_with_high_cardinality_labels(
    spark, tmp_path, stored_steps, rule, shuffles
):
    flows = [*scan(51), *(flow(label=f"note {number}") for number in range(1000))]
    steps_before = stored_steps()
    plan = get_physical_plan(
        QUERIES[f"detect_{rule.name}"](spark, write_tables(tmp_path, flows=flows))
    )
    assert stored_steps() == steps_before
    pre_sort_plan = plan.partition("\n\n")[0].rpartition("Sort")[2]
    assert pre_sort_plan.count("Exchange") == shuffles
    assert pre_sort_plan.count("HashAggregate") >= 2 * shuffles
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("flag|packets|protocol|src_port", read_schema)
    assert plan.count("RLIKE") == 1


def test_predicates_on_source_columns_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["detect_exfiltration"](spark, awkward_dir))
    assert re.search(r"PushedFilters: .*StringStartsWith\(src_ip,192\.168\.\)", plan)


def test_unused_timestamp_column_is_pruned(spark, awkward_dir):
    plan = get_physical_plan(read_flows(spark, awkward_dir).groupBy("label").count())
    assert "ReadSchema: struct<label:string>" in plan


def test_protocol_report_uses_partition_pruning(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["protocol_report_from_store"](spark, awkward_dir))
    assert re.search(r"PartitionFilters: .*protocol#\d+ = UDP", plan)


def test_top_talkers_applies_partial_window_group_limit_before_ranking(
    spark, awkward_dir
):
    plan = get_physical_plan(QUERIES["top_talkers_daily"](spark, awkward_dir))
    assert re.search(r"row_number\(\), 11, Partial", plan)
