"""Tests for writing the enriched archive: shuffled columns and output file contents."""

import re
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from flowguard.enrichment.queries import enriched_flows
from flowguard.plans.queries import protocol_report_from_store, store_enriched_flows
from flowguard.schema import FLOW_COLUMNS
from flowguard.storage import writers
from tests.support import get_physical_plan, rows


def test_features_are_computed_once_and_not_shuffled(spark, awkward_dir):
    with patch.object(
        writers, "write_parquet", wraps=writers.write_parquet
    ) as write_spy:
        protocol_report_from_store(spark, awkward_dir)
    plan = get_physical_plan(write_spy.call_args.args[0])
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert set(re.findall(r"(\w+)#", exchange_input)) == {
        *FLOW_COLUMNS,
        "long_protocol",
        "_hour",
    }
    assert plan.count("AS ratio_bytes") == 1


def test_post_shuffle_enrichment_preserves_dirty_and_duplicate_flows(
    spark, awkward_dir, tmp_path
):
    stored_df = store_enriched_flows(spark, awkward_dir)
    expected_df = writers.write_flow_store(
        enriched_flows(spark, awkward_dir), str(tmp_path)
    )
    assert stored_df.schema == expected_df.schema
    assert rows(stored_df) == rows(expected_df)


def test_post_shuffle_enrichment_keeps_each_file_sorted_by_timestamp(
    spark, awkward_dir
):
    stored_files = store_enriched_flows(spark, awkward_dir).inputFiles()
    assert stored_files
    for file_uri in stored_files:
        column = pq.ParquetFile(unquote(urlparse(file_uri).path)).read()["timestamp"]
        timestamps = column.drop_null().to_pylist()
        assert timestamps == sorted(timestamps)
