"""Tests for the shared workspace, writers and versioned tables."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from flowguard.storage import versioned
from flowguard.storage.merge import append_and_compact
from flowguard.storage.versioned import NULL_PARTITION, VersionedTable
from flowguard.storage.workspace import (
    materialize,
    release,
    get_shared_folder,
    temporary_steps,
)
from flowguard.storage.writers import write_flow_store
from tests.support import (
    NOON,
    after,
    make_enriched_df,
    flow,
    make_df,
    sort_rows,
    rows,
    stopped_before_commit,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
TABLE_SCHEMA = "day date, value int"


def list_stored_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), StructType.fromDDL(TABLE_SCHEMA), partition_by="day"
    )
    table.append(make_df(spark, [(None, 0), (MONDAY, 1), (TUESDAY, 2)], TABLE_SCHEMA))
    return table


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in list_stored_files(materialize(spark.range(3)))
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_temporary_steps_deletes_only_files_materialized_in_context(spark):
    retained_files = list_stored_files(materialize(spark.range(3)))
    with temporary_steps():
        temp_files = list_stored_files(materialize(spark.range(3)))
    retained_files += list_stored_files(materialize(spark.range(3)))
    assert all(file.exists() for file in retained_files)
    assert temp_files and not any(file.exists() for file in temp_files)


def test_flow_store_preserves_nonstandard_protocols_and_sorts_each_file_by_timestamp(
    spark, tmp_path
):
    protocols = ["TCP", "tcp", "TCP ", "06", "IPv6/ICMP", None, ""]
    flows = [
        flow(after(NOON, n * 7919 % 9000), protocol=protocols[n % 7])
        for n in range(120)
    ]
    stored_df = write_flow_store(make_enriched_df(spark, flows), str(tmp_path))
    assert rows(stored_df, "protocol") == sort_rows(
        (row["protocol"] or None,) for row in flows
    )
    assert len(list(tmp_path.glob("protocol=*"))) == len(protocols) - 1
    for file in tmp_path.glob("protocol=*/*.parquet"):
        timestamps = pq.ParquetFile(file).read()["timestamp"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_flow_store_preserves_protocols_exceeding_directory_name_limit(spark, tmp_path):
    protocols = [
        None,
        "/" * 80,
        "/" * 81,
        "TCP",
        "long_protocol",
        "x" * 2000,
        "é" * 200,
    ]
    flows_df = make_enriched_df(
        spark, [flow(protocol=protocol) for protocol in protocols]
    )
    stored_df = write_flow_store(flows_df, str(tmp_path))
    assert stored_df.columns == flows_df.columns
    assert rows(stored_df, "protocol") == [(protocol,) for protocol in protocols]


def test_release_deletes_materialized_files_immediately(spark):
    materialized_df = materialize(spark.range(3))
    release(materialized_df)
    assert not any(file.exists() for file in list_stored_files(materialized_df))


def test_overwriting_flow_store_drops_stale_partitions(spark, tmp_path):
    write_flow_store(make_enriched_df(spark, [flow(protocol="UDP")]), str(tmp_path))
    stored_df = write_flow_store(
        make_enriched_df(spark, [flow(protocol="6")]), str(tmp_path)
    )
    assert rows(stored_df, "protocol") == [("6",)]


def test_replacing_partition_does_not_rewrite_other_partitions(spark, table):
    other_partitions = ["2025-03-03", NULL_PARTITION]
    files_before = sorted(list_stored_files(table.read(other_partitions)))
    table.replace(make_df(spark, [(TUESDAY, 20)], TABLE_SCHEMA), ["2025-03-04"])
    assert rows(table.read()) == [(None, 0), (MONDAY, 1), (TUESDAY, 20)]
    assert sorted(list_stored_files(table.read(other_partitions))) == files_before


def test_append_with_same_change_id_is_idempotent(spark, table):
    for _ in range(2):
        table.append(make_df(spark, [(MONDAY, 9)], TABLE_SCHEMA), change="late")
    assert rows(table.read(["2025-03-03"])) == [(MONDAY, 1), (MONDAY, 9)]


def test_interrupted_write_preserves_table_state_and_leaves_orphaned_directory(
    spark, table
):
    rows_before = rows(table.read())
    with stopped_before_commit():
        table.replace(make_df(spark, [(MONDAY, 9)], TABLE_SCHEMA))
    assert rows(table.read()) == rows_before
    (orphaned_dir,) = table.retired_folders()
    assert rows(spark.read.parquet(orphaned_dir)) == [(9,)]


def test_compaction_bounds_data_directory_and_manifest_counts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in [*range(20), 19, 3]:
        append_and_compact(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), change=batch_id
        )
    assert rows(table.read()) == [(number,) for number in range(20)]
    assert len(list(tmp_path.glob("data/*"))) <= 10
    manifests = list(tmp_path.glob("manifests/*.json"))
    assert len(manifests) == 2 and all(file.stat().st_size < 600 for file in manifests)


def test_dropped_partition_from_previous_run_is_retired_but_not_deleted(table):
    versioned._own_paths.clear()
    table.drop(["2025-03-03"])
    (retired_dir,) = table.retired_folders()
    assert retired_dir.endswith("day=2025-03-03") and Path(retired_dir).exists()
