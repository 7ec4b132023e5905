"""Tests for CSV log reading, line numbering and validation. The malformed lines are synthetic."""

import pytest

from flowguard import read_flow_csv
from flowguard.quality.validation import split_off_bad_lines
from flowguard.session import session_settings
from flowguard.sources.log_lines import read_log_lines, restore_csv_files
from flowguard.sources.tables import read_table
from tests.support import (
    HEADER,
    NOON,
    assert_matches_reference_sql,
    csv_line,
    flow,
    make_df,
    rows,
    write_log,
)


def test_malformed_field_becomes_null_and_other_fields_are_preserved(spark, tmp_path):
    malformed_flow = flow(
        "noon", src_ip=None, dst_port="1e3", packets=2**31, flag="N/A", label="a,b"
    )
    write_log(tmp_path / "log.csv", [malformed_flow])
    (loaded,) = read_flow_csv(spark, str(tmp_path)).collect()
    assert loaded.asDict() == malformed_flow | {
        "timestamp": None,
        "dst_port": None,
        "packets": None,
    }


def test_skips_blank_lines_and_first_line_of_each_file(spark, tmp_path):
    first = csv_line(flow(packets=1))
    second = csv_line(flow(packets=2))
    (tmp_path / "headless.csv").write_text(f"\n  \n{first}\n\n{second}\n")
    write_log(tmp_path / "nested" / "log.csv", [flow(packets=3)])
    assert rows(read_flow_csv(spark, str(tmp_path)), "packets") == [(2,), (3,)]


def test_load_tolerates_thousands_of_concatenated_lines(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        f"{HEADER}\n{csv_line(flow()) * 5000}\n{csv_line(flow())}\n"
    )
    assert (
        rows(read_flow_csv(spark, str(tmp_path)), "timestamp", "packets")
        == [(NOON, 2)] * 2
    )


@pytest.mark.parametrize("label", ["plain", "in, quotes"])
def test_million_field_line_parses_as_one_flow(spark, tmp_path, label):
    (tmp_path / "log.csv").write_text(
        f"{HEADER}\n{csv_line(flow(label=label))}{',x' * 10**6}\n"
    )
    assert rows(read_flow_csv(spark, str(tmp_path)), "timestamp", "label") == [
        (NOON, label)
    ]


def test_strips_enclosing_quotes_and_unescapes_doubled_quotes(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        f'{HEADER}\n,"","a ""b"", c"," 80","+80",#\n"{NOON}"\n'
    )
    assert [row[:6] for row in rows(read_flow_csv(spark, str(tmp_path)))] == [
        (None, None, 'a "b", c', None, 80, "#"),
        (NOON, None, None, None, None, None),
    ]


def test_corrupt_column_preserves_malformed_lines(spark, tmp_path):
    write_log(tmp_path / "log.csv", [flow(), flow(bytes_sent="many")])
    loaded = read_flow_csv(spark, str(tmp_path), corrupt_column="damaged").collect()
    assert [row.damaged for row in loaded] == [None, csv_line(flow(bytes_sent="many"))]


def test_columns_bind_by_position_unless_strict_header_is_set(spark, tmp_path):
    write_log(
        tmp_path / "log.csv", [flow()], HEADER.replace("src_ip,dst_ip", "dst_ip,src_ip")
    )
    assert read_flow_csv(spark, str(tmp_path)).first().src_ip == flow()["src_ip"]
    with pytest.raises(Exception, match="header does not conform"):
        read_flow_csv(spark, str(tmp_path), strict_header=True).collect()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, either_join):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(300)],
        "short.csv": ["one"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        numbered_lines = rows(read_log_lines(spark, str(tmp_path)))
    assert [
        (path.rpartition("/")[2], line_no, line)
        for path, line_no, line in numbered_lines
    ] == [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]


def test_files_restored_in_parts_match_reference_sql(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "flow_lines")
    log_dir = restore_csv_files(lines_df, str(tmp_path / "logs"), lines_per_part=1000)
    assert_matches_reference_sql(
        read_flow_csv(spark, log_dir), "load_flow_csv", awkward_dir
    )


def test_splits_data_lines_into_clean_and_quarantine_and_overwrites_on_rerun(
    spark, tmp_path
):
    def validate_lines(*texts):
        lines = [(1, line_no, text) for line_no, text in enumerate([HEADER, *texts], 1)]
        return split_off_bad_lines(make_df(spark, lines, "flow_lines"), str(tmp_path))

    invalid_flows = [
        flow("noon", packets="x"),
        flow(src_ip=None, packets="x"),
        flow(src_ip=None),
    ]
    clean_df, quarantine_df = validate_lines(
        csv_line(flow(packets=None)), "", "a,b", *map(csv_line, invalid_flows)
    )
    assert rows(clean_df, "timestamp", "packets") == [(NOON, None)]
    assert rows(quarantine_df, "line_no", "reason") == [
        (4, "field_count"),
        (5, "bad_timestamp"),
        (6, "bad_number"),
        (7, "missing_value"),
    ]
    assert [df.count() for df in validate_lines()] == [0, 0]
