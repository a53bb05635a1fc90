"""Tests for file readers and safe table updates. All file contents are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.sources import text_files
from scorekit.sources.element_text import read_element_text
from scorekit.sources.line_formats import ELEMENTS, POINTS
from scorekit.sources.tables import create_dataframe, write_table
from scorekit.sources.versioned import VersionedTable, VersionLog, shard_by_id_range
from tests.support import settings, collect_sorted_tuples

HEADING_LINE = "H1, 121, 1, 2, 3, 4, 5, 6, 7, title"


def test_dataset_sizes_count_lines_with_or_without_trailing_newline(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\r\nthree")
    (tmp_path / "b.txt").write_bytes(b"one\n")
    feeds = [
        text_files.scan_feed(spark, ELEMENTS, training=str(tmp_path)),
        text_files.scan_feed(spark, POINTS, testing=str(tmp_path / "a.txt")),
    ]
    assert collect_sorted_tuples(text_files.compute_dataset_sizes(feeds)) == [
        ("elements", "training", 2, 4, 1),
        ("points", "testing", 1, 3, 1),
    ]


@pytest.mark.parametrize("read", [text_files.scan_lines, read_element_text])
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "absent"))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_counts = {7: 900, 8: 31, 9: 400}
    for page_id, n_lines in line_counts.items():
        lines = [
            f"A, 65, {i}, 0, 0, 0, 0, 0, 0, unknown" if i % 10 else ""
            for i in range(n_lines)
        ]
        (tmp_path / f"{page_id}.txt").write_text("\n".join(lines))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_partition_conf):
        assert text_files.scan_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10
        elements_df = text_files.read_elements(spark, str(tmp_path))
    expected = [
        (page_id, i, i)
        for page_id, n_lines in line_counts.items()
        for i in range(n_lines)
        if i % 10
    ]
    assert collect_sorted_tuples(elements_df, "page_id", "line_no", "x") == expected


def test_header_rows_are_dropped_at_any_position(spark, tmp_path):
    header = "Date,Time,Target,Actual,System,Age,Building"
    (tmp_path / "part-0").write_text(
        f"{header}\n3/9/2025,1:00:00,70,71,1,2,3\n{header}\n"
    )
    (tmp_path / "part-1").write_text("date,,70,9,4,5,6\nupDated,,70,9,7,8,9\n")
    readings_df = text_files.read_readings(spark, str(tmp_path), strict=True)
    assert collect_sorted_tuples(readings_df, "reading_date", "building_id") == [
        ("3/9/2025", 3),
        ("date", 6),
    ]


def test_connection_outcome_is_optional(spark, tmp_path):
    record = "0,tcp,web,OK" + ",1" * 37
    (tmp_path / "records").write_text(f"{record}\n{record},\n{record},normal.\n")
    connections_df = text_files.read_connections(spark, str(tmp_path), strict=True)
    assert collect_sorted_tuples(connections_df, "outcome", "f40") == [
        (None, 1),
        ("", 1),
        ("normal.", 1),
    ]


def test_point_dimension_is_configurable(spark, tmp_path):
    (tmp_path / "points").write_text("1 0.5 -2\n2 0 0\n")
    unlabeled_df = text_files.read_points(spark, str(tmp_path), size=3)
    assert collect_sorted_tuples(unlabeled_df, "features") == [
        ([1, 0.5, -2],),
        ([2, 0, 0],),
    ]
    labeled_df = text_files.read_labeled_points(spark, str(tmp_path), size=2)
    assert collect_sorted_tuples(labeled_df, "label", "features") == [(1, [0.5, -2])]


def test_long_lines_are_not_truncated(spark, tmp_path):
    (tmp_path / "points").write_text(
        " ".join(["0.25"] * 20_000) + "\n" + "1" * 1_000_000 + "x"
    )
    points_df = text_files.read_points(spark, str(tmp_path), size=20_000)
    assert collect_sorted_tuples(points_df, "features") == [([0.25] * 20_000,)]


@pytest.mark.parametrize(
    "read",
    [
        text_files.read_elements,
        text_files.read_readings,
        text_files.read_connections,
        text_files.read_labeled_points,
        text_files.read_points,
    ],
)
def test_strict_mode_fails_on_malformed_line(spark, tmp_path, read):
    (tmp_path / "file").write_text("cut short")
    assert read(spark, str(tmp_path)).count() == 0
    with pytest.raises(
        PySparkException, match=r"Malformed line \(field_count\): cut short"
    ):
        read(spark, str(tmp_path), strict=True).count()


def test_text_and_element_files_derive_same_page_id(spark, tmp_path):
    records = [{"tag": "H1", "offset_x": "3", "offset_y": 4.0, "text": "Øre"}]
    (tmp_path / "front.v2.json").write_text(json.dumps(records, indent=2))
    (tmp_path / "broken.json").write_text('[{"tag": "H1"')
    (tmp_path / "front.v2.txt").write_text(HEADING_LINE)
    page_id = text_files.read_elements(spark, str(tmp_path / "*.txt")).first().page_id
    texts_df = read_element_text(spark, str(tmp_path / "*.json"))
    assert collect_sorted_tuples(texts_df) == [(page_id, "H1", 3, 4, "Øre")]


def test_each_element_file_has_unique_page_id(spark, tmp_path):
    root = tmp_path / "in ü%20.d"
    for name in (
        "a/7.txt",
        "a/007.txt",
        "a/www.a.test.txt",
        "a/www.b.test.txt",
        "b/7.txt",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(HEADING_LINE)
    assert (
        len(
            set(
                collect_sorted_tuples(
                    text_files.read_elements(spark, f"{root}/*"), "page_id"
                )
            )
        )
        == 5
    )
    assert (
        collect_sorted_tuples(
            text_files.read_elements(spark, f"{root}/a/"), "page_id"
        ).count((7,))
        == 1
    )
    (root / "b" / "7.csv").write_text(HEADING_LINE)
    with pytest.raises(ValueError, match="7.txt name the same page"):
        text_files.read_elements(spark, f"{root}/b")


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path / "table"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(2), str(tmp_path / "table"))


def totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_upsert_rewrites_only_affected_shards(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), shard_by_id_range("key", width=10))
    table.upsert(
        create_dataframe(spark, [(1, 1), (2, 1), (25, 1), (-31, 1)], "key int, n long"),
        totals,
    )
    snapshot_df = table.read()
    reopened = VersionedTable(spark, str(tmp_path))
    reopened.upsert(
        create_dataframe(spark, [(2, 5), (None, 1), (40, 1)], "key int, n long"), totals
    )
    assert collect_sorted_tuples(reopened.read()) == [
        (None, 1),
        (-31, 1),
        (1, 1),
        (2, 6),
        (25, 1),
        (40, 1),
    ]
    assert len(set(snapshot_df.inputFiles()) & set(reopened.read().inputFiles())) == 2
    assert collect_sorted_tuples(snapshot_df) == [(-31, 1), (1, 1), (2, 1), (25, 1)]


def test_version_log_finds_latest_version(spark, tmp_path):
    for version_number in range(30):
        log = VersionLog(spark, str(tmp_path))
        assert log.latest.get("number", 0) == version_number
        log.publish({"number": version_number + 1})


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.replace_shards(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace_shards(spark.range(5))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_rows_round_trip_in_each_file_format(spark, tmp_path, file_format):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (text, timestamp, 0.1 + 0.2)
        for text in (None, "", " a ", 'b,"\n', "back\\", "é")
    ]
    table = VersionedTable(spark, str(tmp_path), file_format=file_format)
    table.replace_shards(
        create_dataframe(spark, rows, "text string, at timestamp_ntz, x double")
    )
    assert all(path.endswith(file_format) for path in table.read().inputFiles())
    assert collect_sorted_tuples(VersionedTable(spark, str(tmp_path)).read()) == rows
