"""End-to-end tests of the batch jobs and their CLI. All input files are synthetic."""

import json
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame

from scorekit import cli
from scorekit.jobs.overheating import predict_overheating
from scorekit.jobs.upserts import (
    merge_elements,
    read_merge_quarantine,
    read_merged_elements,
    write_predictions,
)
from scorekit.jobs.validation import (
    quarantine_lines,
    validate_element_texts,
    validate_sparse_vectors,
)
from scorekit.models.storage import load_model
from scorekit.plans.common_sql import ELEMENT_TEXTS
from scorekit.plans.loading_sql import MERGE_ELEMENT_FILES, WRITE_PREDICTIONS
from scorekit.sources.line_formats import LABELED_POINTS, READINGS
from scorekit.sources.schemas import TABLES
from scorekit.sources.tables import read_table, get_table_path
from scorekit.sources.text_files import scan_feed
from scorekit.sources.versioned import VersionedTable, VersionLog
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    settings,
    collect_sorted_tuples,
)

PAGE = """\
DIV, 227, 0, 0, 0, 0, 0, 0, 9, unknown
A, 65, 4, 4, 20, 8, 50, 15, 7, unknown
cut, short
H1, 121, 0, 30, 40, 90, 600, 40, 25, title
P, 80, 0, 80, 40, 150, 600, 200, 0, unknown
"""


def write_files(directory: Path, contents: dict[str, str]) -> Path:
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_text(content)
    return directory


def build_heading_json(text: str) -> str:
    return json.dumps([{"tag": "H1", "offset_x": "40", "offset_y": 90.0, "text": text}])


def run_cli(command: str, **options: object) -> None:
    cli.main(
        [command, *(f"--{name.replace('_', '-')}={v}" for name, v in options.items())]
    )


class Output:
    """Read the report and Parquet tables from a job's output directory."""

    def __init__(self, spark, path: Path):
        self.spark, self.path = spark, path

    @property
    def report(self) -> dict:
        return json.loads((self.path / "report.json").read_text())

    def rows(self, table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            self.spark.read.parquet(str(self.path / table_name)), *columns
        )


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, tmp_path / "output")


@pytest.fixture
def pages(tmp_path) -> dict[str, Path]:
    return {
        "training": write_files(tmp_path / "training", {"1.txt": PAGE * 5}),
        "testing": write_files(tmp_path / "testing", {"2.txt": PAGE, "3.txt": PAGE}),
    }


def test_extract_titles_distinguishes_pages_with_identical_geometry(
    output, pages, tmp_path
):
    files = {
        "2.json": build_heading_json("Two"),
        "3.json": build_heading_json("Three"),
        "4.json": "[{",
    }
    texts_dir = write_files(tmp_path / "texts", files)
    run_cli("extract-titles", **pages, texts=texts_dir, output=output.path)
    assert output.rows("titles", "page_id", "id", "text") == [
        (2, 1, "Two"),
        (3, 1, "Three"),
    ]
    assert (
        output.rows("candidates", "tag", "prediction")
        == [("A", 0)] * 2 + [("H1", 1)] * 2
    )
    assert (
        output.rows("quarantine", "line", "reason")
        == [("cut, short", "field_count")] * 7
    )
    assert output.rows("unreadable_texts", "page_id", "body") == [(4, "[{")]
    assert output.report == {
        "input": {
            "training": {"lines": 25, "well_formed": 20, "field_count": 5},
            "testing": {"lines": 10, "well_formed": 8, "field_count": 2},
        },
        "predictions": {"n_positive": 2, "n_negative": 2, "n_total": 4},
    }


def test_extract_titles_distinguishes_file_names_with_common_prefix(
    output, pages, tmp_path
):
    names = ("www.a.test", "www.b.test")
    pages["testing"] = write_files(
        tmp_path / "named", {f"{name}.txt": PAGE for name in names}
    )
    texts_dir = write_files(
        tmp_path / "texts", {f"{name}.json": build_heading_json(name) for name in names}
    )
    run_cli("extract-titles", **pages, texts=texts_dir, output=output.path)
    assert output.rows("titles", "text") == [(name,) for name in names]


def test_extract_titles_joins_single_file_inputs_regardless_of_name(
    output, pages, tmp_path
):
    texts_dir = write_files(
        tmp_path / "texts", {"lookup.json": build_heading_json("Only")}
    )
    pages["testing"] /= "2.txt"
    run_cli(
        "extract-titles", **pages, texts=texts_dir / "lookup.json", output=output.path
    )
    assert output.rows("titles", "text") == [("Only",)]


def test_missing_input_fails_before_writing_output(output, pages, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_cli(
            "extract-titles", **pages, texts=tmp_path / "absent", output=output.path
        )
    assert not output.path.exists()


def test_job_fails_if_output_already_exists(output, pages):
    write_files(output.path, {"report.json": "{}"})
    with pytest.raises(FileExistsError):
        run_cli("title-tree", **pages, output=output.path)
    assert output.report == {}


def test_report_is_not_written_when_quarantine_write_fails(output, pages, monkeypatch):
    def failing_rejected_lines(
        validated_df: DataFrame, line_format: object
    ) -> DataFrame:
        return validated_df.selectExpr("string(raise_error('storage is away')) AS line")

    monkeypatch.setattr("scorekit.jobs.output.rejected_lines", failing_rejected_lines)
    with pytest.raises(PySparkException, match="storage is away"):
        run_cli("title-tree-geometry", **pages, output=output.path)
    assert not (output.path / "report.json").exists()


def test_title_tree_metrics_are_unchanged_after_reload(spark, output, pages):
    run_cli("title-tree", **pages, output=output.path)
    assert output.report["metrics"] == output.report["metrics_before_saving"]
    assert (output.report["metrics"]["accuracy"], output.report["metrics"]["mse"]) == (
        1,
        0,
    )
    assert load_model(spark, str(output.path / "model")).dictionaries["tag"] == ["H1"]
    assert output.rows("tree", "depth", "n_rows") == [(0, 20), (1, 5), (1, 15)]


def test_geometry_tree_partitions_predictions_by_correctness(output, pages):
    (pages["testing"] / "3.txt").write_text(PAGE.replace("title", "unknown"))
    run_cli("title-tree-geometry", **pages, output=output.path)
    assert output.report["metrics"]["accuracy"] == 7 / 8
    assert output.rows("predictions/correct=true", "label", "prediction") == [
        (0, 0)
    ] * 6 + [(1, 1)]


def test_title_naive_bayes_reports_accuracy_in_percent(output, pages):
    run_cli("title-naive-bayes", **pages, output=output.path)
    assert output.report["metrics"]["accuracy_pct"] == 100
    assert (
        output.rows("predictions", "label", "prediction") == [(0, 0)] * 6 + [(1, 1)] * 2
    )


def test_detect_intrusions_reports_separate_metrics_for_labeled_lines(output, tmp_path):
    normal = "0,tcp,web,OK" + ",1" * 37
    flood = "0,tcp,web,DENY" + ",1" * 37
    train_csv = f"{normal},normal.\n{flood},flood.\n" * 3
    test_csv = f"{normal},normal.\n{flood},sweep.\n{normal}\n{flood.replace('web', 'new')}\nn/a\n"
    input_dir = write_files(
        tmp_path / "in", {"training": train_csv, "testing": test_csv}
    )
    input_paths = {name: input_dir / name for name in ("training", "testing")}
    run_cli("detect-intrusions", **input_paths, output=output.path)
    assert output.report["metrics"]["accuracy"] == 3 / 4
    assert output.report["metrics_with_outcome"]["accuracy"] == 1
    assert output.rows("quarantine", "dataset", "line") == [("testing", "n/a")]
    assert output.rows("tree", "field", "categories")[-1] == ("flag", ["DENY"])


def test_predict_overheating_accepts_requests_as_tuples(spark, output, tmp_path):
    lines = (
        "Date,Time\n"
        + "3/9/2025,0:00:00,70,104,1,30,1\n3/9/2025,1:00:00,70,9,2,4,1\n" * 5
    )
    readings_dir = str(
        write_files(tmp_path / "readings", {"part-0": lines, "part-1": lines})
    )
    requests = [(1, "1 30"), (2, "2 4"), (3, None)]
    feed = scan_feed(spark, READINGS, training=readings_dir)
    result = predict_overheating(feed, requests, str(output.path))
    assert collect_sorted_tuples(result.rows, "request_id", "prediction") == [
        (1, 1),
        (2, 0),
        (3, None),
    ]
    assert result.report["input"] == {"training": {"lines": 20, "well_formed": 20}}


def test_linear_jobs_support_custom_vector_size(spark, tmp_path):
    points_dir = write_files(
        tmp_path / "in", {"points": "1 2 1\n0 -1 0\n0 -2 1\n1 0 0\n2 0 0\n"}
    )
    logistic = Output(spark, tmp_path / "logistic")
    svm = Output(spark, tmp_path / "svm")
    run_cli("logistic", points=points_dir, size=2, output=logistic.path)
    run_cli("svm", points=points_dir, size=2, output=svm.path)
    assert logistic.report["summary"]["training_error"] == 1 / 4
    assert logistic.rows("quarantine", "reason") == [("bad_label",)]
    assert [row[1] for row in svm.rows("predictions", "line_id", "prediction")] == [
        1,
        0,
        0,
        0,
    ]


def test_kmeans_job_reports_euclidean_and_squared_distance(output, tmp_path):
    points_dir = write_files(tmp_path / "in", {"points": "100 4\n0 3\n100 -4\n0 -3\n"})
    run_cli("kmeans", points=points_dir, size=2, output=output.path)
    assert output.rows("clusters") == [(0, [0, 0], 2, 6, 18), (1, [100, 0], 2, 8, 32)]
    assert output.rows("assignments", "cluster", "distance") == [
        (0, 3),
        (0, 3),
        (1, 4),
        (1, 4),
    ]
    assert output.report["total"] == {
        "n_points": 4,
        "sum_distance": 14,
        "sum_squared_distance": 50,
    }


def test_rejected_lines_are_counted_by_feed_and_reason(spark, output, tmp_path):
    input_dir = str(write_files(tmp_path / "in", {"lines": "\nDate\n1 2\n"}))
    feeds = [
        (scan_feed(spark, fmt, training=input_dir), fmt)
        for fmt in (READINGS, LABELED_POINTS)
    ]
    assert quarantine_lines(feeds, str(output.path)).report["rejected"] == {
        "readings": {"empty": 1, "field_count": 1},
        "labeled_points": {"empty": 1, "field_count": 2},
    }


def test_every_sparse_point_is_either_returned_or_quarantined(
    spark, output, awkward_dir
):
    points_df = read_table(spark, awkward_dir, "sparse_points")
    valid_df = validate_sparse_vectors(points_df, str(output.path / "quarantine"))
    output_ids = collect_sorted_tuples(valid_df, "point_id") + output.rows(
        "quarantine", "point_id"
    )
    assert sorted(output_ids) == collect_sorted_tuples(points_df, "point_id")
    assert len(set(output.rows("quarantine", "reason"))) == 6


def test_malformed_text_files_are_quarantined_unchanged(spark, output, awkward_dir):
    validate_element_texts(
        read_table(spark, awkward_dir, "page_texts"), str(output.path / "bad")
    )
    sql = f"WITH {ELEMENT_TEXTS} SELECT page_id, body FROM checked_bodies WHERE NOT readable"
    assert_same_rows(output.rows("bad"), run_duckdb_query(awkward_dir, sql).fetchall())


def test_load_writes_feed_to_typed_table(output, pages):
    run_cli(
        "load",
        feed="elements",
        files=pages["testing"],
        dataset="testing",
        output=output.path,
    )
    assert output.rows("rows", "page_id", "height")[:4] == [
        (2, 0),
        (2, 15),
        (2, 40),
        (2, 200),
    ]
    assert output.report["files"] == [
        {
            "feed": "elements",
            "dataset": "testing",
            "n_files": 2,
            "n_lines": 10,
            "n_empty": 0,
        }
    ]
    with pytest.raises(ValueError, match="one of elements, readings"):
        run_cli("load", feed="pages", files=pages["testing"], output=output.path)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_prediction_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, file_format
):
    records = list(generate_edge_case_tables()["score_log"])
    Random(0).shuffle(records)
    for batch in (
        records[:1000],
        records[2000:],
        records[:1000],
        [],
        records[1000:2000],
    ):
        scores_df = spark.createDataFrame(
            build_arrow_table("score_log", batch), TABLES["score_log"]
        )
        result_df = write_predictions(scores_df, str(tmp_path), file_format)
    columns = "model", "element_id", "scored_at", "probability", "prediction"
    assert_same_rows(
        collect_sorted_tuples(result_df, *columns),
        run_duckdb_query(awkward_dir, WRITE_PREDICTIONS).fetchall(),
    )


def test_merge_is_atomic_resumable_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, awkward_dir, "element_lines")
    elements_df = read_table(spark, awkward_dir, "page_elements")
    initial_rows = collect_sorted_tuples(
        merge_elements(lines_df.filter("page_id = 1"), str(tmp_path), elements_df)
    )
    original_publish = VersionLog.publish

    def interrupt_elements_commit(log: VersionLog, version: dict) -> None:
        if "position" in json.dumps(version):
            raise KeyboardInterrupt
        original_publish(log, version)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionLog, "publish", interrupt_elements_commit)
        merge_elements(lines_df.filter("page_id <> 1"), str(tmp_path), elements_df)
    assert (
        collect_sorted_tuples(read_merged_elements(spark, str(tmp_path)))
        == initial_rows
    )

    expected = run_duckdb_query(awkward_dir, MERGE_ELEMENT_FILES).fetchall()
    for batch_df in (lines_df.filter("page_id <> 1"), lines_df):
        assert_same_rows(
            merge_elements(batch_df, str(tmp_path), elements_df).collect(), expected
        )
    n_merged = sum(origin != "kept" for _, _, origin, *_ in expected)
    quarantine_df = read_merge_quarantine(spark, str(tmp_path))
    assert quarantine_df.count() == lines_df.count() - n_merged


def test_merge_creates_table_from_element_files(spark, pages, tmp_path):
    run_cli(
        "merge-elements",
        files=pages["testing"],
        dataset="testing",
        folder=tmp_path / "store",
    )
    (pages["testing"] / "2.txt").write_text(PAGE.splitlines()[1])
    run_cli(
        "merge-elements",
        files=pages["testing"],
        dataset="testing",
        folder=tmp_path / "store",
    )
    merged_df = read_merged_elements(spark, str(tmp_path / "store"))
    unchanged_rows = [
        (3, position, tag) for position, tag in enumerate(["DIV", "A", "H1", "P"])
    ]
    assert collect_sorted_tuples(merged_df, "page_id", "position", "tag") == [
        (2, 0, "A"),
        *unchanged_rows,
    ]


def test_merge_is_incremental_and_independent_of_input_splits(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    first_batch_dir = write_files(
        tmp_path / "first", {f"www.{name}.test.txt": PAGE for name in "abcdefgh"}
    )
    second_batch_dir = write_files(tmp_path / "second", {"www.z.test.txt": PAGE})

    def collect_tables() -> list:
        return [
            collect_sorted_tuples(read(spark, store_dir))
            for read in (read_merged_elements, read_merge_quarantine)
        ]

    for batch_dir in (first_batch_dir, second_batch_dir):
        run_cli("merge-elements", files=batch_dir, dataset="testing", folder=store_dir)
    snapshot = collect_tables()
    assert list(map(len, snapshot)) == [9 * 4, 9]
    assert spark.read.parquet(f"{store_dir}/elements/data/*").count() == 9 * 4
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        run_cli(
            "merge-elements", files=first_batch_dir, dataset="testing", folder=store_dir
        )
    assert collect_tables() == snapshot
    run_cli("compact-elements", folder=store_dir)
    assert collect_tables() == snapshot


def test_scores_are_upserted_from_parquet_path(spark, awkward_dir, tmp_path):
    run_cli(
        "write-predictions",
        scores=get_table_path(awkward_dir, "score_log"),
        table=tmp_path,
    )
    n_expected = len(run_duckdb_query(awkward_dir, WRITE_PREDICTIONS).fetchall())
    assert VersionedTable(spark, str(tmp_path)).read().count() == n_expected


def test_named_queries_can_be_listed_and_run(output, awkward_dir, capsys):
    run_cli("queries")
    assert "prediction_counts: Count each model's" in capsys.readouterr().out
    run_cli(
        "query",
        name="prediction_counts",
        data_dir=awkward_dir,
        output=output.path / "counts",
    )
    assert ("once", 0, 1, 1) in output.rows("counts")
    with pytest.raises(SystemExit):
        run_cli(
            "query", name="absent", data_dir=awkward_dir, output=output.path / "other"
        )
