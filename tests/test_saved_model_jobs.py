"""Tests for configurable jobs that fit, save and later score with models, on synthetic files."""

import pytest
from pyspark.errors import AnalysisException

from scorekit.models.storage import load_model, load_settings
from scorekit.plans import workflows
from tests.support import assert_same_rows, collect_sorted_tuples
from tests.test_jobs import PAGE, Output, build_heading_json, run_cli, write_files

RECORDS = "".join(
    f"0,tcp,web,{flag}{',1' * 37},{label}\n"
    for flag, label in [("OK", "normal."), ("NO", "flood.")]
)
POINTS = "1 2 1\n0 -1 0\n0 -2 1\n1 1 0\n"


@pytest.mark.parametrize(
    ("command", "lines", "table", "columns"),
    [
        ("extract-titles", PAGE, "candidates", ("tag", "prediction", "probability")),
        ("title-tree", PAGE, "predictions", ("tag", "prediction")),
        ("title-naive-bayes", PAGE, "predictions", ("tag", "prediction")),
        ("detect-intrusions", RECORDS, "predictions", ("outcome", "prediction")),
        ("svm", POINTS, "predictions", ("line_id", "prediction")),
        ("kmeans", POINTS, "assignments", ("line_id", "cluster")),
    ],
    ids=lambda value: value if "\n" not in value and isinstance(value, str) else "",
)
def test_saved_model_reproduces_training_run_predictions(
    spark, tmp_path, command, lines, table, columns
):
    input_dir = write_files(tmp_path / "in", {"1.txt": lines * 3 + "n/a\n"})
    inputs = (
        {"points": input_dir}
        if lines == POINTS
        else {"training": input_dir, "testing": input_dir}
    )
    if command == "extract-titles":
        inputs["texts"] = write_files(
            tmp_path / "texts", {"1.json": build_heading_json("One")}
        )
    fit_output = Output(spark, tmp_path / "fit")
    score_output = Output(spark, tmp_path / "scored")
    run_cli(command, **inputs, output=fit_output.path)
    saved_paths = set(fit_output.path.rglob("*"))
    run_cli(
        "score",
        model=fit_output.path / "model",
        files=input_dir,
        output=score_output.path,
    )

    expected = fit_output.rows(table, *columns)
    assert (
        score_output.rows("predictions", columns[0], "prediction", *columns[2:])
        == expected
    )
    assert score_output.report["predictions"] == {
        str(label): [row[1] for row in expected].count(label) for label in (0, 1)
    }
    assert ("n/a",) in score_output.rows("quarantine", "line")
    assert set(fit_output.path.rglob("*")) == saved_paths


def test_saved_overheating_model_scores_sensor_readings(spark, tmp_path):
    lines = "3/9/2025,0:00:00,70,104,1,30,1\n3/9/2025,1:00:00,70,9,2,4,1\n" * 3
    input_dir = write_files(tmp_path / "in", {"readings": lines})
    score_output = Output(spark, tmp_path / "scored")
    spark.sql("SELECT 1L AS request_id, '1 30' AS system_info").write.parquet(
        str(tmp_path / "asked")
    )
    run_cli(
        "predict-overheating",
        readings=input_dir,
        requests=tmp_path / "asked",
        output=tmp_path / "fit",
    )
    with pytest.raises(FileNotFoundError):
        run_cli(
            "score", model=tmp_path / "fit", files=input_dir, output=score_output.path
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_cli(
            "score",
            model=tmp_path / "fit" / "model",
            files=tmp_path / "absent",
            output=score_output.path,
        )
    run_cli(
        "score",
        model=tmp_path / "fit" / "model",
        files=input_dir,
        output=score_output.path,
    )
    assert (
        score_output.rows("predictions", "system_id", "prediction")
        == [(1, 1)] * 3 + [(2, 0)] * 3
    )


def test_score_new_files_matches_end_to_end_job_predictions(spark, sample_dir):
    scored_df = workflows.score_new_files(spark, sample_dir)
    for job in (workflows.title_tree, workflows.detect_intrusions):
        actual = collect_sorted_tuples(
            scored_df.filter(f"job = '{job.__name__}'"), "line_id", "prediction"
        )
        assert_same_rows(
            actual,
            collect_sorted_tuples(job(spark, sample_dir), "line_id", "prediction"),
        )


def test_fit_points_uses_most_common_feature_count(spark, tmp_path):
    contents = {
        "labelled": POINTS + "1 5\n2 0 0\n1\n1 x 2\n",
        "plain": "7\n7\n1 2\n3 4\n\n",
    }
    input_dir = write_files(tmp_path / "in", contents)
    output = Output(spark, tmp_path / "out")
    run_cli(
        "fit-points",
        labeled_points=input_dir / "labelled",
        points=input_dir / "plain",
        penalty=0.5,
        output=output.path,
    )
    assert output.report["widths"] == {
        "labeled_points": {"1": 1, "2": 4},
        "points": {"1": 2, "2": 2},
    }
    summary = output.rows("summary")
    assert [row[:4] for row in summary] == [
        ("kmeans", 1, 2, 3),
        ("logistic", 2, 4, 4),
        ("svm", 2, 4, 4),
    ]
    assert summary[0][4:] == ([[7], [7]], 0)
    svm_path = str(output.path / "labeled_points" / "svm")
    assert [load_model(spark, svm_path).weights] == summary[2][4]
    assert load_settings(spark, svm_path)["penalty"] == 0.5
    assert len(output.rows("labeled_points/quarantine")) == 4


@pytest.mark.parametrize(
    ("command", "option"), [("logistic", "size"), ("fit-points", "point_size")]
)
def test_unmatched_feature_count_fails_without_writing_output(
    spark, tmp_path, command, option
):
    input_dir = write_files(tmp_path / "in", {"points": POINTS})
    with pytest.raises(ValueError, match="No line has 16 features"):
        run_cli(command, points=input_dir, output=tmp_path / "out", **{option: 16})
    assert not (tmp_path / "out").exists()


def test_model_selection_refits_and_saves_first_best_trial(spark, tmp_path):
    train_dir = write_files(
        tmp_path / "training", {"1.txt": PAGE * 3, "5.txt": PAGE * 2}
    )
    test_dir = write_files(tmp_path / "testing", {"2.txt": PAGE})
    output = Output(spark, tmp_path / "out")
    trials = "logistic:1000:10,tree:0:32,tree:2:32,logistic:0.01:10"
    run_cli(
        "select-title-model",
        training=train_dir,
        testing=test_dir,
        trials=trials,
        output=output.path,
    )
    assert [
        row[:-1]
        for row in map(
            tuple, sorted(spark.read.parquet(f"{output.path}/trials").collect())
        )
    ] == [
        (0, "logistic", 8, 2, 0, 0, 0, False, None),
        (1, "tree", 8, 2, 0, 0, 0, False, None),
        (2, "tree", 8, 2, 2, 0, 1, True, 1),
        (3, "logistic", 8, 2, 2, 0, 1, False, None),
    ]
    settings = load_settings(spark, str(output.path / "model"))
    assert settings == {"feed": "elements", "max_depth": 2, "max_bins": 32}
