"""Tests that streaming results match batch results regardless of batching, order or restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from scorekit import cli
from scorekit.domains.title_models import fit_token_model
from scorekit.models.clusters import ClusterModel
from scorekit.models.storage import save_model, saved_trees
from scorekit.plans import streams_sql
from scorekit.sources.tables import read_table, stream_table, get_table_path
from scorekit.sources.versioned import VersionLog
from scorekit.streaming import elements, learning, monitors
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Records,
    build_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_tuples,
)


class FileStreamSource:
    """A streaming source table that gains one Parquet file on each `deliver` call."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.data_dir = str(folder)
        self.table = table
        self.folder = Path(get_table_path(self.data_dir, table))
        self.folder.mkdir()

    def deliver(self, records: Records) -> DataFrame:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            build_arrow_table(self.table, records),
            self.folder / f"{file_index}.parquet",
        )
        return stream_table(self.spark, self.data_dir, self.table, max_batch_bytes=1)


def deliveries(table: str, n_batches: int) -> list[Records]:
    records = list(generate_edge_case_tables()[table])
    Random(0).shuffle(records)
    return [records[start::n_batches] for start in range(n_batches)]


def delete_last_commit(folder: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@dataclass
class StreamingCase:
    table: str
    start: Callable
    read: Callable
    statement: str
    side_input: Callable = lambda spark, data_dir: ()


CASES = {
    "ingest": StreamingCase(
        "element_lines",
        elements.start_ingest,
        elements.read_ingest_counts,
        streams_sql.STREAM_ELEMENT_INGEST,
    ),
    "alerts": StreamingCase(
        "net_connections",
        monitors.start_intrusion_alerts,
        monitors.read_intrusion_alerts,
        streams_sql.STREAM_INTRUSION_ALERTS,
        lambda spark, data_dir: [
            saved_trees(read_table(spark, data_dir, "saved_models"))
        ],
    ),
    "bursts": StreamingCase(
        "net_connections",
        monitors.start_attack_bursts,
        monitors.read_attack_bursts,
        streams_sql.STREAM_ATTACK_BURSTS,
    ),
    "overheating": StreamingCase(
        "hvac_readings",
        monitors.start_overheating_daily,
        monitors.read_overheating_daily,
        streams_sql.STREAM_OVERHEATING_DAILY,
    ),
    "accuracy": StreamingCase(
        "score_log",
        monitors.start_model_accuracy,
        monitors.read_model_accuracy,
        streams_sql.STREAM_MODEL_ACCURACY,
        lambda spark, data_dir: [read_table(spark, data_dir, "page_elements")],
    ),
    "bayes": StreamingCase(
        "page_elements",
        lambda df, folder: learning.start_title_bayes(
            df.filter("dataset = 'training'"), folder
        ),
        learning.read_title_bayes,
        streams_sql.STREAM_NAIVE_BAYES,
    ),
}


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_batching_restarts_and_replays_do_not_change_result(
    spark, awkward_dir, tmp_path, case
):
    source = FileStreamSource(spark, tmp_path, case.table)
    job_dir = tmp_path / "job"
    side_input = case.side_input(spark, awkward_dir)
    first_batch, second_batch, third_batch = deliveries(case.table, 3)
    source.deliver(first_batch)
    case.start(
        source.deliver(second_batch), *side_input, str(job_dir)
    ).awaitTermination()
    delete_last_commit(job_dir)
    source.deliver([])
    query = case.start(source.deliver(third_batch), *side_input, str(job_dir))
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2, 3]
    expected = run_duckdb_query(awkward_dir, case.statement).fetchall()
    assert_same_rows(case.read(spark, str(job_dir)).collect(), expected)


def test_batch_is_replayed_after_write_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "hvac_readings")
    job_dir = str(tmp_path / "job")
    first_batch, second_batch = deliveries("hvac_readings", 2)
    monitors.start_overheating_daily(
        source.deliver(first_batch), job_dir
    ).awaitTermination()
    rows_before_failure = collect_sorted_tuples(
        monitors.read_overheating_daily(spark, job_dir)
    )
    readings_df = source.deliver(second_batch)

    def fail_publish(log: VersionLog, version: dict) -> None:
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is away"
    ):
        patch.setattr(VersionLog, "publish", fail_publish)
        monitors.start_overheating_daily(readings_df, job_dir).awaitTermination()
    assert (
        collect_sorted_tuples(monitors.read_overheating_daily(spark, job_dir))
        == rows_before_failure
    )

    query = monitors.start_overheating_daily(readings_df, job_dir)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    expected = run_duckdb_query(
        awkward_dir, streams_sql.STREAM_OVERHEATING_DAILY
    ).fetchall()
    assert_same_rows(
        monitors.read_overheating_daily(spark, job_dir).collect(), expected
    )


def test_scoring_resumes_without_data_loss_or_duplicates(spark, awkward_dir, tmp_path):
    elements_df = read_table(spark, awkward_dir, "page_elements")
    model = fit_token_model(elements_df)
    model_path = str(tmp_path / "model")
    job_dir = tmp_path / "job"
    save_model(spark, model, model_path)
    source = FileStreamSource(spark, tmp_path, "page_elements")
    for records in deliveries("page_elements", 2):
        stream_df = source.deliver(records)
        elements.start_title_scoring(
            stream_df, model_path, str(job_dir)
        ).awaitTermination()
        delete_last_commit(job_dir)
    candidates_df = elements_df.dropna(
        subset=["tag_code", "offset_x", "offset_y"]
    ).filter("text_length > 0 AND greatest(offset_x, offset_y) > 0")
    result_df = elements.read_title_scores(spark, str(job_dir))
    expected_df = model.score(candidates_df)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        expected_df, *result_df.columns
    )


def make_points_at(position: float, count: int) -> Records:
    """Return `count` points at the same position, with IDs that increase with `position`."""
    return [
        {"point_id": int(100 * position) + i, "features": [position]}
        for i in range(count)
    ]


def compute_decayed_centre(*positions: float) -> tuple:
    """Return the state of a centre starting at 0 after four points (one half-life) per position."""
    weights = 0.5 ** (np.arange(4 * len(positions))[::-1] / 4)
    centre = pytest.approx(np.average(np.repeat(positions, 4), weights=weights))
    return [centre], pytest.approx(weights.sum()), len(weights), centre


def test_kmeans_centres_track_new_points_and_decay_old_points(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "plain_points")
    job_dir = tmp_path / "job"
    models = {5: ClusterModel([[0.0], [100.0]])}
    for position in (2.0, 8.0):
        points_df = source.deliver(make_points_at(position, 4))
        learning.start_kmeans(
            points_df, models, str(job_dir), half_life=4
        ).awaitTermination()
        delete_last_commit(job_dir)
    centres = collect_sorted_tuples(learning.read_centres(spark, str(job_dir)))
    assert centres == [
        (5, 0, *compute_decayed_centre(2, 8)),
        (5, 1, [100.0], 0.0, 0, 0.0),
    ]
    # The points at 2 have decayed to half the weight of those at 8.
    assert centres[0][2] == pytest.approx([6])


def test_kmeans_backlog_decay_matches_separate_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "plain_points")
    job_dir = str(tmp_path / "job")
    points_df = source.deliver(
        [*make_points_at(8.0, 4), *make_points_at(13.0, 4), *make_points_at(2.0, 4)]
    )
    models = {5: ClusterModel([[0.0]])}
    learning.start_kmeans(points_df, models, job_dir, half_life=4).awaitTermination()
    assert collect_sorted_tuples(learning.read_centres(spark, job_dir)) == [
        (5, 0, *compute_decayed_centre(2, 8, 13))
    ]


def test_kmeans_large_batch_preserves_half_life_without_extra_spark_jobs(
    spark, tmp_path
):
    job_counts = []
    for n_old in (10_000, 190_000):
        (tmp_path / str(n_old)).mkdir()
        source = FileStreamSource(spark, tmp_path / str(n_old), "plain_points")
        job_dir = f"{tmp_path}/job{n_old}"
        records = [
            {"point_id": i, "features": [10.0 * (i >= 0)]}
            for i in range(-n_old, 10_000)
        ]
        query = learning.start_kmeans(
            source.deliver(records), {0: ClusterModel([[0.0]])}, job_dir
        )
        query.awaitTermination()
        assert learning.read_centres(spark, job_dir).first().centre == pytest.approx(
            [9.99], abs=1e-3
        )
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
        )
    assert job_counts[0] == job_counts[1] > 0


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "plain_points")
    job_dir = str(tmp_path / "job")
    points_df = source.deliver(make_points_at(1.0, 3))
    models = {0: ClusterModel([[0.0]])}
    query = learning.start_kmeans(
        points_df, models, job_dir, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive
            and learning.read_centres(spark, job_dir).first().n_points == 3
        )
    finally:
        query.stop()


def test_resuming_existing_table_without_checkpoint_raises(spark, tmp_path):
    VersionLog(spark, str(tmp_path / "job" / "table")).publish({"batch_id": 3})
    connections_df = FileStreamSource(spark, tmp_path, "net_connections").deliver([])
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        monitors.start_attack_bursts(connections_df, str(tmp_path / "job"))


def test_stream_command_resumes_from_checkpoint(spark, awkward_dir, tmp_path):
    source = FileStreamSource(spark, tmp_path, "net_connections")
    job_dir = str(tmp_path / "job")
    options = [
        "--name=stream_attack_bursts",
        f"--data-dir={tmp_path}",
        f"--folder={job_dir}",
    ]
    for records in deliveries("net_connections", 2):
        source.deliver(records)
        cli.main(["stream", *options])
    expected = run_duckdb_query(
        awkward_dir, streams_sql.STREAM_ATTACK_BURSTS
    ).fetchall()
    assert_same_rows(monitors.read_attack_bursts(spark, job_dir).collect(), expected)
