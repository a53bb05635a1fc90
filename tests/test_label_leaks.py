"""Test for label leakage: flipping the test set labels must not change any prediction."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from scorekit.plans.catalog import named_queries
from scorekit.runtime import run_concurrently
from scorekit.sources.tables import get_table_path
from tests.support import collect_sorted_tuples, write_tables

PREDICTIONS = {
    "extract_titles": ("line_id", "text"),
    "title_tree": ("line_id", "prediction"),
    "title_naive_bayes": ("line_id", "prediction"),
    "detect_intrusions": ("line_id", "prediction"),
    "classify_attack_types": ("connection_id", "predicted_outcome"),
    "intrusion_forest": ("connection_id", "probability"),
    "select_title_model": ("trial", "tp", "fp", "chosen"),
}
# Table name -> (column whose last field is the label, field delimiter, label, opposite label).
LABELS = {
    "element_lines": ("line", ", ", "title", "unknown"),
    "feed_lines": ("line", ",", "normal.", "flood."),
    "net_connections": ("outcome", ",", "normal.", "flood."),
}


@pytest.fixture(scope="module")
def flipped_dir(sample_dir, tmp_path_factory) -> str:
    tables = {
        name: pq.read_table(get_table_path(sample_dir, name)).to_pylist()
        for name in [*LABELS, "page_texts"]
    }
    for name, (column, delimiter, label_a, label_b) in LABELS.items():
        for row in tables[name]:
            *fields, label = (row[column] or "").split(delimiter)
            if (
                row["dataset"] == "testing"
                and label[:1].isalpha()
                and label.endswith((".", label_a, label_b))
            ):
                row[column] = delimiter.join(
                    [*fields, label_b if label == label_a else label_a]
                )
    return write_tables(tmp_path_factory.mktemp("flipped"), tables)


@pytest.mark.parametrize("name", PREDICTIONS)
def test_held_out_labels_do_not_affect_predictions(
    spark, sample_dir, flipped_dir, name
):
    tasks = [
        partial(named_queries()[name], spark, data_dir)
        for data_dir in (sample_dir, flipped_dir)
    ]
    original, flipped = (
        collect_sorted_tuples(df, *PREDICTIONS[name])
        for df in run_concurrently(spark, tasks)
    )
    assert original == flipped != []
