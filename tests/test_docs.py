"""Test that every query is documented and the README example runs."""

import re
from pathlib import Path

from scorekit.models.storage import load_model
from scorekit.plans.catalog import named_queries
from tests.test_jobs import PAGE

ROOT = Path(__file__).resolve().parent.parent


def test_every_query_is_documented():
    headings = re.findall(
        r"^### (\w+)$", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert sorted(headings) == sorted(named_queries())


def test_readme_example_runs(spark, tmp_path):
    for name in ("labelled", "new"):
        (tmp_path / "pages" / name).mkdir(parents=True)
        (tmp_path / "pages" / name / "1.txt").write_text(PAGE)
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    exec(re.sub(r'"(pages|models)/', rf'"{tmp_path}/\1/', example), {})
    assert len(load_model(spark, str(tmp_path / "models" / "title-tree")).nodes) == 3
