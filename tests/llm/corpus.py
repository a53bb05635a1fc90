"""Helpers for generating synthetic text and small test DataFrames."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorekit.sources.tables import create_dataframe

SYLLABLES = "ka lo mi ne su ra ti vo ze pa dé gü fa bo xi wen tor lis".split()
# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "chunk row_key key count start length row whole kept label window tile component n_words "
    "n_shingles tokens digest host shard carried offset features grade contaminated license"
).split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string")
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, rows, "page_id long, url string, html string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("stray") for name in CONFLICTING_COLUMNS})


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c "),
    (903, "one"),
    (904, "Ünï cödé 漢字 🙂 x\x00y"),
    (905, generate_text(905, 80)),
    (905, generate_text(905, 80)),
    (None, generate_text(906, 70)),
    (None, None),
    (-(2**63), generate_text(907, 60)),
    (2**63 - 2, generate_text(908, 60)),
]
