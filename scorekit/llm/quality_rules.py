"""Document quality filtering with interpretable rules learned from labelled data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, xxhash64

from scorekit.llm.decision_lists import DecisionList, learn_decision_list
from scorekit.llm.selection import sample_labelled_docs
from scorekit.llm.text_statistics import RATIO_COLUMNS, with_text_statistics

STATISTICS = ("n_words", *RATIO_COLUMNS)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Fit a decision list that rejects documents labelled 0 in ``labels`` (``doc_id, label``).

    Up to ``max_examples`` labelled documents are sampled by hash, and only their statistics are
    collected to the driver. Null labels and ids are skipped, conflicting labels resolve to the
    minimum, and ids shared by multiple documents are excluded. An empty sample yields no rules.
    """
    examples = with_text_statistics(
        sample_labelled_docs(docs, labels, max_examples, id_column, text_column)
    )
    table = examples.select(
        xxhash64("doc_id").alias("draw"), "label", *STATISTICS
    ).toArrow()
    table = table.sort_by("draw")
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    return learn_decision_list(statistics, table["label"].to_numpy() == 0)


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_column: str = "text",
) -> DataFrame:
    """Add text statistics, ``base_failed``, the first matching ``rule``, and ``kept``.

    A text fails the base check if it is too short or too repetitive. It is kept if it passes that
    check and matches no rejection rule. No shuffle is required.

    Null and empty texts have zero words, and long texts are not truncated. Rows are evaluated
    independently, regardless of id. Existing columns with the same names as the new ones are
    overwritten and all others are preserved. Empty input produces empty output.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    evaluated = with_text_statistics(docs, text_column).withColumns(
        {
            "base_failed": (n_words < min_words) | is_repetitive,
            "rule": rules.first_rule(),
        }
    )
    return evaluated.withColumn("kept", ~col("base_failed") & isnull("rule"))
