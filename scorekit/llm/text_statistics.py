"""Document-level text statistics for quality filtering."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from scorekit.llm import arrays
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.tasks import Columns, apply_text_udf
from scorekit.llm.words import (
    TokenizedBatch,
    non_whitespace_mask,
    is_between,
    split_words,
    char_start_mask,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
)
# Maps each ratio column to its (numerator, denominator) count columns.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_TERMINAL_PUNCTUATION = np.isin(np.arange(256), list(b".!?"))


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS``, overwriting existing columns with those names.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Symbols
    are ``#*$%&|<>``, marks are ``.!?`` and capitals are A-Z. Lines are split on line feeds, and
    blank lines are ignored; a line is a duplicate if it equals an earlier one. A word counts as
    repeated if it is part of a trigram that occurs more than once in the text. Null text has no
    words, and a ratio with a zero denominator is 0.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_df = docs.withColumn(
        "n_words",
        apply_text_udf(docs.sparkSession, text_column, _compute_text_counts, schema),
    )
    counts_df = counts_df.withColumns(
        {name: col("n_words")[name] for name in COUNT_COLUMNS}
    )
    return counts_df.withColumns(
        {name: _safe_divide(*operands) for name, operands in RATIO_COLUMNS.items()}
    )


def repeated_trigram_mask(words: TokenizedBatch) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    codes = words.codes.values
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.codes.window_starts(3))
    keys = words.codes.owners()[starts] * vocab_size + codes[starts]
    for offset in (1, 2):
        keys = keys * vocab_size + codes[starts + offset]
        order = np.argsort(keys)
        run_starts, run_sizes = arrays.run_starts_and_sizes(
            arrays.flag_run_starts(keys[order])
        )
        is_repeated = np.repeat(run_sizes > 1, run_sizes)
        starts = starts[order[is_repeated]]
        keys = np.repeat(run_starts, run_sizes)[is_repeated]
    start_mask = np.zeros(len(codes), bool)
    start_mask[starts] = True
    return arrays.covering_window_max(start_mask, 3)


def _safe_divide(numerator: str, denominator: str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _compute_text_counts(texts: RaggedArray) -> Columns:
    data, words = texts.values, split_words(texts)
    is_word_byte = non_whitespace_mask(data)
    n_lines, n_distinct_lines = _count_lines(texts, is_word_byte)
    return {
        "n_words": words.codes.sizes,
        "word_chars": texts.row_sums(is_word_byte & char_start_mask(data)),
        "n_symbols": texts.row_sums(_IS_SYMBOL[data]),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.codes.row_sums(repeated_trigram_mask(words)),
        "n_lines": n_lines,
        "n_capitals": texts.row_sums(is_between(data, "A", "Z")),
        "n_digits": texts.row_sums(is_between(data, "0", "9")),
        "n_marks": texts.row_sums(_IS_TERMINAL_PUNCTUATION[data]),
    }


def _count_lines(
    texts: RaggedArray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    is_newline = texts.values == ord("\n")
    lines = RaggedArray(
        texts.values, np.union1d(np.flatnonzero(is_newline) + 1, texts.bounds)
    )
    stripped_lines = RaggedArray.of_sizes(
        texts.values[~is_newline], lines.sizes - is_newline[lines.bounds[1:] - 1]
    )
    line_codes = TokenizedBatch.of_pieces(
        stripped_lines, np.searchsorted(lines.bounds, texts.bounds)
    ).codes
    has_word = lines.row_sums(is_word_byte) > 0
    distinct_keys = np.unique(
        ((line_codes.owners() << 32) + line_codes.values)[has_word]
    )
    return line_codes.row_sums(has_word), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )
