"""Grade document quality using ordinal regression on hashed text features."""

from __future__ import annotations

import json
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, tanh, xxhash64

from scorekit.llm import arrays
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.ordinal import SparseMatrix, fit_cumulative_link
from scorekit.llm.selection import sample_labelled_docs
from scorekit.llm.tasks import Columns, apply_text_udf
from scorekit.llm.words import TokenizedBatch, hash_all, lower_ascii, split_words
from scorekit.runtime import checkpoint_dataframe

BUCKET_BITS = 22
_STEM_BYTES = 5
# Scales the relative frequency of a word shape so that it is comparable to a term feature.
_SHAPE_WEIGHT = 10

_PUNCTUATION_MASK = np.isin(np.arange(256), list(string.punctuation.encode()))
# One bit per character class, excluding lowercase and non-ASCII letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>@^~=+\\_",
)
_CHAR_CLASS_BITS = sum(
    np.isin(np.arange(256), list(chars.encode())) << bit
    for bit, chars in enumerate(_CHAR_CLASSES)
)


@dataclass(frozen=True)
class GradeModel:
    """An ordinal model: ascending training grades, thresholds between them, and sparse weights."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...] = ()
    buckets: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()

    def to_json(self) -> str:
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, text: str) -> GradeModel:
        return cls(**{name: tuple(values) for name, values in json.loads(text).items()})


def fit_grade_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 5_000_000,
    penalty: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> GradeModel:
    """Fit a cumulative-link model to the ordinal labels in ``doc_id, label``; higher is better.

    Training uses a hash-based sample of at most ``max_examples`` whole documents, with at most
    ``max_entries`` feature entries in total. ``penalty`` is the L1 regularisation strength relative
    to the summed log-likelihood, so it is roughly the number of supporting examples a feature needs
    to get a non-zero weight.

    Null labels and ids are skipped, conflicting labels resolve to the lowest, and ids shared by
    several documents are excluded. A model trained on one grade always predicts it, and a model
    without grades predicts null.
    """
    sample = sample_labelled_docs(docs, labels, max_examples, id_column, text_column)
    feature_column = apply_text_udf(
        docs.sparkSession, "text", _serialize_features, "buckets binary, values binary"
    )
    sample_hash = xxhash64("doc_id").alias("draw")
    examples = checkpoint_dataframe(
        sample.select(
            sample_hash, col("label").cast("double"), feature_column.alias("x")
        )
    )
    table = (
        _limit_by_entry_count(examples, max_entries)
        .select("draw", "label", "x.*")
        .toArrow()
        .sort_by("draw")
    )

    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(tuple(grades.tolist()))
    buckets = RaggedArray.of_bytes(table["buckets"], np.int32)
    values = RaggedArray.of_bytes(table["values"], np.float32).values
    matrix = SparseMatrix(buckets.owners().astype(np.int32), buckets.values, values)
    features, weights, thresholds = fit_cumulative_link(
        matrix, ranks, penalty / len(ranks)
    )
    return GradeModel(
        *(tuple(array.tolist()) for array in (grades, thresholds, features, weights))
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept``, without a shuffle.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least
    ``min_probability``. A model without grades predicts null and keeps every document with words.

    Null text is treated as empty. A text without words scores 0 and is never kept. Text is never
    truncated, and each row is scored independently of its id. Existing columns with the output
    names are overwritten and all others are preserved. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn(
        "score",
        apply_text_udf(
            docs.sparkSession,
            text_column,
            partial(_score, model),
            "value double, n long",
        ),
    )
    score = col("score.value")
    tail_probs = [
        lit(1.0),
        *((1 + tanh((score - threshold) / 2)) / 2 for threshold in model.thresholds),
    ]
    grade_tail_probs = list(zip(model.grades, tail_probs, strict=False))
    expected_grade = tail_prob = lit(None).cast("double")
    if grade_tail_probs:
        grade_deltas = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(
            delta * prob for delta, prob in zip(grade_deltas, tail_probs, strict=True)
        )
        tail_prob = next(
            (prob for grade, prob in grade_tail_probs if grade >= min_grade), lit(0.0)
        )
    is_kept = (col("score.n") > 0) & coalesce(tail_prob >= min_probability, lit(True))
    return scored.withColumns(
        {
            "score": score,
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": is_kept,
        }
    )


def extract_hashed_features(texts: RaggedArray) -> SparseMatrix:
    """Extract hashed term-presence, stem and word-shape features from each text."""
    words = split_words(texts)
    rows, codes, terms = _encode_distinct_terms(words)
    term_features = _count_codes_per_row(rows, _bucket(hash_all(terms))[codes])
    feature_groups = (
        term_features,
        _stem_features(rows, codes, terms),
        _shape_features(words),
    )
    return SparseMatrix(*map(np.concatenate, zip(*feature_groups, strict=True)))


def _encode_distinct_terms(
    words: TokenizedBatch,
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Dictionary-encode each text's distinct terms; return row indices, codes and the dictionary.

    A term is a lowercased word with ASCII punctuation removed. Each counts once per text, so that a
    single informative word is not diluted in a long text.
    """
    vocabulary = RaggedArray.of_bytes(words.vocabulary)
    is_term_byte = ~_PUNCTUATION_MASK[vocabulary.values]
    term_bytes = lower_ascii(vocabulary).values[is_term_byte]
    terms = (
        RaggedArray.of_sizes(term_bytes, vocabulary.row_sums(is_term_byte))
        .as_bytes()
        .dictionary_encode()
    )
    rows, codes, _ = _count_codes_per_row(
        words.codes.owners(), terms.indices.to_numpy()[words.codes.values]
    )
    return rows, codes, terms.dictionary.to_pylist()


def _stem_features(
    rows: np.ndarray, codes: np.ndarray, terms: list[bytes]
) -> SparseMatrix:
    """Return the log2 count of distinct terms per stem in each text.

    A stem is a fixed-length prefix of a longer term, which lets the model generalise to inflections
    not seen in training. Stems with a single term are ignored, since unrelated words often share a
    prefix.
    """
    has_stem = (np.fromiter(map(len, terms), np.int64) > _STEM_BYTES)[codes]
    stems = _bucket(hash_all(term[:_STEM_BYTES] + b"-" for term in terms))[codes]
    rows, stems, counts = _count_codes_per_row(rows[has_stem], stems[has_stem])
    is_shared = counts > 1
    return SparseMatrix(rows[is_shared], stems[is_shared], np.log2(counts[is_shared]))


def _shape_features(words: TokenizedBatch) -> SparseMatrix:
    """Return the scaled relative frequency of each word shape in each text.

    A word that repeats the previous word gets a separate shape.
    """
    codes = words.codes.values
    word_rows = words.codes.owners()
    is_repeat = ~arrays.flag_run_starts(codes, word_rows)
    shapes = (
        2 * _compute_word_shapes(RaggedArray.of_bytes(words.vocabulary))[codes]
        + is_repeat
    )
    rows, shapes, counts = _count_codes_per_row(word_rows, shapes)
    frequencies = counts / words.codes.sizes[rows]
    return SparseMatrix(
        rows, _bucket(arrays.mix64(shapes)), _SHAPE_WEIGHT * frequencies
    )


def _count_codes_per_row(rows: np.ndarray, codes: np.ndarray) -> SparseMatrix:
    """Count the occurrences of each code in each row."""
    pairs = np.sort((rows << 32) + codes)
    run_starts, counts = arrays.run_starts_and_sizes(arrays.flag_run_starts(pairs))
    return SparseMatrix(*np.divmod(pairs[run_starts], 2**32), counts)


def _compute_word_shapes(vocabulary: RaggedArray) -> np.ndarray:
    """Encode each word's character classes and length class as an integer.

    Characters outside ``_CHAR_CLASSES``, such as lowercase letters, share one extra bit.
    """
    class_bits = _CHAR_CLASS_BITS[vocabulary.values]
    class_bits = np.where(class_bits == 0, 1 << len(_CHAR_CLASSES), class_bits)
    length_class = np.digitize(vocabulary.sizes, [5, 20])
    return 4 * np.bitwise_or.reduceat(class_bits, vocabulary.bounds[:-1]) + length_class


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int64)


def _limit_by_entry_count(examples: DataFrame, max_entries: int) -> DataFrame:
    """Keep the examples with the lowest sampling hashes, up to ``max_entries`` entries in total."""
    sizes = examples.select(
        "draw", (octet_length("x.buckets") / 4).alias("n")
    ).toArrow()
    sizes = sizes.sort_by("draw")
    n_selected = int(
        np.searchsorted(np.cumsum(sizes["n"].to_numpy()), max_entries, "right")
    )
    if n_selected == len(sizes):
        return examples
    return examples.filter(col("draw") < sizes["draw"][n_selected].as_py())


def _serialize_features(texts: RaggedArray) -> Columns:
    rows, buckets, values = extract_hashed_features(texts)
    order = np.argsort(rows, kind="stable")
    sizes = np.bincount(rows, minlength=len(texts))
    return {
        "buckets": RaggedArray.of_sizes(
            buckets[order].astype(np.int32), sizes
        ).as_bytes(),
        "values": RaggedArray.of_sizes(
            values[order].astype(np.float32), sizes
        ).as_bytes(),
    }


def _score(model: GradeModel, texts: RaggedArray) -> Columns:
    rows, buckets, values = extract_hashed_features(texts)
    matched, weight_indices = arrays.lookup_sorted(
        np.array(model.buckets, np.int64), buckets
    )
    contributions = values[matched] * np.array(model.weights)[weight_indices]
    return {
        "value": np.bincount(rows[matched], contributions, len(texts)),
        "n": np.bincount(rows, minlength=len(texts)),
    }
