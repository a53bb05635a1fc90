"""Licence detection using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so templates are compared with *passages*: runs of
bigrams that occur in some template. A passage of ``a`` bigrams can reach a coefficient ``t`` only
against templates of ``a*t/(2-t)`` to ``a*(2-t)/t`` bigrams, so it is joined only to those. The
implementation uses only built-in Spark expressions and never shuffles document text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    get,
    lag,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from scorekit.llm.license_templates import iter_standard_templates
from scorekit.llm.selection import ROW_KEYS, to_keyed_docs, join_row_results
from scorekit.operators.joins import broadcast_if_small
from scorekit.runtime import checkpoint_dataframe
from scorekit.sources.tables import create_dataframe

# Spelling variants that are normalised before matching.
SPELLING_REPLACEMENTS = {"licence": "license", "https": "http", " & ": " and "}

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"\n|[.!?]\s"
_EPSILON = 1e-9


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.8,
    max_gap: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, row_key, first_word, last_word, license, category, dice`` for each match.

    ``templates`` has columns ``license, category, text`` and defaults to the common licences.
    Passages are split using three strategies: at gaps of more than ``max_gap`` unknown bigrams,
    which tolerates edits; at every gap; and at every gap and line or sentence boundary, which
    separates adjacent notices. A passage's size is its number of distinct known bigrams plus every
    occurrence of an unknown one.

    Each passage is matched to its highest-scoring template, with ties broken by licence name.
    Matches contained in another match are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    if templates is None:
        schema = "license string, category string, text string"
        templates = create_dataframe(
            docs.sparkSession, iter_standard_templates(), schema
        )
    templates = _build_bigram_sets(templates)
    known_bigrams = broadcast_if_small(
        templates.select(explode("expected").alias("bigram")).distinct()
    )
    matched_bigrams = _explode_bigrams(
        to_keyed_docs(docs, id_column, text_column)
    ).join(known_bigrams, "bigram", "left_semi")
    candidates = _split_passages(matched_bigrams, max_gap).join(
        _index_by_passage_size(templates, threshold), "size"
    )

    overlap = size(array_intersect("bigrams", "expected"))
    dice = 2 * overlap / (col("size") + size("expected"))
    scored = candidates.join(broadcast_if_small(templates), "template").withColumn(
        "dice", dice
    )
    window = Window.partitionBy(*ROW_KEYS).orderBy(
        "first_word", desc("last_word"), desc("dice"), "license", "category"
    )
    max_previous_end = F.max("last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = scored.filter(col("dice") >= threshold).withColumn(
        "reach", max_previous_end
    )
    return matches.filter("reach IS NULL OR reach < last_word").select(
        *ROW_KEYS, "first_word", "last_word", "license", "category", "dice"
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.8,
    max_gap: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the best match's ``license, category, dice``, and all ``licenses``.

    The output has one row per input row. If nothing matches, as with null or empty text, the
    best-match columns are null and ``licenses`` is empty. Ties are broken by licence name. Text is
    never truncated, and rows with duplicate or null ids are each matched on their own text.
    Templates with fewer than two words match nothing. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    matches = find_licenses(docs, templates, threshold, max_gap, id_column, text_column)
    sort_key = struct((-col("dice")).alias("rank"), "license", "category", "dice")
    doc_matches = matches.groupBy(*ROW_KEYS).agg(
        F.min(sort_key).alias("best"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    return join_row_results(docs, doc_matches, id_column, text_column).select(
        "doc_id",
        "best.license",
        "best.category",
        "best.dice",
        coalesce("licenses", array()).alias("licenses"),
    )


def _explode_bigrams(rows: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``bigram``, with its ``position``.

    ``spans_end`` flags bigrams that cross a line or sentence boundary.
    """
    normalised = lower("text")
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    # Pad both ends so that separator i is always between word i and word i + 1.
    padded = rows.withColumn("text", concat(lit(" "), normalised, lit(" ")))
    tokenized = padded.withColumns(
        {
            "words": split("text", _SEPARATOR_PATTERN),
            "separators": regexp_extract_all("text", lit(_SEPARATOR_PATTERN), 0),
        }
    )
    last_position = size("words") - 4
    exploded = tokenized.withColumn(
        "position", explode(when(last_position >= 0, sequence(lit(0), last_position)))
    )
    return exploded.withColumns(
        {
            "bigram": concat(
                _element_at_offset("words", 1), lit(" "), _element_at_offset("words", 2)
            ),
            "spans_end": _element_at_offset("separators", 1).rlike(
                _SENTENCE_END_PATTERN
            ),
        }
    ).drop("text", "words", "separators")


def _element_at_offset(column: str, offset: int) -> Column:
    return get(column, col("position") + offset)


def _build_bigram_sets(templates: DataFrame) -> DataFrame:
    selected = templates.select("license", "category", "text")
    bigrams = _explode_bigrams(
        selected.withColumn("template", xxhash64(*selected.columns))
    )
    grouped = bigrams.groupBy("template", "license", "category")
    return checkpoint_dataframe(grouped.agg(collect_set("bigram").alias("expected")))


def _index_by_passage_size(templates: DataFrame, threshold: float) -> DataFrame:
    """Index each template by every passage size that could reach the threshold against it."""
    ratio = threshold / (2 - threshold)
    min_size = ceil(size("expected") * ratio - _EPSILON)
    max_size = floor(size("expected") / ratio + _EPSILON)
    size_index = templates.select(
        "template", explode(sequence(min_size, max_size)).alias("size")
    )
    return broadcast_if_small(size_index)


def _split_passages(matched_bigrams: DataFrame, max_gap: int) -> DataFrame:
    """Split each document's known bigrams into passages, using all three strategies."""
    strategies = when(col("spans_end"), array(lit(0), lit(1))).otherwise(lit([0, 1, 2]))
    exploded = matched_bigrams.repartition(*ROW_KEYS).withColumn(
        "way", explode(strategies)
    )
    window = Window.partitionBy(*ROW_KEYS, "way").orderBy("position")
    gap = col("position") - lag("position").over(window) - 1
    is_start = coalesce(
        col("gap") > when(col("way") == 0, max_gap).otherwise(0), lit(True)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_start = exploded.withColumn("gap", gap).withColumn(
        "first_word", F.max(when(is_start, col("position"))).over(running_window)
    )
    passages = with_start.groupBy(*ROW_KEYS, "way", "first_word").agg(
        (F.max("position") + 1).alias("last_word"),
        collect_set("bigram").alias("bigrams"),
        F.sum(when(~is_start & (col("gap") > 0), col("gap")).otherwise(0)).alias(
            "n_unknown"
        ),
    )
    return passages.withColumn("size", size("bigrams") + col("n_unknown"))
