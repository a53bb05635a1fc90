"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Documents and benchmark items are normalized to templates, and their sliding windows are joined by
hash. Windows that match the same item at the same offset form an *alignment*. An alignment is a leak
if it is long enough and its slot bindings are consistent: wherever the item repeats a value, the
document repeats the corresponding value. Only built-in Spark expressions are used.

Both sides are matched in two token variants: unmerged, and with consecutive numbers or names merged
into one slot. The merged variant matches values with different token counts, such as "twenty-five"
in place of "2.5".
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    forall,
    get,
    initcap,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from scorekit.llm.selection import (
    ROW_KEYS,
    to_keyed_docs,
    join_row_results,
    drop_listed_rows,
)
from scorekit.llm.templates import NAME, is_placeholder, template, tokens
from scorekit.operators.joins import broadcast_if_small
from scorekit.runtime import checkpoint_dataframe

_PAIR_KEYS = (*ROW_KEYS, "item_id", "item_key")
_ALIGNMENT_KEYS = (*_PAIR_KEYS, "item_tokens", "is_merged", "shift")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying an alignment as a leak.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` of the item, or the whole
    item if it is shorter. Items shorter than ``min_item_tokens`` are ignored as common phrases.
    ``max_conflicts`` is the maximum fraction of conflicting slot bindings. Some conflicts are allowed
    because an item can contain the same number twice by coincidence.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 4
    max_conflicts: float = 0.15


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per leak of a benchmark item (``item_id, text``) into a document.

    Output columns are ``doc_id, row_key, item_id``, ``first_token`` (the leak's start offset in the
    document), ``n_tokens`` (its length) and ``n_changed`` (the number of slots whose value differs
    from the item's).
    """
    matches = _match_windows(
        to_keyed_docs(docs, id_column, text_column),
        _build_item_windows(benchmark, rule),
    )
    zipped_tokens = arrays_zip("kinds", "expected", "found", "places")
    matched_tokens = matches.select(
        *_ALIGNMENT_KEYS, "position", posexplode(zipped_tokens)
    ).select(
        *_ALIGNMENT_KEYS,
        (col("position") + col("pos")).alias("position"),
        _token_positions("col.places", "col.found").alias("places"),
        col("col.kinds").alias("kind"),
        col("col.expected").alias("expected"),
        lower("col.found").alias("found"),
    )
    is_slot = is_placeholder(col("kind"))
    is_unchanged = col("expected") == col("found")
    alignments = matched_tokens.groupBy(*_ALIGNMENT_KEYS).agg(
        F.min(array_min("places")).alias("first_token"),
        size(array_distinct(flatten(collect_set("places")))).alias("n_tokens"),
        size(collect_set("position")).alias("n_covered"),
        size(collect_set(when(~is_unchanged, col("position")))).alias("n_changed"),
        collect_set(when(is_slot, struct("kind", "expected", "found"))).alias(
            "bindings"
        ),
        sort_array(collect_set(when(is_unchanged, col("position")))).alias("unchanged"),
    )
    required_tokens = least("item_tokens", lit(rule.min_tokens))
    is_consistent = _count_binding_conflicts(
        col("bindings")
    ) <= rule.max_conflicts * size("bindings")
    has_verbatim_run = _has_consecutive_run(col("unchanged"), required_tokens)
    leaks = alignments.filter(
        (col("n_covered") >= required_tokens) & (is_consistent | has_verbatim_run)
    )
    return _deduplicate_leaks(leaks).select(
        *ROW_KEYS, "item_id", "first_token", "n_tokens", "n_changed"
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, contaminated, n_leaked_tokens, n_changed_slots, item_ids`` for each row.

    Null or empty documents are marked clean, and null or empty items never match. Long texts are not
    truncated. Rows with duplicate or null ids are evaluated independently by their text, and
    duplicate items count once. Other columns are ignored. Empty ``docs`` returns no rows, and an
    empty benchmark marks every document clean.
    """
    leaks = find_leaks(docs, benchmark, rule, id_column, text_column)
    leak_totals = leaks.groupBy(*ROW_KEYS).agg(
        F.sum("n_tokens").alias("n_leaked_tokens"),
        F.sum("n_changed").alias("n_changed_slots"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return join_row_results(docs, leak_totals, id_column, text_column).select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        zeroifnull("n_leaked_tokens").alias("n_leaked_tokens"),
        zeroifnull("n_changed_slots").alias("n_changed_slots"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag, preserving all columns."""
    leaks = find_leaks(docs, benchmark, rule, id_column, text_column)
    return drop_listed_rows(
        docs,
        checkpoint_dataframe(leaks.select(*ROW_KEYS).distinct()),
        id_column,
        text_column,
    )


def _build_item_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Build sliding windows for every case variant and token variant of each benchmark item."""
    items = benchmark.select("item_id", tokens("text").alias("written")).distinct()
    case_variants = items.filter(size("written") >= rule.min_item_tokens).select(
        "item_id",
        xxhash64("written").alias("item_key"),
        template(col("written")).alias("own_symbols"),
        explode(_case_variants(col("written"))).alias("written"),
    )
    templated = case_variants.withColumn("symbols", template(col("written")))
    token_variants = _expand_token_variants(
        templated.withColumn("token_symbols", col("symbols"))
    )
    token_variants = token_variants.filter(
        ~(col("is_merged") & exists("bounds", _splits_name))
    )
    windows = _with_positions(
        token_variants.filter(size("symbols") >= rule.min_item_tokens).withColumn(
            "width", least(size("symbols"), lit(rule.window))
        )
    )
    kinds = _slice_window("symbols")
    expected = _slice_window("written")
    # Require a verbatim match in two cases: a window of mostly placeholders would match any numeric
    # table, and a window with names introduced by a case variant would match any heading.
    unmerged_symbols = _slice_window_tokens("token_symbols")
    # Merging must not reduce a few words and a list of numbers to a short, common phrase.
    symbols_to_check = when(
        size("symbols") < rule.min_tokens, unmerged_symbols
    ).otherwise(kinds)
    is_mostly_placeholders = 8 * size(
        F.filter(symbols_to_check, is_placeholder)
    ) > 5 * size(symbols_to_check)
    new_name_flags = zip_with(
        unmerged_symbols,
        _slice_window_tokens("own_symbols"),
        lambda symbol, original_symbol: (symbol == NAME) & (original_symbol != NAME),
    )
    is_verbatim = is_mostly_placeholders | array_contains(new_name_flags, True)
    # The unmerged variant already finds verbatim matches of a whole item.
    is_redundant = col("is_merged") & is_verbatim & (size("symbols") == col("width"))
    return checkpoint_dataframe(
        windows.filter(~is_redundant)
        .select(
            "item_id",
            "item_key",
            size("symbols").alias("item_tokens"),
            "is_merged",
            "width",
            col("position").alias("item_position"),
            xxhash64("is_merged", kinds).alias("pattern"),
            is_verbatim.alias("is_verbatim"),
            _verbatim_hash(is_verbatim, expected).alias("wording"),
            kinds.alias("kinds"),
            _lowercase_tokens(expected).alias("expected"),
        )
        .distinct()
    )


def _case_variants(raw_tokens: Column) -> Column:
    """Return the distinct case variants: original, lowercase, title case and first token recased.

    Name detection depends on capitalisation, so a copy with different casing has a different template.
    """
    title_case = transform(raw_tokens, lambda token: initcap(token))
    tail = F.slice(raw_tokens, 2, size(raw_tokens))
    recased = [_lowercase_tokens(raw_tokens), title_case]
    first_token_recased = [concat(F.slice(variant, 1, 1), tail) for variant in recased]
    return array_distinct(array(raw_tokens, *recased, *first_token_recased))


def _splits_name(bound: Column) -> Column:
    """Check whether recasing splits a name at ``bound``, so its remainder counts as a different name."""
    original_symbols = col("own_symbols")
    recased_symbols = col("token_symbols")
    boundary_symbols = array(
        get(original_symbols, bound - 1),
        get(original_symbols, bound),
        get(recased_symbols, bound),
    )
    return forall(boundary_symbols, lambda symbol: symbol.eqNullSafe(NAME))


def _lowercase_tokens(raw_tokens: Column) -> Column:
    return transform(raw_tokens, lambda token: lower(token))


def _match_windows(rows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows to benchmark item windows.

    The first join is a prefilter on distinct patterns. It discards nearly all windows before their
    tokens are copied, and prevents a common pattern from fanning out to every item that contains it.
    """
    widths = item_windows.agg(collect_set(struct("is_merged", "width"))).first()[0]
    patterns = item_windows.select("pattern", "is_verbatim").distinct()
    candidates = _build_document_windows(rows, widths).join(
        broadcast_if_small(patterns), "pattern"
    )
    hashed_candidates = candidates.withColumn(
        "wording", _verbatim_hash(col("is_verbatim"), col("found"))
    )
    item_lookup = broadcast_if_small(item_windows.drop("is_verbatim", "width"))
    matches = hashed_candidates.join(item_lookup, ["pattern", "wording"]).filter(
        "symbols = kinds"
    )
    return matches.withColumn("shift", col("position") - col("item_position"))


def _build_document_windows(
    rows: DataFrame, widths: Sequence[tuple[bool, int]]
) -> DataFrame:
    templated = rows.select(*ROW_KEYS, tokens("text").alias("written")).withColumn(
        "symbols", template(col("written"))
    )
    unmerged_widths, merged_widths = (
        lit(sorted(n for is_merged, n in widths if is_merged == merge_flag)).cast(
            "array<int>"
        )
        for merge_flag in (False, True)
    )
    width = explode(when(col("is_merged"), merged_widths).otherwise(unmerged_widths))
    windows = _with_positions(
        _expand_token_variants(templated).withColumn("width", width)
    )
    return windows.select(
        *ROW_KEYS,
        "position",
        _slice_window("bounds").alias("places"),
        xxhash64("is_merged", _slice_window("symbols")).alias("pattern"),
        _slice_window("symbols").alias("symbols"),
        _slice_window("written").alias("found"),
    )


def _expand_token_variants(rows: DataFrame) -> DataFrame:
    """Expand each row into unmerged and merged variants of ``written`` and ``symbols``.

    The merged variant collapses consecutive identical placeholders into one entry. ``bounds`` holds
    the starting token offset of each entry, followed by the total token count.
    """
    symbols = col("symbols")
    raw_tokens = col("written")
    bounds = col("bounds")

    def is_boundary(position: Column) -> Column:
        symbol = get(symbols, position)
        return ~(symbol.eqNullSafe(get(symbols, position - 1)) & is_placeholder(symbol))

    def concat_tokens(start: Column, index: Column) -> Column:
        return array_join(
            F.slice(raw_tokens, start + 1, bounds[index + 1] - start), " "
        )

    positions = sequence(lit(0), size(symbols))
    variants = rows.withColumn("is_merged", explode(lit([False, True]))).withColumn(
        "bounds",
        when(col("is_merged"), F.filter(positions, is_boundary)).otherwise(positions),
    )
    has_runs = size(bounds).between(1, size(symbols))
    starts = F.slice(bounds, 1, size(bounds) - 1)
    merged_columns = {
        "symbols": transform(starts, lambda start: symbols[start]),
        "written": transform(starts, concat_tokens),
    }
    return variants.withColumns(
        {
            name: when(has_runs, entries).otherwise(col(name))
            for name, entries in merged_columns.items()
        }
    )


def _with_positions(rows: DataFrame) -> DataFrame:
    last_start = size("symbols") - col("width")
    return rows.withColumn(
        "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, col("position") + 1, col("width"))


def _slice_window_tokens(column: str) -> Column:
    bounds = col("bounds")
    position = col("position")
    start = bounds[position]
    end = bounds[position + col("width")]
    return F.slice(column, start + 1, end - start)


def _token_positions(start_column: str, text_column: str) -> Column:
    return sequence(start_column, col(start_column) + size(split(text_column, " ")) - 1)


def _deduplicate_leaks(leaks: DataFrame) -> DataFrame:
    """Drop merged-variant leaks that overlap an earlier or unmerged leak of the same item."""
    start = col("first_token")
    is_merged = col("is_merged")
    end = start + col("n_tokens")
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    ordered_window = pair_window.orderBy(start, is_merged, end.desc(), "shift")
    max_previous_end = F.max(end).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_unmerged_start = F.min(when(~is_merged, start)).over(
        pair_window.orderBy(start.desc())
    )
    overlaps = coalesce(
        (max_previous_end > start) | (next_unmerged_start < end), lit(False)
    )
    return leaks.withColumn("is_known", is_merged & overlaps).filter("NOT is_known")


def _verbatim_hash(is_verbatim: Column, raw_tokens: Column) -> Column:
    return when(is_verbatim, xxhash64(lower(array_join(raw_tokens, " ")))).otherwise(0)


def _count_binding_conflicts(bindings: Column) -> Column:
    """Count bindings that map one item value to multiple values, or multiple item names to one name.

    A merged name may include an adjacent capitalised word, so it does not conflict with a shorter
    name that it contains.
    """

    def extends_name(binding: Column, other: Column) -> Column:
        padded_name, padded_other = (
            concat(lit(" "), b["found"], lit(" ")) for b in (binding, other)
        )
        is_same_name = (binding["kind"] == NAME) & (
            binding["expected"] == other["expected"]
        )
        return (
            is_same_name
            & (padded_name != padded_other)
            & padded_name.contains(padded_other)
        )

    shortest_bindings = F.filter(
        bindings,
        lambda binding: ~exists(bindings, lambda other: extends_name(binding, other)),
    )
    name_bindings = F.filter(shortest_bindings, lambda binding: binding["kind"] == NAME)
    expected_values = transform(
        shortest_bindings, lambda binding: binding.dropFields("found")
    )
    return _count_duplicates(expected_values) + _count_duplicates(
        name_bindings["found"]
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _has_consecutive_run(positions: Column, length: Column) -> Column:
    """Check whether ``positions`` (sorted and distinct) contains ``length`` consecutive values."""
    spans = transform(
        positions, lambda start, index: get(positions, index + length - 1) - start
    )
    return coalesce(array_contains(spans, length - 1), lit(False))
