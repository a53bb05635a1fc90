"""Expressions for dense (``array<double>``) and sparse (parallel index/entry arrays) vectors."""

import math
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from scorekit.functions.literals import sql_name

# Unroll sums of up to this many terms so Spark can use codegen. Longer sums would generate a
# method too large for the JIT compiler, so they run faster as a loop.
MAX_UNROLLED_TERMS = 24


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """Check that the array is non-null and has no null, NaN or infinity; never returns null."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_nan, has_inf, has_neg_inf = (
        array_contains(values, x) for x in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_inf | has_neg_inf).eqNullSafe(False)


def columns_are_finite(columns: Sequence[str]) -> Column:
    """Check that all the given columns are non-null and finite."""
    return expr(
        " AND ".join(f"abs({sql_name(name)}) < double('inf')" for name in columns)
    )


def is_dense_vector(values: Column, size: int) -> Column:
    """Check that ``values`` consists of exactly ``size`` finite numbers; never returns null."""
    return (array_size(values) == size) & all_finite(values)


def sparse_vector_error(size: Column, indices: Column, entries: Column) -> Column:
    """Return the first validation error code for a sparse vector, or null if it is valid."""
    has_null_index = array_contains(indices, -1).isNull()
    out_of_range = (array_min(indices) < 0) | (array_max(indices) >= size)
    return (
        when(size.isNull() | (size <= 0), "bad_size")
        .when(indices.isNull() | entries.isNull(), "missing_list")
        .when(F.size(indices) != F.size(entries), "unequal_lists")
        .when(has_null_index | out_of_range, "bad_index")
        .when(F.size(array_distinct(indices)) < F.size(indices), "repeated_index")
        .when(~all_finite(entries), "bad_entry")
    )


def assemble_features(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a dense vector in the given order."""
    return expr(f"CAST(array({', '.join(map(sql_name, columns))}) AS array<double>)")


def nonzero_pairs(indices: Column, entries: Column) -> Column:
    """Return the non-zero ``(index, entry)`` pairs of a sparse vector in index order."""
    pairs = arrays_zip(indices.alias("index"), entries.alias("entry"))
    return sort_array(F.filter(pairs, lambda pair: pair["entry"] != 0))


def densify(indices: Column, entries: Column, size: int) -> Column:
    """Convert a low-dimensional sparse vector to a zero-filled dense vector of length ``size``."""
    return transform(
        sequence(lit(0), lit(size - 1)),
        lambda index: coalesce(
            get(entries, array_position(indices, index) - 1), lit(0.0)
        ),
    )


def sparse_ml_vector(size: int, indices: Column, entries: Column) -> Column:
    """Build a sparse ``pyspark.ml`` vector from ascending indices, without leaving the JVM.

    Spark cannot cast to ``VectorUDT``, but ``from_json`` can produce one.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        entries.alias("values"),
    )
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def n_stored_values(vector_col: str) -> Column:
    """Return the number of values stored in a dense or sparse ``pyspark.ml`` vector."""
    return F.size(unwrap_udt(vector_col)["values"])


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two array columns of length ``size``, summing left to right."""
    if not 0 < size <= MAX_UNROLLED_TERMS:
        return total(zip_with(left, right, lambda a, b: a * b))
    terms = [f"{sql_name(left)}[{i}] * {sql_name(right)}[{i}]" for i in range(size)]
    return expr(" + ".join(terms))


def sparse_dot(indices: Column, entries: Column, weights: Column) -> Column:
    """Compute a sparse-dense dot product in time linear in the number of stored entries."""
    return total(
        zip_with(indices, entries, lambda index, entry: entry * weights[index])
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Compute the Euclidean distance between two dense vectors of equal size."""
    return sqrt(total(zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def total(values: Column) -> Column:
    """Sum a numeric array from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
