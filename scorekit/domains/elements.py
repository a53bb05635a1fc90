"""Features, labels and data quality checks for web page elements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    split,
    when,
)

from scorekit.functions.fields import feature_text
from scorekit.functions.labels import label_equals
from scorekit.functions.vectors import assemble_features
from scorekit.operators.categories import build_category_dictionary, encode_categories
from scorekit.operators.datasets import filter_not_null, training_rows
from scorekit.operators.joins import prefilter

CATEGORICAL = ("tag", "tag_code", "x", "y")
CONTINUOUS_FEATURES = ("offset_x", "offset_y", "width", "height", "text_length")
FEATURES = CATEGORICAL + CONTINUOUS_FEATURES
# Fields used as the token model's three input tokens.
TOKEN_FIELDS = ("tag_code", "offset_x", "offset_y")
# Join keys that text files use to identify an element within a page.
POSITION_COLUMNS = ("tag", "offset_x", "offset_y")

TITLE_KIND = "title"


def with_label(elements: DataFrame) -> DataFrame:
    """Add ``label``: 1 if ``kind`` is exactly ``title``, else 0."""
    return elements.withColumn("label", label_equals(col("kind"), TITLE_KIND))


def with_feature_text(elements: DataFrame) -> DataFrame:
    """Add ``feature_text``: the tag code and both offsets as space-separated tokens."""
    return elements.withColumn("feature_text", feature_text(*TOKEN_FIELDS))


def is_visible() -> Column:
    """Return whether an element is visible, meaning it has at least one positive offset."""
    return (col("offset_x") > 0) | (col("offset_y") > 0)


def has_text() -> Column:
    """Return whether an element contains text."""
    return col("text_length") > 0


def is_title_candidate() -> Column:
    """Return whether an element is a title candidate: visible and containing text."""
    return is_visible() & has_text()


def title_candidates(elements: DataFrame) -> DataFrame:
    """Filter to title candidates and add ``feature_text``."""
    return with_feature_text(elements.filter(is_title_candidate()))


def encode(elements: DataFrame) -> DataFrame:
    """Add ``label`` and ``features``: four category codes, then five continuous values.

    Category codes are fit on the training rows.
    """
    dictionary = build_category_dictionary(training_rows(elements), CATEGORICAL)
    encoded_df = encode_categories(
        filter_not_null(elements, CONTINUOUS_FEATURES),
        dictionary,
        CATEGORICAL,
        "element_id",
    )
    return with_label(encoded_df).withColumn("features", assemble_features(FEATURES))


def attach_text(elements: DataFrame, texts: DataFrame) -> DataFrame:
    """Inner join elements to all texts with the same page, tag and offsets, adding ``text``.

    The join is selective and title positions repeat across pages, so texts are prefiltered by
    position before the shuffle. This rescans ``elements``, which should be materialised. The join
    is the last step so that Spark can split partitions skewed by a hot key.
    """
    offsets = {name: col(name).cast("double") for name in ("offset_x", "offset_y")}
    cast_elements = elements.withColumns(offsets)
    candidate_texts = prefilter(texts, cast_elements.select(*POSITION_COLUMNS))
    # Never broadcast the texts: the file table's size is a poor estimate of the parsed data size.
    return cast_elements.join(
        candidate_texts.hint("merge"), ["page_id", *POSITION_COLUMNS]
    )


def audit_elements(elements: DataFrame) -> DataFrame:
    """Count invalid, hidden and empty elements, and pages without exactly one title, per site."""
    quality_checks = {
        "n_incomplete": expr(" OR ".join(f"{field} IS NULL" for field in FEATURES)),
        "n_negative_size": (col("width") < 0) | (col("height") < 0),
        "n_hidden": ~is_visible(),
        "n_no_text": ~has_text(),
    }
    expected_tag_code = aggregate(
        split("tag", ""), lit(0).cast("bigint"), lambda acc, char: acc + F.ascii(char)
    )
    n_wrong_code = when(
        col("tag_code") != expected_tag_code, col("n_elements")
    ).otherwise(0)
    # Group by tag first so its code points are summed once per site instead of once per row.
    tag_counts = (
        elements.groupBy("site_id", "tag", "tag_code")
        .agg(
            count("*").alias("n_elements"),
            *[
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ],
        )
        .select(
            "site_id", "n_elements", n_wrong_code.alias("n_wrong_code"), *quality_checks
        )
    )
    page_counts = (
        elements.groupBy("site_id", "page_id")
        .agg(count_if(col("kind") == TITLE_KIND).alias("titles"))
        .selectExpr(
            "site_id",
            "1 AS n_pages",
            "int(titles = 0) AS n_pages_no_title",
            "int(titles > 1) AS n_pages_many_titles",
        )
    )
    counts = tag_counts.unionByName(page_counts, allowMissingColumns=True)
    return counts.groupBy("site_id").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )


def find_label_conflicts(elements: DataFrame) -> DataFrame:
    """Find feature texts with conflicting labels and the irreducible error count for each."""
    valid_df = filter_not_null(elements, TOKEN_FIELDS)
    title_tokens = valid_df.filter(col("kind") == TITLE_KIND).select(*TOKEN_FIELDS)
    page_counts = (
        prefilter(valid_df, title_tokens)
        .groupBy(*TOKEN_FIELDS, "page_id")
        .agg(count("*").alias("n"), count_if(col("kind") == TITLE_KIND).alias("titles"))
    )
    text_counts = page_counts.groupBy(*TOKEN_FIELDS).agg(
        F.sum("titles").alias("n_titles"),
        F.sum(col("n") - col("titles")).alias("n_others"),
        count("*").alias("n_pages"),
    )
    return (
        with_feature_text(text_counts)
        .select("feature_text", "n_titles", "n_others", "n_pages")
        .withColumn("least_errors", least("n_titles", "n_others"))
        .filter(col("least_errors") > 0)
    )
