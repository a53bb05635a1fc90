"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return only the columns of the ``documents`` table. Empty input produces empty output. Nulls in
``lang``, ``source`` and ``n_chars`` are passed through, and long texts are not truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, length, when

from scorekit.llm.decontamination import drop_contaminated
from scorekit.llm.jaccard import SimilarityConfig, drop_near_duplicates
from scorekit.llm.packing import pack_documents
from scorekit.llm.quality_classifier import fit_grade_model, grade_documents
from scorekit.llm.repeats import remove_duplicate_substrings
from scorekit.llm.tables import (
    CLEAN,
    DOCUMENT_COLUMNS,
    read_corpus_table,
    read_quality_grades,
)
from scorekit.llm.tokens import Encoding, read_tokenizer

SEQUENCE_TOKENS = 2048


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a quality model on the labelled documents and keep all documents predicted to be clean.

    Texts that are null or have no words are dropped. Rows are scored independently, regardless of
    id. If no documents are labelled, every document with at least one word is kept.
    """
    graded = grade_documents(
        docs, fit_grade_model(docs, read_quality_grades(spark, data_dir)), CLEAN
    )
    return graded.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping each group's lowest id.

    Null ids sort last, and one copy of duplicate rows is kept. Texts that are null or have no words
    are kept.
    """
    config = SimilarityConfig(shingle_words=5, threshold=0.8)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), config)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and drop documents that become blank.

    ``n_chars`` is recomputed. Null ids sort last, and the first of any duplicate rows is preserved.
    Documents with nothing removed, including those with null or empty text, are returned unchanged.
    """
    flagged = docs.select(*DOCUMENT_COLUMNS, isnotnull("text").alias("has_text"))
    carry = ("lang", "source", "n_chars", "has_text")
    deduped = remove_duplicate_substrings(
        flagged, min_bytes=100, whole_characters=True, carry=carry
    )
    text = col("kept").cast("string")
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("carried.n_chars")).otherwise(length(text))
    return deduped.filter(is_unchanged | text.rlike(r"\S")).select(
        "doc_id",
        when(col("carried.has_text"), text).alias("text"),
        "carried.lang",
        "carried.source",
        n_chars.alias("n_chars"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of id.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, append EOS (id 1), and return its pieces packed in 2,048-token sequences.

    Null or empty text encodes to just the EOS token. Null and duplicate ids are packed normally.
    """
    encoding = Encoding(read_tokenizer("word_bpe_49k.json"), end_id=1, by_words=True)
    return pack_documents(docs, encoding, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
