"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2, size

from scorekit.llm.decontamination import mark_contaminated
from scorekit.llm.extraction import extract_main_text
from scorekit.llm.jaccard import SimilarityConfig, find_similar_groups
from scorekit.llm.licenses import scan_licenses
from scorekit.llm.quality_classifier import fit_grade_model, grade_documents
from scorekit.llm.quality_rules import apply_quality_rules, fit_quality_rules
from scorekit.llm.repeats import remove_duplicate_substrings
from scorekit.llm.stages import pack_sequences
from scorekit.llm.tables import CLEAN, read_corpus_table, read_quality_grades
from scorekit.llm.token_store import read_token_store, write_token_store
from scorekit.llm.tokens import Encoding, read_tokenizer
from scorekit.llm.warc import scan_archives, write_archives
from scorekit.runtime import make_scratch_path


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing per-host boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mark_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licenses whose text or notice appears in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision list on the quality labels and apply it to every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return apply_quality_rules(documents, fit_quality_rules(documents, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (toxic to clean) and probability of being clean."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_grade_model(documents, read_quality_grades(spark, data_dir))
    graded = grade_documents(documents, model, min_grade=CLEAN)
    return graded.select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def warc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, and read the records back."""
    path = make_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    return scan_archives(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return per-document statistics."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_similar_groups(
        documents, SimilarityConfig(shingle_words=3, threshold=0.9)
    )


def token_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a binary token store and read them back."""
    path = make_scratch_path(spark, "tokens")
    encoding = Encoding(read_tokenizer("byte_bpe_50k.json"), end_id=0, by_words=True)
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path, encoding)
    stored = read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_sequences(spark, documents, data_dir).drop("token_ids")
