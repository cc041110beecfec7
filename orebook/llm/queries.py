"""Queries that run the corpus operators on a directory's `documents`, `labels` and `pages` tables.

Where an operator returns long arrays, its query returns their SHA-256 digest for comparing runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    row_number,
    sha2,
    size,
    transform,
)

from orebook.llm import personal_data, secret_scan
from orebook.llm.exact_dedup import mark_exact_duplicates
from orebook.llm.frames import text_or_empty
from orebook.llm.html_extraction import extract_main_text
from orebook.llm.line_dedup import drop_duplicate_lines
from orebook.llm.mixing import plan_mix
from orebook.llm.near_dedup import SimilarityConfig, near_duplicate_components
from orebook.llm.quality import evaluate_quality
from orebook.llm.tokenization import encode_texts
from orebook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from orebook.runtime import repartition_small_scan
from orebook.sources.tables import read_table

# Weights assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (5, 2, 1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign each `source` a `weight` from `WEIGHT_CYCLE`, with the null source sorted last."""
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(WEIGHT_CYCLE)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(WEIGHT_CYCLE))[weight_index])
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words `taken` per document in a corpus-sized mix, capped at three copies each."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(repartition_small_scan(docs), source_weights(docs)).selectExpr(
        "unit.document.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * n_rows * copies AS taken",
        "unit.source",
        "copies",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    digest = sha2(text_or_empty("text"), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts of unobfuscated matches, and the spans of all matches."""
    with_spans = personal_data.find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(with_spans, personal_data.KINDS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_texts(
        _read_documents(spark, data_dir), decoded_col="decoded", packed=True
    )
    return encoded.selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(_read_documents(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from each document and report where their first occurrences are."""
    deduplicated = drop_duplicate_lines(_read_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "text", "bigint(size(removed)) AS n_removed", "removed"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts for the known patterns, and the spans of all matches."""
    with_spans = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _build_span_report(with_spans, list(secret_scan.BASE_PATTERNS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate components using 3-word shingles and a Jaccard threshold of 0.85."""
    config = SimilarityConfig(shingle_size=3, threshold=0.85)
    return near_duplicate_components(_read_documents(spark, data_dir), config)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _build_span_report(with_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return with_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
