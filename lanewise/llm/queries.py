"""Queries that run each corpus operator on its full input table with default settings.

Texts and token lists are reported as SHA-256 digests, so runs can be audited and compared without
copying the corpus. ``sql/`` contains DuckDB reference queries for the results SQL can express.
"""

import os
from collections.abc import Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from lanewise.llm.byte_pairs import Tokenizer, encode_texts
from lanewise.llm.decontamination import find_contamination
from lanewise.llm.embedding_dedup import find_near_duplicate_vectors
from lanewise.llm.hilbert_shards import assign_hilbert_shards
from lanewise.llm.jaccard_join import similar_documents
from lanewise.llm.quality import MIN_SCORE, QualityModel, compute_quality_features
from lanewise.llm.staging import store
from lanewise.llm.suffix_array_dedup import remove_repeated_bytes
from lanewise.llm.suffix_tree_dedup import remove_repeated_words
from lanewise.llm.url_filter import ALLOW, BLOCK, classify_urls
from lanewise.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
N_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
N_FOLDS = 5
# Default site rules, mapping a host and path prefix to a verdict.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return tokenize_with_checksums(documents, tokenizer_dir).drop("token_ids")


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot on a Hilbert curve over language, source and length.

    ``law`` records that shards are balanced by row count. Adding a shard would move every
    boundary, so ``grown_shard`` is null. ``size`` includes a one-byte record terminator.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_hilbert_shards(records, SHARD_DIMENSIONS, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(array_join("item_ids", ","), "items"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the 20% ``held_out`` split."""
    features = store(
        compute_quality_features(read_corpus_table(spark, data_dir, "documents"))
    )
    model = fit_quality_model(features, read_corpus_table(spark, data_dir, "labels"))
    score = model.score().alias("score")
    scored = features.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = SITE_RULES
) -> DataFrame:
    """Allow or block each page by site rules, falling back to keyword matching on its URL."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "weight")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return similar_documents(read_corpus_table(spark, data_dir, "documents"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen 20-word sequences."""
    cleaned = remove_repeated_words(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _digest("kept_text", "kept")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    cleaned = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _digest("kept", "kept")
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the IDs and decoded bytes, and ``token_ids``.

    The standard vocabulary is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer = Tokenizer.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return encode_texts(documents, tokenizer, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(array_join(col("token_ids").cast("array<string>"), " "), "ids"),
        _digest("decoded", "decoded"),
        "token_ids",
    )


def fit_quality_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the training split, using documents labelled with quality 1 as positive examples."""
    positives = labels.filter((col("quality") == 1) & ~_is_held_out())
    return QualityModel.fit(features.filter(~_is_held_out()), positives)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(str(table_path(spark, data_dir, name)))


def reference_sql(query: str) -> str:
    """Return the DuckDB SQL for the function ``query``. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def _digest(content: Column | str, name: str) -> Column:
    return sha2(content, 256).alias(f"{name}_sha256")
