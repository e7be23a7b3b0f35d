"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes a session, the previous stage's output, and the directory of the input tables.
All stages but the last preserve their input columns, including extra ones. Empty input gives empty
output, and nulls in columns other than ``doc_id`` and ``text`` pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.jaccard_join import drop_near_duplicates
from lanewise.llm.quality import drop_low_quality, compute_quality_features
from lanewise.llm.queries import (
    tokenize_with_checksums,
    fit_quality_model,
    read_corpus_table,
)
from lanewise.llm.staging import store, temporary_store
from lanewise.llm.suffix_array_dedup import remove_repeated_text


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the stored documents and labels.

    Only the text is scored, with null treated as empty. Without trusted labels, all rows are kept.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(
        docs, fit_quality_model(compute_quality_features(corpus), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    At most one copy of a duplicate row is kept. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id.

    Recomputes ``n_chars`` and keeps every row. Null text stays null, null ids sort last, and rows
    with the same id are not deduplicated against each other.
    """
    return remove_repeated_text(docs).withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark; keep rows with null text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with checksums of the ids and of the decoded text.

    Null text produces no tokens.
    """
    return tokenize_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_store(spark) as temp_store:
        for _, stage in cleaning_stages:
            docs = temp_store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
