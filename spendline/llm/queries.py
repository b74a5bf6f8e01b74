"""Report queries that run each corpus operator on a folder of tables and summarize the result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from spendline.llm import (
    decontamination,
    embeddings,
    jaccard,
    language,
    licenses,
    packing,
    quality,
    sharding,
    substrings,
    tokenization,
)
from spendline.llm.tables import read_corpus_table


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licence phrases and notices found in each document."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").cast("long").alias("first_word"),
        array_max("places.word").cast("long").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's perplexity under a model of trusted text, and whether it is kept."""
    trusted = quality.trusted_ids(read_corpus_table(spark, folder, "labels"))
    docs = read_corpus_table(spark, folder, "documents")
    return quality.score_quality(docs, trusted).drop("row_key")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    docs = read_corpus_table(spark, folder, "documents")
    return jaccard.cluster_by_jaccard(docs, shingle_words=3, percent=90).drop("row_key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that quote or paraphrase a benchmark item."""
    return decontamination.flag_contaminated(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word span, and hash the rest."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return substrings.remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), 20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each piece's position and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = tokenization.token_pieces(docs, tokenizer_file or default_tokenizer())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings within each label, with a cosine similarity threshold of 0.93."""
    return embeddings.cluster_embeddings(
        read_corpus_table(spark, folder, "embeddings"), 0.93
    )


def shard_placement(spark: SparkSession, folder: str, n_shards: int = 64) -> DataFrame:
    """Report each document's slot, shard and text size in bytes."""
    docs = read_corpus_table(spark, folder, "documents")
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return sharding.assign_shards(docs, sharding.shard_names(n_shards)).select(
        "doc_id", "slot", "shard", n_bytes.alias("n_bytes")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    Rows with a null id belong to neither the holdout nor the training set.
    """
    docs = read_corpus_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )
