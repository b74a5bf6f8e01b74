"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, including extra ones. Nulls, blank texts and
duplicate rows are handled as documented by the underlying operator, and empty input produces empty
output. Every stage reads each text in full, so a single text must fit in a task's memory.

The stages share executors, so the first stage calls ``disable_vectored_reads`` for all of them.
That setting persists for the rest of the session.
"""

from pyspark.sql import DataFrame, SparkSession

from spendline.llm import (
    decontamination,
    jaccard,
    packing,
    quality,
    secrets,
    tokenization,
)
from spendline.llm.queries import default_tokenizer
from spendline.llm.tables import disable_vectored_reads, read_corpus_table, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those with unusually high perplexity for their language."""
    disable_vectored_reads(spark)
    trusted_ids = quality.trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, trusted_ids)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard similarity, 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote or paraphrase a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text without dropping any documents."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    return packing.pack_pieces(tokenization.token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
