"""Tests for task memory usage outside the JVM heap, which Spark cannot track or spill."""

import gc
import tracemalloc
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spendline.llm import (
    gram_shards,
    kneser_ney,
    private_hashes,
    queries,
    tables,
    tokenization,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words
from tests.support import collect_rows

N = 600_000
SMOOTHING = kneser_ney.Smoothing(
    dict.fromkeys((1, 2, 3), kneser_ney.discounts({})), N, 100
)


def measure_peak_memory(func, *args):
    """Call func and return its peak Python and NumPy memory plus its peak Arrow memory, in bytes."""
    default_pool = pa.default_memory_pool()
    proxy_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(proxy_pool)
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1] + proxy_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
        # Free Arrow buffers now: they must not outlive their memory pool.
        gc.collect()


def random_block(lengths):
    tokens = np.random.default_rng(0).integers(1, 5000, sum(lengths))
    fields = pa.array([{"n": n} for n in range(len(lengths))])
    return kneser_ney.pack_block(
        fields, np.array(lengths), tokens, np.ones(len(tokens))
    )


def make_block_with_counts(lengths):
    """Return a block, its trigram counts, and lookup responses from a model of only those counts."""
    block = random_block(lengths).append_column("block", pa.array([0]))
    counts, requests = (
        pa.Table.from_batches(func(1, [block]))
        for func in (kneser_ney._count_trigrams, kneser_ney._emit_lookup_requests)
    )
    return (
        pa.table(block),
        counts,
        gram_shards.answer(requests, gram_shards.merge(counts)[:1]),
    )


def test_private_hash_detection_has_bounded_memory_per_hash():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, N, np.uint64)
    batch_args = np.arange(1000), hashes, np.full(1000, N // 1000), 1
    bucket = pa.table(private_hashes._build_request_batch(*batch_args))
    assert measure_peak_memory(private_hashes._find_private_hashes, bucket) < 25 * N
    assert (
        measure_peak_memory(private_hashes._build_request_batch, *batch_args) < 50 * N
    )


def test_counting_and_scoring_have_bounded_memory_per_token():
    block, counts, responses = make_block_with_counts([N // 1000] * 1000)
    assert measure_peak_memory(gram_shards.merge, counts) < 75 * N
    assert (
        measure_peak_memory(kneser_ney._score_block, block, responses, SMOOTHING)
        < 75 * N
    )


def test_scores_are_independent_of_token_batch_size(monkeypatch):
    block, _, responses = make_block_with_counts([0, 7, 0, 0, 30, 1, 14, 0])
    expected = kneser_ney._score_block(block, responses, SMOOTHING)
    monkeypatch.setattr(kneser_ney, "_TOKENS_AT_ONCE", 7)
    assert kneser_ney._score_block(block, responses, SMOOTHING) == expected


def test_encoder_cache_has_bounded_memory_per_word():
    encoder = tokenization.CachingEncoder(
        Tokenizer.from_file(queries.default_tokenizer()).to_str()
    )
    texts = pa.array([" ".join(map(str, range(20_000)))])
    encoder.encode(pa.array(["first"]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert len(encoder._known) == 20_000 and retained_bytes < 45 * 20_000


@pytest.mark.parametrize("n_chunks", [0, 200, 100_000])
def test_cached_token_ids_match_tokenizer_across_batches(monkeypatch, n_chunks):
    monkeypatch.setattr(tokenization, "_REMEMBERED_CHUNKS", n_chunks)
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    encoder = tokenization.CachingEncoder(tokenizer.to_str())
    for text in [
        *(" ".join(generate_words(n, 40)) for n in range(80)),
        "long" * 20,
        *EDGE_CASE_TEXTS,
    ] * 2:
        ids, _ = encoder.encode(pa.array([text], pa.string()))
        assert (
            ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_bucketed_table_write_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    texts = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    with tables.bucketed_table(spark, ["n_bytes"], 1) as append:
        batch_sizes = [
            n
            for (n,) in collect_rows(
                append(texts.mapInArrow(get_batch_sizes, "n_bytes long"))
            )
        ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 5_000_000


def test_packed_counts_are_not_recompressed(spark):
    def get_codecs(df):
        footers = (pq.read_metadata(urlparse(path).path) for path in df.inputFiles())
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    blocks = spark.createDataFrame(
        pa.table(random_block([50])), kneser_ney.block_schema("n: long")
    )
    with kneser_ney.fitted(blocks, n_shards=2) as model:
        assert get_codecs(model.shards) == {"UNCOMPRESSED"}
        assert "UNCOMPRESSED" not in get_codecs(kneser_ney.score(blocks, model))


@pytest.mark.parametrize("chosen", [None, "true"])
def test_disables_vectored_reads_unless_explicitly_configured(spark, chosen):
    session = spark.newSession()
    key = "parquet.hadoop.vectored.io.enabled"
    if chosen:
        session.conf.set(key, chosen)
    tables.disable_vectored_reads(session)
    assert session.conf.get(key) == (chosen or "false")
