import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendline.llm import packing, queries, tokenization
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text_rows, generate_words
from tests.support import assert_same_rows, frame, largest_partition_share, collect_rows


def encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def get_validated_sequence_lengths(placements):
    """Assert that pieces have no gaps or overlaps and return the sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if bins[-1] + length <= capacity
        ]:
            bins[-1] += candidates[-1]
            large_lengths.remove(candidates[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [load for load in bins if load + length <= capacity]:
            bins[bins.index(max(candidates))] += length
        else:
            bins.append(length)
    return sorted(bins)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    placements = [
        (
            run.first_sequence + n // run.each,
            run.first_offset + n % run.each * run.length,
            run.length,
        )
        for run in packing.plan_runs(Counter(lengths), 24)
        for n in range(run.end_rank - run.first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_validated_sequence_lengths(placements) == pack_sequentially(lengths, 24)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(
        queries.default_tokenizer().replace("byte_bpe_50k", name)
    )
    fragments = [
        *" " * 4,
        *"\n\t\r.,'1é×ß日😀  \u0085\x1c",
        "'s",
        "the",
        "Ab",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    ids, offsets = tokenization.CachingEncoder(tokenizer.to_str()).encode(
        pa.array(texts)
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == encode(tokenizer, text), repr(text)


def test_report_covers_every_token_exactly_once(spark, tmp_path):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    texts = [" ".join(generate_words(n, 17 * n)) for n in range(80)] + [
        " a" * n for n in (2047, 2048, 4095)
    ]
    rows = make_text_rows(texts + EDGE_CASE_TEXTS) + [(None, "no id"), (3, texts[3])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        ids = [*encode(tokenizer, text), 0]
        boundaries = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(encode_token_ids(ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    report = collect_rows(queries.sequence_packing(spark, str(tmp_path)))
    assert_same_rows([row[:5] for row in report], expected)
    placements = [
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in report
    ]
    assert get_validated_sequence_lengths(placements) == pack_sequentially(
        [row[3] for row in expected], 2048
    )


def test_assembled_sequences_match_document_tokens_and_offsets(spark):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    texts = [" ".join(generate_words(n, n % 15)) for n in range(40)]
    docs = documents(spark, make_text_rows(texts))
    pieces = tokenization.token_pieces(
        docs, queries.default_tokenizer(), 128, end_id=50256
    )
    for row in packing.assemble_sequences(packing.pack_pieces(pieces, 128)).collect():
        doc_tokens = [
            [*encode(tokenizer, texts[doc_id]), 50256] for doc_id in row.doc_ids
        ]
        assert row.ids == encode_token_ids(sum(doc_tokens, []))
        assert row.offsets == list(accumulate(map(len, doc_tokens[:-1]), initial=0))


def test_equal_length_pieces_do_not_cause_partition_skew(spark):
    pieces = frame(
        spark, "length int, rank string, offset string", [(5, "own", "old")] * 2000
    )
    packed = packing.pack_pieces(pieces, 20)
    assert packed.columns == ["length", "rank", "sequence_id", "offset"]
    assert (
        get_validated_sequence_lengths(
            collect_rows(packed.select("sequence_id", "offset", "length"))
        )
        == [20] * 500
    )
    assert largest_partition_share(packed) < 0.6


@pytest.mark.parametrize("length", [None, 0, 25])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError):
        packing.plan_runs({length: 1}, 24)
