"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spendline.llm import arrays

ID_BYTES = 4

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 32
_MAX_CACHED_BATCHES = 64
_SLICE_BYTES = 1 << 20
# Cache chunks in Arrow: a dict of Python objects would use several times the memory.
_CHUNK_IDS_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.list_(pa.uint32())})
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``, packed as
    little-endian unsigned 32-bit integers. The tokenizer adds no special tokens.

    Null text is treated as empty and yields only ``end_id``. Rows with null or duplicate ids are
    encoded as usual. ``tokenizer_file`` is read on the driver. Each text is encoded in full, so it
    must fit in a task's memory. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    per_worker = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_tokenize_batches, per_worker, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word to avoid re-encoding repeated words.

    This is safe for plain byte-level tokenizers, whose tokens never cross a word boundary. Other
    tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_ends(json.loads(definition))
        self._known = _CHUNK_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's start offset."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = arrays.lengths_to_offsets([len(text) for text in encoded])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _is_word_end(data[:-2], data[1:-1], data[2:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _binary_column(data, boundaries).dictionary_encode()
        token_ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(token_ids))
        return (
            arrays.list_values(token_ids),
            offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        # This argument order builds the hash table on the batch, which is the smaller side.
        matches = pc.index_in(self._known["chunk"], distinct_chunks)
        cached_ids = self._known["ids"].filter(matches.is_valid())
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        uncached_chunks = distinct_chunks.take(miss_indices)
        ids = pa.array(
            map(self._tokenize, uncached_chunks.to_pylist()), cached_ids.type
        )
        self._remember(pa.table([uncached_chunks, ids], schema=_CHUNK_IDS_SCHEMA))
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, ids]).take(order)

    def _remember(self, entries: pa.Table) -> None:
        cacheable = entries.filter(
            pc.binary_length(entries["chunk"]).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH
        )
        self._known = pa.concat_tables([self._known, cacheable])
        if len(self._known) > _REMEMBERED_CHUNKS:
            self._known = _CHUNK_IDS_SCHEMA.empty_table()
        elif self._known["chunk"].num_chunks > _MAX_CACHED_BATCHES:
            self._known = self._known.combine_chunks()

    def _tokenize(self, chunk: bytes) -> list[int]:
        text = chunk.decode(errors="replace")
        if self._by_word and _LATIN_WORD.fullmatch(text):
            word = chunk.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            return [token.id for token in self._tokenizer.model.tokenize(word)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _splits_at_word_ends(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(re.fullmatch(r"<[^\s.,]+>", token["content"]) for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


def _is_word_end(
    second_last: np.ndarray, last: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Detect a space or newline after known non-whitespace, or a period or comma after a letter."""
    is_non_space = ((last > 32) & (last < 127)) | (
        (second_last >= 0xC3) & (second_last <= 0xDF)
    )
    is_letter = ((last | 32) >= ord("a")) & ((last | 32) <= ord("z"))
    next_is_space = (following == ord(" ")) | (following == ord("\n"))
    return (is_non_space & next_is_space) | (
        is_letter & ((following == ord(".")) | (following == ord(",")))
    )


def _binary_column(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _tokenize_batches(
    per_worker: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each worker loads a broadcast once, so its later tasks reuse the encoder's cache.
    state = per_worker.value
    if "encoder" not in state:
        state["encoder"] = CachingEncoder(state["definition"])
    for batch in arrays.slice_text_batches(batches, _SLICE_BYTES):
        ids, offsets = state["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_indices = arrays.lengths_to_run_ids(n_pieces)
        piece_indices = arrays.concat_ranges(0, n_pieces)
        ends = (
            n_tokens[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": _binary_column(
                    ids, arrays.lengths_to_offsets(lengths) * ID_BYTES
                ),
            }
        )
