import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendline.llm import arrays, words

TEXTS = st.lists(st.none() | st.text("aB1 \n.\x00é😀", max_size=40), max_size=6)


@pytest.mark.parametrize(
    ("roles", "pattern"),
    [
        (words.SPLIT_ON_WHITESPACE, r"[^ \n]+"),
        (words.DROP_PUNCTUATION, r"[aB1é😀]+"),
        (words.ISOLATE_PUNCTUATION, r"[aB1é😀]+|[.\x00]"),
    ],
    ids=["between spaces", "without punctuation", "punctuation apart"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_words_and_hashes_match_regex_tokenization(roles, pattern, texts):
    result = words.split_words(pa.array(texts, pa.string()), roles)
    expected = [re.findall(pattern, text or "") for text in texts]
    tokens = [
        result.data[start:end].decode()
        for start, end in zip(result.starts, result.ends)
    ]
    assert tokens == sum(expected, [])
    assert result.counts.tolist() == [len(matches) for matches in expected]
    hashes = words.word_hashes(result).tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), min_size=4, max_size=60))
def test_span_hashes_match_iff_spans_are_equal(tokens):
    starts = np.arange(len(tokens) - 3)
    hashes = words.span_hashes(
        arrays.mix64(np.array(tokens, np.uint64)), starts, starts + 4
    ).tolist()
    spans = [tuple(tokens[start : start + 4]) for start in starts]
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


def test_slice_text_batches_preserves_rows_and_limits_batch_size():
    texts = ["x" * 30, None, "", "y" * 500, *["z" * 30] * 9]
    slices = list(arrays.slice_text_batches([pa.record_batch({"text": texts})], 100))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert max(len(batch) for batch in slices) <= 4
