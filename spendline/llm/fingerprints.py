"""Document fingerprinting with spot signatures, using only built-in DataFrame functions.

A signature combines a common word, the *anchor*, with a chain of the content words that follow it
(Theobald, Siddharth and Paepcke, "SpotSigs", 2008). Anchors are frequent in prose and rare in
menus, tables and footers, so a page keeps its fingerprint when only its boilerplate changes.
:mod:`spendline.llm.spot_matching` groups documents by these fingerprints.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    floor,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spendline.llm.tables import bound

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHOR_WORDS = tuple("""
    a an the is are was were be been has have had
    der die das ein eine ist sind war hat
    le la les un une est sont était ont
    el los las una es son era está
    """.split())

# Other function words in those languages, skipped when building a chain.
STOP_WORDS = tuple("""
    and as at by for from in it not of on or that this to with
    als auf dem den des für im mit nicht sich und von zu
    au avec dans de du en et par pas pour que qui sur
    al con del lo no para por se su y
    """.split())

# Chinese and Japanese have no spaces between words, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
_HEX_DIGITS = 16


class SpotSignatureConfig(NamedTuple):
    """Settings for spot signature extraction.

    A chain has ``chain_length`` words: every ``distance``-th content word after its anchor.

    Very short texts, tables and unsupported languages have too few anchors to be distinguished.
    Their fingerprints are padded with fallback chains that start at a content word, up to
    ``min_signatures`` or one signature per ``sparsest`` content words, whichever is greater. The
    chains with the lowest hashes are selected, so similar texts get similar padding.
    """

    anchors: Sequence[str] = ANCHOR_WORDS
    stop_words: Sequence[str] = STOP_WORDS
    distance: int = 1
    chain_length: int = 2
    min_signatures: int = 16
    sparsest: int = 32


def fingerprint_documents(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``signatures`` (see :func:`spot_signatures`) for each row.

    Rows with null or duplicate ids get no special handling, other columns are ignored, and empty
    input returns no rows. Does not trigger a shuffle.
    """
    return docs.select(
        "doc_id", spot_signatures(col("text"), config).alias("signatures")
    )


def spot_signatures(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the distinct signatures of a text as 64-bit hashes in ascending order.

    Words are lowercased runs of letters and digits. Chains are truncated at the end of the text,
    and anchors with an empty chain are skipped. A text without content words gets one signature,
    the hash of the full text; a null or blank text gets none. Texts are processed in linear time
    and never truncated, so each must fit in a task's memory.
    """
    if min(config.distance, config.chain_length, config.sparsest) < 1:
        raise ValueError("distance, chain_length and sparsest must be at least 1")
    stop_words = sorted(set(config.stop_words) - set(config.anchors))

    def extract_signatures(full_text: Column) -> Column:
        words = regexp_extract_all(lower(full_text), lit(_WORD_PATTERN), 0)
        filtered_words = F.filter(words, lambda word: ~word.isin(stop_words))
        fallback = when(full_text.rlike(r"\S"), array(xxhash64(full_text))).otherwise(
            array()
        )
        return bound(
            bound(filtered_words, lambda tokens: _chain_signatures(tokens, config)),
            lambda signatures: when(size(signatures) > 0, signatures).otherwise(
                fallback
            ),
        )

    return sort_array(bound(coalesce(text, lit("")), extract_signatures))


def _chain_signatures(words: Column, config: SpotSignatureConfig) -> Column:
    """Compute signatures from an array containing only anchors and content words."""
    offsets = [config.distance * i - 1 for i in range(1, config.chain_length + 1)]

    def build_signatures(parts: Column) -> Column:
        anchor_positions = parts["places"]
        content = parts["content"]

        def hash_chain(anchor: Column, chain_start: Column) -> Column:
            return xxhash64(
                anchor, *(get(content, chain_start + offset) for offset in offsets)
            )

        def hash_anchor_chain(pos: Column, n_earlier_anchors: Column) -> Column:
            chain_start = pos - n_earlier_anchors
            has_chain = chain_start + offsets[0] < size(content)
            return when(has_chain, hash_chain(get(words, pos), chain_start))

        def pad_signatures(signatures: Column) -> Column:
            n_required = greatest(
                floor(size(content) / config.sparsest), lit(config.min_signatures)
            )
            n_missing = (n_required - size(signatures)).cast("int")
            fallback_hashes = transform(
                content, lambda word, pos: hash_chain(word, pos + 1)
            )
            padding = F.slice(
                sort_array(array_distinct(fallback_hashes)), lit(1), n_missing
            )
            return when(n_missing > 0, concat(signatures, padding)).otherwise(
                signatures
            )

        return bound(
            array_distinct(
                array_compact(transform(anchor_positions, hash_anchor_chain))
            ),
            pad_signatures,
        )

    anchors = list(config.anchors)
    masked_positions = transform(
        words, lambda word, pos: when(word.isin(anchors), pos).otherwise(-1)
    )
    parts = struct(
        array_remove(masked_positions, -1).alias("places"),
        F.filter(words, lambda word: ~word.isin(anchors)).alias("content"),
    )
    return bound(parts, build_signatures)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1. Two empty sets score 1."""

    def compute_similarity(intersection_size: Column) -> Column:
        union_size = size(left) + size(right) - intersection_size
        return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    return bound(size(array_intersect(left, right)), compute_similarity)


def encode_signatures(signatures: Column) -> Column:
    """Encode a signature set as a single string with 16 hex digits per signature."""
    return array_join(
        transform(signatures, lambda s: lpad(F.hex(s), _HEX_DIGITS, "0")), ""
    )


def decode_signatures(fingerprint: Column) -> Column:
    """Decode a string produced by :func:`encode_signatures` into a signature set."""
    hex_strings = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(
        hex_strings, lambda signature: conv(signature, 16, -10).cast("long")
    )
