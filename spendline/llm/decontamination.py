"""Detect documents that quote or paraphrase benchmark items.

Corpus passages are compared with benchmark passages by cosine similarity in the latent space of
:mod:`spendline.llm.latent`. Candidates are then verified at word level, by their longest common
subsequence (LCS) with the item and by whether they contain its answer. The exact bound in
:mod:`spendline.llm.coverage` skips both steps for pairs that cannot pass verification. Word n-grams
copied from an item are also looked up by hash, regardless of cosine. No text is shuffled.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendline.llm import arrays, latent, literals
from spendline.llm.coverage import CoverageBound, build_coverage_bound
from spendline.llm.runs import RunIndex, index_runs
from spendline.llm.tables import with_join_hint, row_key, stored, exclude_rows

# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese do not separate words with spaces.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3000-\u9fff\uff00-\uffef]"
)
_COMPARISON_BATCH_SIZE = 1 << 20
_MATCH_SCHEMA = (
    "doc_id long, row_key long, item_id long, item_key long, weak boolean, start_word long, "
    "cosine double, coverage double, lcs_share double, answer_share double"
)


class MatchCriteria(NamedTuple):
    """Thresholds for deciding whether a document span, 1.5 times an item's length, leaks the item.

    A passage is a candidate if its cosine is at least ``candidate`` times that of a verbatim copy.
    The span must then contain a ``coverage`` fraction of the item's words by weight. It is a
    quotation if the LCS covers a ``quotation`` fraction of the item. It is a paraphrase if the LCS
    covers a ``paraphrase`` fraction and an ``answer`` fraction of the answer's words by weight is
    also present. A match of ``excerpt_words`` consecutive words, or of the whole of a shorter item,
    always counts as a leak.

    Texts with fewer than ``min_words`` words, or in a script without spaces, are found by exact
    match. A match is a leak if it has at least ``min_words`` words or ``min_bytes`` bytes,
    including the answer if it follows within ``answer_gap`` bytes. Shorter matches may be
    coincidental and are flagged as *weak* evidence.
    """

    candidate: float = 0.4
    coverage: float = 0.6
    quotation: float = 0.8
    paraphrase: float = 0.45
    answer: float = 0.5
    excerpt_words: int = 16
    min_words: int = 5
    min_bytes: int = 30
    answer_gap: int = 32


class IndexConfig(NamedTuple):
    """Size settings for the benchmark index.

    The latent space has ``rank`` dimensions and is fitted on every passage of the corpus.

    A benchmark with over ``group_bytes`` of text or ``group_terms`` distinct words is split into
    groups, each with its own corpus scans. This bounds the size of the broadcast index, to about
    100 MB by default. Grouping does not affect an item's weights or verification.
    """

    rank: int = 128
    group_bytes: int = 4 << 20
    group_terms: int = 1 << 17


class _BenchmarkItem(NamedTuple):
    """An item's row index within its group, and the term ids of its text and answer."""

    row: int
    words: np.ndarray
    answer: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Index of the items that meet ``min_words``, with each passage's item, direction and norm."""

    space: latent.LatentSpace
    items: list[_BenchmarkItem]
    owners: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    bound: CoverageBound
    runs: RunIndex


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    sizes: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return one row per matching document and benchmark item, including ``weak`` matches.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the last
    quarter of the text. Returns ``doc_id``, ``row_key``, ``item_id``, ``item_key``, ``weak``,
    ``start_word`` and the evidence: ``cosine``, ``coverage``, ``lcs_share`` and ``answer_share``.
    ``cosine`` is null for leaks found only by exact match.

    There is no minimum item length or maximum text length, but each text must fit in task memory.
    Term weights use exact counts over the whole corpus. Null texts and texts with no words never
    match, on either side. Each distinct benchmark row is an item, regardless of its id, and is
    identified by ``item_key``. Documents with null or duplicate ids are searched as usual. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text"
    )
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = stored(
        benchmark.select(
            col("item_id").cast("long").alias("item_id"),
            "text",
            answer.cast("string").alias("answer"),
        )
        .distinct()
        .withColumn("item_key", xxhash64("item_id", "text", "answer"))
    )
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    match_dfs = [spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)]
    for rows in _iter_item_groups(items, sizes):
        item_keys = rows.select(["item_id", "item_key"]).to_pylist()
        payload = (
            item_keys,
            _build_index(rows, texts, criteria, sizes),
            _build_literals(rows, criteria),
        )
        group = spark.sparkContext.broadcast(payload)
        search = partial(_search_partition, group, criteria, to_arrow_schema(schema))
        match_dfs.append(stored(texts.mapInArrow(search, schema)))
        group.destroy()
    return reduce(DataFrame.union, match_dfs)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    sizes: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Flag the documents that leak a benchmark item, with one output row per input row.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (items leaked) and the maximum ``lcs_share``.
    ``n_weak`` counts the items with only weak evidence, which don't make a document contaminated.
    """
    match_stats = (
        benchmark_matches(docs, benchmark, criteria, sizes)
        .groupBy("row_key", "item_key", "weak")
        .agg(F.max(when(~col("weak"), col("lcs_share"))).alias("lcs_share"))
        .groupBy("row_key")
        .agg(
            count("lcs_share").alias("n_items"),
            F.max("lcs_share").alias("lcs_share"),
            count_if("weak").alias("n_weak"),
        )
    )
    return (
        docs.select("doc_id", row_key().alias("row_key"))
        .join(with_join_hint(match_stats), "row_key", "left")
        .select(
            "doc_id",
            col("lcs_share").isNotNull().alias("contaminated"),
            *(
                zeroifnull(name).alias(name)
                for name in ("n_items", "lcs_share", "n_weak")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    sizes: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Drop the documents that leak a benchmark item, preserving all columns.

    Weak matches are ignored. Set ``min_bytes=0`` to treat every exact match as a leak.
    """
    return exclude_rows(
        docs, benchmark_matches(docs, benchmark, criteria, sizes).where("NOT weak")
    )


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        matched = row & position_masks.get(word, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


def _iter_item_groups(items: DataFrame, sizes: IndexConfig) -> Iterator[pa.Table]:
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "text", "answer")))).first()[0] or 0
    )
    n_groups = math.ceil(n_bytes / sizes.group_bytes)
    for group_idx in range(n_groups):
        group = items.where(pmod("item_key", lit(n_groups)) == group_idx)
        stack = [group.toArrow().sort_by("item_key")]
        while stack:
            rows = stack.pop()
            if len(rows) > 1 and len(_vocabulary(rows)) > sizes.group_terms:
                stack += rows[: len(rows) // 2], rows[len(rows) // 2 :]
            elif len(rows):
                yield rows


def _vocabulary(rows: pa.Table) -> np.ndarray:
    word_hashes = [
        latent.split_passages(rows[name]).hashes for name in ("text", "answer")
    ]
    return np.unique(np.concatenate(word_hashes))


def _build_index(
    group: pa.Table, texts: DataFrame, criteria: MatchCriteria, sizes: IndexConfig
) -> _BenchmarkIndex | None:
    n_words = np.diff(latent.split_passages(group["text"]).offsets)
    eligible_indices = np.flatnonzero(n_words >= max(criteria.min_words, 1))
    if not len(eligible_indices):
        return None
    rows = group.take(eligible_indices)
    weights = latent.corpus_weights(texts, _vocabulary(rows))
    passages = latent.split_passages(rows["text"])
    answers = latent.split_passages(rows["answer"])
    terms = weights.terms_of(passages.hashes)
    items = [
        _BenchmarkItem(
            row, words, answer if len(answer) else words[3 * len(words) // 4 :]
        )
        for row, words, answer in zip(
            eligible_indices.tolist(),
            np.split(terms, passages.offsets[1:]),
            np.split(weights.terms_of(answers.hashes), answers.offsets[1:]),
        )
    ]

    # The corpus provides word co-occurrence statistics, but must not outweigh the benchmark.
    corpus_weight = min(1.0, math.sqrt(len(passages.grid) / max(weights.n_passages, 1)))
    benchmark_texts = texts.sparkSession.createDataFrame(
        rows.select(["text"])
    ).coalesce(1)
    training_texts = benchmark_texts.withColumn("weight", lit(1.0)).union(
        texts.select("text", lit(corpus_weight))
    )
    space = latent.fit_space(training_texts, weights, sizes.rank)

    hashes = np.split(passages.hashes, passages.offsets[1:-1])
    return _BenchmarkIndex(
        space,
        items,
        passages.owners,
        *space.project(passages.columns(terms)),
        build_coverage_bound(
            [(i.words, _span_length(i)) for i in items],
            weights.values,
            criteria.coverage,
        ),
        index_runs(
            (words, min(len(words), criteria.excerpt_words)) for words in hashes
        ),
    )


def _span_length(item: _BenchmarkItem) -> int:
    return len(item.words) * 3 // 2


def _build_literals(
    rows: pa.Table, criteria: MatchCriteria
) -> list[literals.SearchLiteral]:
    """Build exact-match patterns for items that are short or use a script without spaces."""
    normalized = zip(
        literals.normalize_texts(rows["text"]), literals.normalize_texts(rows["answer"])
    )
    return [
        literals.SearchLiteral(row, text, answer)
        for row, (text, answer) in enumerate(normalized)
        if 0 < len(text.split()) < criteria.min_words
        or _UNSPACED_SCRIPT_PATTERN.search(text.decode(errors="replace"))
    ]


def _find_candidates(
    index: _BenchmarkIndex,
    min_ratio: float,
    passages: latent.Passages,
    terms: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Return candidate (cosine, passage, item) matches in descending order of similarity."""
    eligible_passages, eligible_items = index.bound.reachable(passages, terms)
    query_ids = np.unique(eligible_passages)
    directions, norms = index.space.project(passages.columns(terms, query_ids))
    step = max(_COMPARISON_BATCH_SIZE // len(index.lengths), 64)
    candidates = []
    for chunk in (
        slice(start, start + step) for start in range(0, len(query_ids), step)
    ):
        cosines = directions[chunk] @ index.directions.T
        # For a verbatim copy among unrelated words, the cosine is its norm over the passage's norm.
        rows, columns = np.nonzero(
            cosines * norms[chunk, None] >= min_ratio * index.lengths
        )
        passage_ids, items = query_ids[chunk][rows], index.owners[columns]
        mask = np.isin(
            passage_ids << 32 | items, eligible_passages << 32 | eligible_items
        )
        candidates += zip(
            *(x[mask].tolist() for x in (cosines[rows, columns], passage_ids, items))
        )
    return sorted(candidates, reverse=True)


def _search_partition(
    group: Broadcast,
    criteria: MatchCriteria,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_keys, index, patterns = group.value
    matcher = literals.build_literal_matcher(patterns, criteria.answer_gap)
    for batch in arrays.slice_text_batches(batches, arrays.SMALL_SLICE_BYTES):
        matches = {
            pair: _literal_match_evidence(match, criteria)
            for pair, match in matcher(batch["text"])
        }
        matches |= _word_matches(index, criteria, batch["text"]) if index else {}
        rows = [
            {name: batch[name][doc_idx].as_py() for name in ("doc_id", "row_key")}
            | item_keys[row]
            | evidence
            for (doc_idx, row), evidence in matches.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _literal_match_evidence(
    match: literals.LiteralMatch, criteria: MatchCriteria
) -> dict:
    n_words = len(match.copied.split())
    n_bytes = len(match.copied)
    return {
        "weak": n_words < criteria.min_words and n_bytes < criteria.min_bytes,
        "start_word": match.start_word,
        "coverage": 1.0,
        "lcs_share": 1.0,
        "answer_share": float(match.answer_follows),
    }


def _word_matches(
    index: _BenchmarkIndex, criteria: MatchCriteria, column: pa.Array
) -> dict[tuple, dict]:
    """Return the evidence for each word-level match, keyed by (document index, item row)."""
    weights = index.space.weights
    passages = latent.split_passages(column)
    terms = weights.terms_of(passages.hashes)
    doc_terms = np.split(terms, passages.offsets[1:])
    matches = {}
    for cosine, passage, item_idx in _find_candidates(
        index, criteria.candidate, passages, terms
    ):
        doc_idx = int(passages.owners[passage])
        item = index.items[item_idx]
        if (doc_idx, item.row) in matches:
            continue
        passage_start = int(passages.grid[passage, 0] - passages.offsets[doc_idx])
        start = _best_span_start(doc_terms[doc_idx], passage_start, item, weights)
        evidence = _span_evidence(doc_terms[doc_idx], start, item, weights)
        if _is_contaminated(evidence, criteria):
            matches[doc_idx, item.row] = evidence | {"cosine": cosine}
    ngram_matches = index.runs.first_places(passages.hashes, passages.offsets)
    for (doc_idx, item_idx), (position, offset) in ngram_matches.items():
        item = index.items[item_idx]
        if (doc_idx, item.row) not in matches:
            matches[doc_idx, item.row] = _span_evidence(
                doc_terms[doc_idx], max(position - offset, 0), item, weights
            )
    return matches


def _is_in(words: np.ndarray, reference: np.ndarray) -> np.ndarray:
    reference_set = set(reference.tolist())
    return np.array([word in reference_set for word in words.tolist()], bool)


def _best_span_start(
    words: np.ndarray,
    passage_start: int,
    item: _BenchmarkItem,
    weights: latent.TermWeights,
) -> int:
    """Return the start of the span near a passage that best covers the item by term weight."""
    span_len = _span_length(item)
    region_start = max(passage_start - span_len, 0)
    region = words[region_start : passage_start + latent.PASSAGE_WORDS + span_len]
    # Cap each word's total weight at its weight in the item, so repeats don't skew the result.
    item_counts = Counter(item.words.tolist())
    region_counts = Counter(region.tolist())
    scales = [
        min(item_counts.get(word, 0) / region_counts[word], 1)
        for word in region.tolist()
    ]
    prefix_sums = np.concatenate([[0], np.cumsum(weights.values[region] * scales)])
    span_len = min(span_len, len(region))
    return region_start + int(
        np.argmax(prefix_sums[span_len:] - prefix_sums[:-span_len])
    )


def _span_evidence(
    words: np.ndarray, start: int, item: _BenchmarkItem, weights: latent.TermWeights
) -> dict:
    """Compute overlap metrics for the span from the first item word at or after ``start``."""
    span_len = _span_length(item)
    start += int(np.argmax(_is_in(words[start : start + span_len], item.words)))
    span_words = words[start : start + span_len]

    def weighted_containment(query: np.ndarray, reference: np.ndarray) -> float:
        query_weights = weights.values[query]
        return float(
            query_weights[_is_in(query, reference)].sum() / query_weights.sum()
        )

    return {
        "weak": False,
        "start_word": start,
        "coverage": weighted_containment(item.words, span_words),
        "lcs_share": lcs_length(item.words.tolist(), span_words.tolist())
        / len(item.words),
        "answer_share": weighted_containment(
            item.answer, words[start : start + span_len + len(item.answer)]
        ),
    }


def _is_contaminated(evidence: dict, criteria: MatchCriteria) -> bool:
    lcs_share = evidence["lcs_share"]
    is_paraphrase = (
        lcs_share >= criteria.paraphrase and evidence["answer_share"] >= criteria.answer
    )
    return evidence["coverage"] >= criteria.coverage and (
        lcs_share >= criteria.quotation or is_paraphrase
    )
