"""Exact Jaccard similarity join of documents on their word shingle sets.

Similar pairs (links) are found with the count-vector R-tree in :mod:`spendline.llm.count_tree`. A
corpus does not fit in one tree, so this module selects which sets to compare in three steps, none
of which introduces false negatives:

1. Deduplication: documents with identical sets are collapsed into one node.
2. Pruning: a set is skipped if too many of its shingles are unique to it for any match to exist.
3. Prefix filtering: the remaining sets sort their shingles by ascending frequency. Similar sets
   share a shingle in their prefixes, so each set is assigned to the cells of its prefix shingles.

In dense near-duplicate clusters, pairs that are close enough to the cluster's consensus set are
guaranteed to match and skip the tree search.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, struct, when, zeroifnull

from spendline.llm import arrays, count_tree, links
from spendline.llm.balls import Metric
from spendline.llm.postings import bucket_count
from spendline.llm.private_hashes import count_private_hashes
from spendline.llm.tables import (
    with_join_hint,
    row_key,
    skew_join,
    stored,
    exclude_rows,
)
from spendline.llm.words import (
    SPLIT_ON_WHITESPACE,
    span_hashes,
    split_words,
    word_hashes,
)


def cluster_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_nodes: int = 768
) -> DataFrame:
    """Cluster documents by linking shingle sets with Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. A null or blank text has no shingles and no links.
    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component), ``n_links`` (the number of other rows directly linked) and ``row_key``.

    Duplicate rows are treated like any other exact match. A row with a null id is linked as usual
    but never supplies the component id. Shingles are compared by 64-bit hash. ``tile_nodes`` only
    affects task size. Texts are never truncated, so each must fit in a task's memory. Other columns
    are ignored, and empty input returns no rows.
    """
    labelled = _labelled_rows(docs, shingle_words, percent, tile_nodes)
    return labelled.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "n_links", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`cluster_by_jaccard`.

    Rows without links are always kept. Ties on id are broken by a hash of the text, and only one
    copy of a duplicated row is kept.
    """
    linked = _labelled_rows(docs, shingle_words, percent).filter("n_links > 0")
    members = stored(linked.groupBy("component", "id", "row_key").count())
    sort_key = struct(col("id").isNull(), "id", "row_key", "count")
    representatives = stored(
        members.groupBy("component")
        .agg(F.min(sort_key).alias("first"))
        .select("first.row_key", "first.count")
    )
    rows_to_drop = members.join(
        representatives.filter("count = 1"), "row_key", "left_anti"
    )
    retained_docs = exclude_rows(docs, rows_to_drop)
    duplicate_keys = representatives.filter("count > 1").select("row_key")
    if duplicate_keys.isEmpty():
        return retained_docs
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    deduplicated = keyed_docs.join(
        with_join_hint(duplicate_keys), "row_key"
    ).dropDuplicates(["row_key"])
    return retained_docs.union(deduplicated.select("row.*"))


def _labelled_rows(
    docs: DataFrame, width: int, percent: int, tile_nodes: int = 768
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and percent must lie in 1..100"
        )
    doc_id = col("doc_id").cast("long").alias("id")
    texts = docs.select(doc_id, row_key().alias("row_key"), "text")
    profiles = texts.mapInArrow(
        partial(_profile_sets, width),
        "id long, row_key long, n_shingles long, high long, low long",
    )
    node = when(col("n_shingles") > 0, struct("high", "low"))
    doc_nodes = stored(profiles.withColumn("node", node).drop("high", "low"))
    node_counts = stored(
        links.count_copies(doc_nodes, smallest=("row_key", "n_shingles"))
    )
    sets = stored(
        _candidate_sets(texts.drop("id"), doc_nodes, node_counts, width, percent)
    )
    similarity_links = links.find_links(
        sets,
        _anchors(sets, percent),
        partial(count_tree.similar_pairs, percent),
        Metric(1 - percent / 100, "long", _majority_shingles, _jaccard_distances),
        tile_nodes,
    )
    return links.label_rows(
        doc_nodes, node_counts.drop("row_key", "n_shingles"), similarity_links
    )


def _candidate_sets(
    texts: DataFrame, doc_nodes: DataFrame, nodes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``node``, ``copies`` and ``content`` for the sets that could have a match.

    A set qualifies if at least ``percent`` of its shingles also occur in other sets. Each node is
    represented by the row with its ``row_key``, so duplicates are never joined to each other.
    """
    redundant_keys = (
        doc_nodes.select("row_key").distinct().join(nodes, "row_key", "left_anti")
    )
    representatives = texts.join(with_join_hint(redundant_keys), "row_key", "left_anti")
    private_counts = count_private_hashes(
        representatives, partial(_shingle_sets, width=width), bucket_count(texts)
    )
    size = col("n_shingles")
    candidates = (
        nodes.join(private_counts, "row_key", "left")
        .filter(100 * (size - zeroifnull("private")) >= percent * size)
        .select("row_key", "node", "copies")
    )
    schema = f"node {links.NODE_TYPE}, copies long, content array<long>"
    return (
        texts.join(with_join_hint(candidates), "row_key")
        .select("node", "copies", "text")
        .distinct()
        .mapInArrow(partial(_emit_shingle_sets, width), schema)
    )


def _anchors(sets: DataFrame, percent: int) -> DataFrame:
    """Return the anchors of each set's least frequent shared shingles (prefix filtering).

    A shingle's anchor is the smallest ``node.high`` among the sets that contain it.
    """
    node_shingles = sets.select(
        "node",
        F.size("content").cast("long").alias("size"),
        explode("content").alias("shingle"),
    )
    shared_shingles = stored(
        node_shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node.high").alias("anchor"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("anchor")
    )
    return (
        skew_join(node_shingles, shared_shingles, ["shingle"])
        .groupBy("node", "size", "holders", "anchor")
        .count()
        # The suffix starting at a similar pair's rarest shared shingle contains their full overlap.
        .withColumn("from_here", F.sum("count").over(frequency_window))
        .filter(100 * col("from_here") >= percent * col("size"))
        .select("node", "size", "anchor")
        .distinct()
    )


def _majority_shingles(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, frequencies = np.unique(arrays.list_values(sets), return_counts=True)
    return shingles[2 * frequencies > len(sets)]


def _jaccard_distances(sets: pa.ChunkedArray, other: np.ndarray) -> np.ndarray:
    sizes = arrays.list_lengths(sets)
    is_shared = arrays.index_in(arrays.list_values(sets), other) >= 0
    intersection_sizes = arrays.run_sums(
        is_shared.astype(np.int64), arrays.lengths_to_offsets(sizes)
    )
    return 1 - intersection_sizes / (sizes + len(other) - intersection_sizes)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = split_words(texts, SPLIT_ON_WHITESPACE, lower=True)
    lengths = np.minimum(words.counts, width)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    text_indices = arrays.lengths_to_run_ids(counts)
    hashes = arrays.mix64(
        span_hashes(word_hashes(words), starts, starts + lengths[text_indices])
    )
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    distinct_indices = arrays.run_offsets(text_indices, hashes)[:-1]
    return hashes[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(counts)
    )


def _profile_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, arrays.SMALL_SLICE_BYTES):
        hashes, sizes = _shingle_sets(batch["text"], width)
        offsets = arrays.lengths_to_offsets(sizes)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "row_key": batch["row_key"],
                "n_shingles": sizes,
                "high": arrays.run_sums(hashes, offsets).view(np.int64),
                "low": arrays.run_sums(arrays.mix64(hashes), offsets).view(np.int64),
            }
        )


def _emit_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, arrays.SMALL_SLICE_BYTES):
        hashes, sizes = _shingle_sets(batch["text"], width)
        content = arrays.list_column(
            hashes.view(np.int64), arrays.lengths_to_offsets(sizes)
        )
        yield batch.drop_columns("text").append_column("content", content)
