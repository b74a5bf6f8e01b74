from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendline.llm import jaccard, private_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    fold,
    make_text_rows,
    generate_words,
    split_on_whitespace,
)
from tests.support import frame, collect_rows

WORD_SETS = partial(jaccard._shingle_sets, width=1)
N_BUCKETS = 5


def expected_private_word_counts(rows):
    word_sets = [(key, set(split_on_whitespace(fold(text)))) for key, text in rows]
    doc_frequency = Counter(word for _, words in word_sets for word in words)
    return Counter(
        key for key, words in word_sets for word in words if doc_frequency[word] == 1
    )


def build_requests(rows, batch_size):
    table = pa.table(dict(zip(("row_key", "text"), zip(*rows))))
    requests = private_hashes._emit_hash_requests(
        WORD_SETS, N_BUCKETS, table.to_batches(batch_size)
    )
    return pa.Table.from_batches(requests)


def answer_requests(requests):
    def apply_per_group(table, key, func):
        groups = (table.filter(pc.field(key) == value) for value in table[key].unique())
        return pa.concat_tables(map(func, groups))

    responses = apply_per_group(requests, "bucket", private_hashes._find_private_hashes)
    counts = Counter()
    for row in apply_per_group(
        responses, "batch", private_hashes._aggregate_responses
    ).to_pylist():
        counts[row["row_key"]] += row["private"]
    return counts


def test_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(private_hashes, "_BATCH_BYTES", 3000)
    rows = make_text_rows(
        [" ".join(generate_words(n, 3 * n)) for n in range(80)] + EDGE_CASE_TEXTS,
        first=-9,
    )
    rows += rows[20:25]
    texts = frame(spark, "row_key long, text string", rows).repartition(3)
    counts = private_hashes.count_private_hashes(texts, WORD_SETS, N_BUCKETS)
    assert dict(collect_rows(counts)) == expected_private_word_counts(rows)


def test_batch_size_can_exceed_int16_range():
    rows = make_text_rows(
        f"own{n} pair{n // 2}" + f" extra{n}" * (n % 3) for n in range(40_000)
    )
    counts = answer_requests(build_requests(rows, len(rows)))
    expected = expected_private_word_counts(rows)
    assert counts <= expected
    # At this volume, allow for one or two collisions between half-width hashes.
    assert (expected - counts).total() <= 4


def test_duplicate_batches_have_no_private_hashes():
    rows = make_text_rows(" ".join(generate_words(n, 30)) for n in range(10))
    assert answer_requests(build_requests(rows * 2, len(rows))) == {}


def test_task_retry_with_different_batches_never_overcounts():
    rows = make_text_rows(" ".join(generate_words(n, 60)) for n in range(100))
    shuffled = [rows[n] for n in np.random.default_rng(0).permutation(len(rows))]
    in_first_attempt = pc.field("bucket") < 2
    attempts = [
        build_requests(rows, 7).filter(in_first_attempt),
        build_requests(shuffled, 9).filter(~in_first_attempt),
    ]
    counts = answer_requests(pa.concat_tables(attempts))
    assert counts and counts < expected_private_word_counts(rows)
