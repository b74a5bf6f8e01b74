import hashlib
import random

import pytest

from spendline.llm import postings, queries, substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_text_rows,
    generate_words,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_rows


def expected_substring_report(rows, window):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        result.append((doc_id, len(words), len(removed), kept_text))
    return result


@pytest.mark.parametrize("window", [1, 4, 7])
def test_dedup_matches_brute_force_across_many_buckets(spark, monkeypatch, window):
    monkeypatch.setattr(postings, "_TEXT_BYTES_PER_BUCKET", 15_000)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A", "é."], k=rng.randrange(40))) for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 200), texts + EDGE_CASE_TEXTS))
    result = substrings.remove_duplicate_substrings(
        documents(spark, rows), window
    ).collect()
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                r.n_removed,
                " ".join(split_on_whitespace(r.kept_text)),
            )
            for r in result
        ],
        expected_substring_report(rows, window),
    )
    assert all(
        a.end < b.start for row in result for a, b in zip(row.removed, row.removed[1:])
    )


def test_report_contains_sha256_of_deduplicated_text(spark, tmp_path):
    passage = generate_words(0, 55)
    long_passage = generate_words(1, 60_000)
    texts = [
        "\n".join(passage),
        " \t"
        + "  ".join(generate_words(2, 9) + passage + generate_words(3, 5))
        + "\r\n",
        " ".join(passage[:19]),
        "again " * 50,
        " ".join(long_passage + passage[:20] + long_passage[100:200]),
    ]
    rows = make_text_rows(texts + EDGE_CASE_TEXTS)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (*r[:3], hashlib.sha256(r[3].encode()).hexdigest())
        for r in expected_substring_report(rows, 20)
    ]
    assert_same_rows(
        collect_rows(queries.substring_dedup(spark, str(tmp_path))), expected
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(5, "a b\nc")] * 4 + [(None, "x\ty a b c  z"), (7, "p q r"), (7, "p q r s")]
    result_df = substrings.remove_duplicate_substrings(documents(spark, rows), 3)
    actual = collect_rows(result_df.select("doc_id", "kept_text", "n_removed"))
    assert_same_rows(
        [r[:2] for r in actual if r[0] != 7], [(5, "a b\nc")] * 4 + [(None, "x\ty z")]
    )
    assert sorted(r[2] for r in actual if r[0] == 7) == [0, 3]
