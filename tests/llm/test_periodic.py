from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendline.llm.periodic import collapse_runs, find_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_text_rows,
    generate_words,
    split_on_whitespace,
)
from tests.support import assert_same_rows


def expected_periodic_runs(words, min_length=6, min_repeats=4):
    """Find all maximal periodic runs by brute force, keeping the smallest period of each."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        mismatches = [
            i for i in range(len(words) - period) if words[i] != words[i + period]
        ]
        for previous, end in zip([-1, *mismatches], [*mismatches, len(words) - period]):
            start, length = previous + 1, end - previous - 1 + period
            if length >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, length), period)
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_retained_words(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def repeated(parts):
    repeats = st.tuples(st.lists(parts, min_size=1, max_size=3), st.integers(1, 6))
    return repeats.map(lambda pair: ("".join(pair[0]) * pair[1])[:400])


NESTED_REPEATS = st.lists(
    st.recursive(st.text("abc", max_size=3), repeated), max_size=4
)


@settings(deadline=None, max_examples=300)
@given(NESTED_REPEATS.map("".join), st.integers(1, 8), st.integers(3, 6))
def test_find_runs_matches_brute_force_on_nested_repeats(
    words, min_length, min_repeats
):
    actual = find_runs(words, min_length, min_repeats)
    assert sorted(actual) == sorted(
        expected_periodic_runs(words, min_length, min_repeats)
    )


@pytest.mark.parametrize("min_repeats", [3, 4, 5])
def test_detects_minimum_length_run_at_any_period_and_offset(min_repeats):
    for period, start in product(range(1, 35), range(70)):
        words = [*range(-start, 0), *list(range(period)) * min_repeats]
        assert list(find_runs(words, 1, min_repeats)) == [
            (start, min_repeats * period, period)
        ]
        assert list(find_runs(words[:-1], 1, min_repeats)) == []


def test_yields_run_without_consuming_remaining_input():
    words = iter("xabababab!rest")
    assert next(find_runs(words, 6, 4)) == (1, 8, 2)
    assert "".join(words) == "rest"


def test_avoids_quadratic_time_on_long_repetitive_texts():
    assert list(find_runs("a" * 200_000, 6, 4)) == [(0, 200_000, 1)]
    runs = list(find_runs(("a" * 4999 + "b") * 20, 6, 4))
    assert len(runs) == 21 and (0, 100_000, 5000) in runs


def test_collapse_runs_matches_reference(spark):
    # Synthetic texts containing a consecutively repeated phrase.
    repetitive = [
        generate_words(n, 30)
        + generate_words(50 + n, 1 + n) * (2 + n % 5)
        + generate_words(n, 5)
        for n in range(30)
    ]
    texts = [
        *map(" ".join, repetitive),
        *EDGE_CASE_TEXTS,
        "é É " * 9,
        ("a " * 6 + "b ") * 4,
    ]
    rows = [*make_text_rows(texts), (None, texts[3]), (4, texts[4])]
    result = collapse_runs(documents(spark, rows)).collect()
    tokenized_rows = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                [*map(tuple, r.runs)],
                split_on_whitespace(r.kept_text),
            )
            for r in result
        ],
        [
            (
                doc_id,
                len(words),
                expected_periodic_runs(words),
                expected_retained_words(words, expected_periodic_runs(words)),
            )
            for doc_id, words in tokenized_rows
        ],
    )


def test_preserves_whitespace_in_retained_text(spark):
    long_text = " ".join(generate_words(1, 60_000))
    texts = [
        " Head\n\ngo\ton go on go on go on\nfoot \n",
        None,
        " \t",
        long_text + " end" * 30_000,
    ]
    result = (
        collapse_runs(documents(spark, make_text_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [r.kept_text for r in result] == [
        " Head\n\ngo\ton\nfoot \n",
        None,
        " \t",
        long_text + " end",
    ]
    assert collapse_runs(documents(spark, [])).isEmpty()
