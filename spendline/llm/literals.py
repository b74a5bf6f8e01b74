"""Exact substring matching for benchmark items that are too short for word-level comparison.

As elsewhere, matching ignores ASCII punctuation, ASCII case and repeated whitespace.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa

from spendline.llm.words import DROP_PUNCTUATION

_SEPARATORS_TO_SPACES = bytes(
    code if role else ord(" ") for code, role in enumerate(DROP_PUNCTUATION)
)


class SearchLiteral(NamedTuple):
    """A benchmark item's row, with its text and answer normalized by :func:`normalize_texts`."""

    row: int
    text: bytes
    answer: bytes


class LiteralMatch(NamedTuple):
    """A match of an item. ``copied`` is its text, plus its answer if that follows closely."""

    start_word: int
    copied: bytes
    answer_follows: bool


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and join its words with single spaces."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [
        b" ".join(text.translate(_SEPARATORS_TO_SPACES).lower().split())
        for text in encoded
    ]


def build_literal_matcher(
    literals: list[SearchLiteral], max_answer_gap: int
) -> Callable[[pa.Array], Iterator[tuple[tuple[int, int], LiteralMatch]]]:
    """Build a function that yields the best match for each (text index, literal row) pair.

    A single Aho-Corasick pass over each text selects the candidate literals to verify.
    """
    literals_by_text = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for literal in literals:
        literals_by_text[literal.text].append(literal)
        automaton.add_word(literal.text.decode("latin-1"), literal.text)
    automaton.make_automaton()

    def find_matches(texts: pa.Array) -> Iterator[tuple[tuple[int, int], LiteralMatch]]:
        for text_index, text in enumerate(normalize_texts(texts) if literals else []):
            for candidate in {
                candidate for _, candidate in automaton.iter(text.decode("latin-1"))
            }:
                for literal in literals_by_text[candidate]:
                    if match := _find_best_match(text, literal, max_answer_gap):
                        yield (text_index, literal.row), match

    return find_matches


def _find_best_match(
    text: bytes, literal: SearchLiteral, max_answer_gap: int
) -> LiteralMatch | None:
    question = _word_boundary_pattern(literal.text)
    answer = _word_boundary_pattern(literal.answer)
    match = re.search(question, text)
    matched_text = literal.text
    if not match:
        return None
    answer_follows = bool(
        literal.answer and re.compile(answer).search(text, match.end())
    )
    if answer_follows and (
        qa_match := re.search(b"%b.{0,%d}%b" % (question, max_answer_gap, answer), text)
    ):
        match = qa_match
        matched_text = b" ".join([literal.text, literal.answer])
    return LiteralMatch(
        text.count(b" ", 0, match.start()), matched_text, answer_follows
    )


def _word_boundary_pattern(phrase: bytes) -> bytes:
    """Build a regex with word boundaries only at ASCII ends; other scripts may not use spaces."""
    return (
        rb"\b" * phrase[:1].isascii()
        + re.escape(phrase)
        + rb"\b" * phrase[-1:].isascii()
    )
