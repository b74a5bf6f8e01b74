"""Small test corpora. All text is synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import frame

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qi ro su ta ve wi xo zu".split()
_SHORT_WORDS = "the of and to in is it as".split()

# Column names that the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMNS = (
    "row row_key text_key words tokens score spans masked node id count label length piece start "
    "offset slot shard kept trusted trained turn tie removed rate weight content number "
    "node digest runs rank window component signature"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "\x00 nul\x1f  no-break space \u0085",
    "😀 Ünï İ K 日本語。﻿",
    "1234 5678 ... !!!",
    "x" * 70_000,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words: about a third are stop words, the rest synthetic and mostly rare."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]


def edited(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows and add the conflicting columns."""
    df = frame(spark, "doc_id long, text string, lang string", rows)
    extra_cols = {
        "n_chars": length("text").cast("long"),
        **dict.fromkeys(CONFLICTING_COLUMNS, lit("own")),
    }
    return df.repartition(partitions).withColumns(extra_cols)


def make_text_rows(texts: Iterable[str | None], first: int = 0) -> list[tuple]:
    """Return ``(id, text)`` rows with consecutive ids starting at ``first``."""
    return list(enumerate(texts, first))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def summarize_components(ids: list, edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component.

    Edges are pairs of row indices.
    """
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for row in range(len(ids)):
        if row not in component_ids:
            visited, frontier = {row}, {row}
            while (
                frontier := set().union(*(neighbours[node] for node in frontier))
                - visited
            ):
                visited |= frontier
            non_null_ids = [ids[node] for node in visited if ids[node] is not None]
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(len(neighbours[row]), component_ids[row]) for row in range(len(ids))]
