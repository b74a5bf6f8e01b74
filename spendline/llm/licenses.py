"""Licence notice detection using only built-in DataFrame functions.

Fixed phrases are matched as consecutive words. Notices, which may be rewrapped, reordered or filled
in, are matched by an exact set-containment join between text blocks and templates, using the
prefix, length and positional filters of Xiao et al. ("Efficient similarity joins for near
duplicate detection", 2008). Texts are tokenized once, and later steps read only the few words that
occur in a phrase or template, along with their positions.

Sets ignore word order, and notices in the same licence family differ by only a word or two. Matches
are therefore also scored by the fraction of template bigrams they contain, and the best is kept.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    nvl,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from spendline.llm.tables import lower_ascii, row_key, stored

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_FSF_ATTRIBUTION = "as published by the Free Software Foundation"

# (label, text) pairs with the standard notice or a distinctive sentence of common public licences.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2.0", "under the GNU General Public License, version 2"),
    ("gpl-2.0", f"GNU General Public License {_FSF_ATTRIBUTION}; either version 2"),
    ("gpl-3.0", "under the GNU General Public License, version 3"),
    ("gpl-3.0", f"GNU General Public License {_FSF_ATTRIBUTION}, either version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    ("lgpl", "Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy "
        "of this software and associated documentation files",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_INDEX_SCHEMA = (
    "array<struct<label: string, stride: int, token: int, needed: int, "
    "template: array<int>, template_pairs: array<string>>>"
)
# The only non-ASCII character whose lowercase form is entirely ASCII.
_KELVIN_SIGN = "\u212a"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Label each document with the licence phrases and notices in its text.

    Returns for each row ``doc_id``, ``n_words``, ``places`` (the starting ``word`` index and
    ``label`` of each phrase match), ``notices`` (the ``label``, ``block_start`` and ``containment``
    of each block that matches a template) and ``score``, the maximum containment or 0.

    A match counts as a notice if it contains at least half of its template's bigrams and no
    overlapping match of a related template scores higher, or scores the same and is more specific.
    Remaining ties are all kept.

    Null text is treated as empty. Rows with null or duplicate ids are processed normally. Texts are
    never truncated, so each must fit in a task's memory. Other columns are ignored, and empty input
    returns no rows.
    """
    tokenized_templates = _tokenize_templates(templates, min_percent)
    texts = _with_known_words(docs, [*phrases, *(text for _, text in templates)])
    notice = struct("block_start", "label", "containment")
    doc_notices = (
        _best_matches(
            stored(_containment_join(texts, tokenized_templates, min_percent)),
            tokenized_templates,
        )
        .groupBy("row_key")
        .agg(
            sort_array(collect_set(notice)).alias("notices"),
            F.max("containment").alias("score"),
        )
    )
    positions = [
        _phrase_positions(col("known"), phrase, label)
        for phrase, label in phrases.items()
    ]
    empty_positions = array().cast("array<struct<word: int, label: string>>")
    return (
        texts.withColumn("places", sort_array(concat(empty_positions, *positions)))
        .join(doc_notices, "row_key", "left")
        .withColumns(
            {"notices": coalesce("notices", array()), "score": zeroifnull("score")}
        )
        .drop("row_key", "known")
    )


def matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Find all text blocks containing at least ``min_percent`` of a template's distinct words.

    Blocks are twice the template length with 50% overlap, so any copy of it fits within one block.
    Returns ``doc_id``, ``row_key``, ``block_start`` (a word index), ``label`` and ``containment``.
    Duplicate rows are reported once.
    """
    tokenized_templates = _tokenize_templates(templates, min_percent)
    matches = _containment_join(
        _with_known_words(docs, (text for _, text in templates)),
        tokenized_templates,
        min_percent,
    )
    return matches.select("doc_id", "row_key", "block_start", "label", "containment")


def split_words(text: str) -> list[str]:
    """Tokenize and lowercase a phrase or template the same way as the documents."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _tokenize_templates(
    templates: Sequence[tuple[str, str]], min_percent: int
) -> list[tuple[str, list[str]]]:
    tokenized = [(label, split_words(text)) for label, text in templates]
    if (
        not 0 < min_percent <= 100
        or not tokenized
        or not all(words for _, words in tokenized)
    ):
        raise ValueError(
            "percent must lie in 1..100, and there must be templates, all with words"
        )
    return tokenized


def _with_known_words(docs: DataFrame, search_texts: Iterable[str]) -> DataFrame:
    """Return each row's ``n_words`` and ``known``, its words in ``search_texts`` with positions."""
    vocabulary = sorted({word for text in search_texts for word in split_words(text)})
    text = coalesce("text", lit(""))
    lowercased = lower_ascii(text)
    if all(word.isascii() for word in vocabulary):
        # Unicode lowercasing is much faster and, Kelvin sign aside, adds no vocabulary matches.
        lowercased = when(text.contains(_KELVIN_SIGN), lowercased).otherwise(
            lower(text)
        )

    def to_known_word(word: Column, position: Column) -> Column:
        return when(
            word.isin(vocabulary), struct(position.alias("place"), word.alias("word"))
        )

    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    return stored(
        docs.select("doc_id", row_key().alias("row_key"), words.alias("words")).select(
            "doc_id",
            "row_key",
            size("words").cast("long").alias("n_words"),
            array_compact(transform("words", to_known_word)).alias("known"),
        )
    )


def _containment_join(
    texts: DataFrame, templates: Sequence[tuple[str, list[str]]], min_percent: int
) -> DataFrame:
    vocabulary = _sort_by_corpus_frequency(
        texts, {word for _, words in templates for word in words}
    )
    entries = _prefix_entries(templates, vocabulary, min_percent)
    prefix_index = texts.sparkSession.range(1).select(
        inline(from_json(lit(json.dumps(entries)), _INDEX_SCHEMA))
    )
    prefix_words = lit(sorted({vocabulary[entry["token"]] for entry in entries}))
    candidates = texts.filter(arrays_overlap("known.word", prefix_words))
    # Both broadcast tables are built from the templates alone, so they don't grow with the corpus.
    by_stride = prefix_index.groupBy("stride").agg(
        F.min("needed").alias("least_needed"),
        array_distinct(flatten(collect_set("template"))).alias("token"),
    )
    word_strides = by_stride.withColumn("token", explode("token")).withColumn(
        "word", get(lit(vocabulary), "token")
    )

    n_tokens = size("tokens")
    min_overlap = col("least_needed")
    prefix = F.slice("tokens", lit(1), n_tokens - min_overlap + 1)
    positional_filter = n_tokens - col("position") >= col("needed")
    shared_tokens = array_intersect("tokens", "template")
    n_shared_bigrams = size(array_intersect("pairs", "template_pairs"))
    return (
        _build_blocks(candidates, broadcast(word_strides))
        .filter(n_tokens >= min_overlap)
        .select("*", posexplode(prefix).alias("position", "token"))
        .join(broadcast(prefix_index), ["stride", "token"])
        .filter(positional_filter)
        # Emit each block-template pair only at its rarest shared token to avoid deduplicating.
        .filter(
            (size(shared_tokens) >= col("needed"))
            & (array_min(shared_tokens) == col("token"))
        )
        .select(
            "doc_id",
            "row_key",
            "block_start",
            (col("block_start") + 2 * col("stride")).alias("block_end"),
            "label",
            "template",
            (size(shared_tokens) / size("template")).alias("containment"),
            nvl(try_divide(n_shared_bigrams, size("template_pairs")), lit(1.0)).alias(
                "in_order"
            ),
        )
    )


def _best_matches(
    matches: DataFrame, templates: Sequence[tuple[str, list[str]]]
) -> DataFrame:
    """Keep matches with a bigram score of at least 0.5 and no better overlapping related match."""
    max_block_length = 2 * max(len(words) for _, words in templates)
    binned_matches = matches.filter("in_order >= 0.5").select(
        "row_key",
        floor(col("block_start") / max_block_length).alias("zone"),
        struct("*"),
    )
    current = col("own")
    other = col("rival")
    bin_id = col("zone")
    nearby_matches = binned_matches.withColumn(
        "zone", explode(sequence(bin_id - 1, bin_id + 1))
    )
    n_current = size(current["template"])
    n_other = size(other["template"])
    n_shared = size(array_intersect(current["template"], other["template"]))
    is_more_specific = (
        (other["in_order"] == current["in_order"])
        & (n_shared == n_current)
        & (n_other > n_current)
    )
    join_conditions = [
        expr("row_key = rival_key AND zone = rival_zone AND own.label != rival.label"),
        expr("own.block_start < rival.block_end AND rival.block_start < own.block_end"),
        2 * n_shared > least(n_current, n_other),
        (other["in_order"] > current["in_order"]) | is_more_specific,
    ]
    return (
        binned_matches.toDF("row_key", "zone", "own")
        .join(
            nearby_matches.toDF("rival_key", "rival_zone", "rival"),
            join_conditions,
            "left_anti",
        )
        .select("own.*")
    )


def _phrase_positions(known_words: Column, phrase: str, label: str) -> Column:
    phrase_words = split_words(phrase)

    def starts_phrase(first: Column, index: Column) -> Column:
        word_matches = (
            get(known_words, index + i)["word"] == word
            for i, word in enumerate(phrase_words)
        )
        last_offset = len(phrase_words) - 1
        is_contiguous = (
            get(known_words, index + last_offset)["place"]
            == first["place"] + last_offset
        )
        return reduce(and_, word_matches) & is_contiguous

    return transform(
        F.filter(known_words, starts_phrase),
        lambda first: struct(first["place"].alias("word"), lit(label).alias("label")),
    )


def _sort_by_corpus_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by corpus frequency, rarest first. Other words can never match."""
    occurrences = texts.select(explode("known.word").alias("word"))
    frequency = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _prefix_entries(
    templates: Sequence[tuple[str, list[str]]], vocabulary: list[str], min_percent: int
) -> list[dict]:
    """Build index entries for each template's rarest tokens. A match must contain at least one."""
    rank = {word: index for index, word in enumerate(vocabulary)}
    entries = []
    for label, words in templates:
        tokens = sorted({rank[word] for word in words})
        min_overlap = -(-min_percent * len(tokens) // 100)
        bigrams = sorted({" ".join(pair) for pair in pairwise(words)})
        entry = {"label": label, "stride": len(words), "needed": min_overlap}
        entry |= {"template": tokens, "template_pairs": bigrams}
        entries += [
            entry | {"token": token}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return entries


def _build_blocks(texts: DataFrame, word_strides: DataFrame) -> DataFrame:
    """Group words into overlapping blocks of length ``2 * stride`` for each of their strides.

    Each block has a ``block_start``, distinct ``tokens`` as ascending ranks, and bigram ``pairs``.
    """

    def with_bigram(entry: Column, index: Column) -> Column:
        next_entry = get("known", index + 1)
        bigram = concat_ws(" ", entry["word"], next_entry["word"])
        return entry.withField(
            "pair", when(next_entry["place"] == entry["place"] + 1, bigram)
        )

    stride = col("stride")
    aligned_start = col("place") - col("place") % stride
    max_start = greatest(col("n_words") - stride - 1, lit(0))
    return (
        texts.select(
            "doc_id", "row_key", "n_words", inline(transform("known", with_bigram))
        )
        .join(word_strides, "word")
        .withColumn(
            "block_start", explode(array(aligned_start - stride, aligned_start))
        )
        .filter(col("block_start").between(0, max_start))
        .groupBy("row_key", "doc_id", "stride", "least_needed", "block_start")
        .agg(
            sort_array(collect_set("token")).alias("tokens"),
            collect_set("pair").alias("pairs"),
        )
    )
