import random
import re

import pytest

from spendline.llm import licenses, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fold,
    make_text_rows,
    generate_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

NOTICES = [
    "CC BY",
    "cc-by_cc by. All Rights\nRESERVED; gnu general-public-license",
    "general public licenses, accby, all rights é reserved, ccé by",
    "by cc",
    "Licensed under the Apache\n# License, Version 2.0 (the License)",
    "Permission is hereby granted, free of charge, to anyone or any person obtaining a copy of "
    "this software and associated files",
    "Released under the Apache License",
]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def expected_base_report(doc_id, text):
    words = split(text)
    matches = [
        (start, label)
        for phrase, label in licenses.PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *bounds, ",".join(labels)


def test_license_scan_handles_edge_case_rows(spark, tmp_path):
    rows = make_text_rows(NOTICES + EDGE_CASE_TEXTS) + [
        (None, NOTICES[1]),
        (4, NOTICES[4]),
        (5, "other text"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_rows(queries.license_scan(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in report], [expected_base_report(*row) for row in rows]
    )
    assert_same_rows(
        [(row[0], *row[6:]) for row in report if row[6] != row[5] or row[7]],
        [(4, "apache-2.0", 1.0), (4, "apache-2.0", 1.0), (5, "mit", 18 / 19)],
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_filtered_block_search_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(14)]
    templates = [
        (f"t{n}", " ".join(rng.sample(vocabulary, n))) for n in (1, 3, 4, 5, 7, 8)
    ]
    texts = [
        rng.choices(vocabulary + ["other"] * 9, k=rng.randrange(50)) for _ in range(60)
    ]
    expected = [
        (doc_id, start, label, len(overlap) / len(template_words))
        for doc_id, words in enumerate(texts)
        for label, template_words in (
            (label, set(text.split())) for label, text in templates
        )
        for start in range(
            0, max(len(words) - len(template_words), 1), len(template_words)
        )
        for overlap in [
            template_words & set(words[start : start + 2 * len(template_words)])
        ]
        if 100 * len(overlap) >= percent * len(template_words)
    ]
    docs = documents(spark, make_text_rows(map(" ".join, texts)))
    actual = licenses.matching_blocks(docs, templates, percent).drop("row_key")
    assert_same_rows(collect_rows(actual), expected)


def test_reports_only_licenses_named_in_notice(spark):
    gpl_boilerplate = (
        "General Public License as published by the Free Software Foundation, either"
    )
    expected = {
        "She studied at MIT under the famous chemist and later got her driving license.": "",
        "The license MIT was under.": "",
        "Creative Commons Attribution 4.0 International License": "cc-by",
        "under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "under the GNU Lesser General Public License, version 3": "lgpl",
        f"under the terms of the GNU Lesser {gpl_boilerplate} version 3 of the License": "lgpl",
        f"under the terms of the GNU {gpl_boilerplate} version 3 of the License": "gpl-3.0",
        "under the GNU General Public License, version 2. See section 3.": "gpl-2.0",
        "Licensed under the Apache License, Version 2.0 or under the MIT License": "apache-2.0 mit",
    }
    cases = [
        (" ".join([*["x"] * n, text, "x"]), text)
        for text in expected
        for n in range(16)
    ]
    scanned = licenses.scan_licenses(
        documents(spark, make_text_rows(text for text, _ in cases))
    )
    for row, (text, notice) in zip(
        scanned.orderBy("doc_id").collect(), cases, strict=True
    ):
        assert {match.label for match in row.notices} == set(
            expected[notice].split()
        ), text


def test_detects_notice_at_any_offset(spark):
    notice = dict(licenses.TEMPLATES)["bsd"]
    texts = [
        " ".join([*generate_words(n, n), notice, *generate_words(-n, n % 3)])
        for n in [*range(70), 50_000]
    ]
    scanned = licenses.scan_licenses(documents(spark, make_text_rows(texts)))
    assert collect_rows(scanned.select("score").distinct()) == [(1.0,)]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(scanned)
    )


@pytest.mark.parametrize(
    ("phrase", "found", "missed"),
    [
        (
            "kit licence",
            "é KIT Licence",
            ["\u212ait licence", "K\u0130T licence", "kit é licence"],
        ),
        ("droits réservés", "DROITS RéSERVéS", ["DROITS RÉSERVÉS"]),
    ],
)
def test_case_folding_is_ascii_only(spark, phrase, found, missed):
    scanned = licenses.scan_licenses(
        documents(spark, make_text_rows([found, *missed])), {phrase: "own"}
    )
    assert collect_rows(scanned.where("size(places) > 0").select("doc_id")) == [(0,)]


def test_rejects_templates_without_words(spark):
    with pytest.raises(ValueError):
        licenses.matching_blocks(documents(spark, []), [("none", "...")])
