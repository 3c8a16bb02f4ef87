"""Example and property-based tests for patience alignment, and tests for license detection."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from duebook.llm.licenses import patience_alignment, scan_licenses
from tests.llm.corpus import (
    documents,
    generate_long_text,
    generate_text,
    read_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def run_license_scan(spark, texts, *options):
    return sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), *options).collect()
    )


def test_aligns_repeated_word_when_unique_within_gap():
    text = "late the cat and the odd dog".split()
    template = "the cat the dog late".split()
    assert patience_alignment(text, template) == [(1, 0), (2, 1), (4, 2), (6, 3)]


@settings(database=None)
@given(st.text("abcde", max_size=12), st.text("abcde", max_size=12))
def test_alignment_is_common_subsequence(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(patience_alignment(text, text)) == len(text)


@settings(database=None)
@given(st.permutations("abcdefg"))
def test_alignment_of_unique_words_is_longest_increasing_subsequence(text):
    increasing_lengths = [
        n
        for n in range(8)
        for subseq in combinations(text, n)
        if list(subseq) == sorted(subseq)
    ]
    assert len(patience_alignment(text, "abcdefg")) == max(increasing_lengths)


def test_distinguishes_all_standard_notices(spark):
    padding = generate_text(random.Random(1), 30)
    texts = [
        f"{padding} {template.text.upper()} {padding}"
        for template in STANDARD_TEMPLATES
    ]
    actual = [
        [(n.license, n.coverage) for n in row.notices]
        for row in run_license_scan(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in STANDARD_TEMPLATES]


def test_handles_edited_repeated_and_misleading_notices(spark):
    mit = "Released under the MIT License"
    filler = generate_long_text()
    rows = run_license_scan(
        spark,
        [
            "# Licensed to you under the\n# Apache Licence, Version 2.0",
            f"{mit}. {mit}. {filler} 🙂 All rights reserved.",
            "Released under the ISC License. MIT is a school, and Apache a helicopter.",
            "Licensed under the Apache License, Version 1.0",
        ],
    )
    assert rows[0][1:] == ("Apache-2.0", 7 / 8, [("Apache-2.0", 7 / 8, 2, 57)])
    last_offset = 2 * len(f"{mit}. ") + len(filler) + 3
    assert [(n.start, n.end) for n in rows[1].notices] == [
        (0, 30),
        (32, 62),
        (last_offset, last_offset + 19),
    ]
    assert [row.license for row in rows[1:]] == ["MIT", None, None]


def test_tolerates_insertions_only_up_to_twice_notice_length_on_either_side(spark):
    def insert_filler_words(notice, position, n_inserted):
        words = notice.split()
        return " ".join(
            [
                padding,
                *words[:position],
                *["other"] * n_inserted,
                *words[position:],
                padding,
            ]
        )

    padding = generate_text(random.Random(1), 30)
    mit = "Released under the MIT License"
    within_limit = ["Released under the terms and conditions of the MIT License"]
    within_limit += [
        insert_filler_words(mit, position, n)
        for position in range(1, 5)
        for n in range(1, 6)
    ]
    over_limit = [
        insert_filler_words(mit, 3, 7),
        insert_filler_words(mit, 4, 7),
        insert_filler_words("All rights reserved", 1, 4),
    ]
    actual = [row[1:3] for row in run_license_scan(spark, within_limit + over_limit)]
    assert actual == [("MIT", 1.0)] * len(within_limit) + [(None, 0.0)] * len(
        over_limit
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = with_edge_case_rows(["MIT " * 20_000])
    actual = scan_licenses(documents(spark, rows)).collect()
    assert_same_rows(actual, [(doc_id, None, 0.0, []) for doc_id, _ in rows])
    assert run_license_scan(spark, []) == []


def test_matches_and_validates_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "Hausrecht", "Für dieses Werk gilt unser Hausrecht")
    ]
    assert run_license_scan(
        spark, ["FÜR das Werk gilt unser Hausrecht"], custom_templates
    )[0][1:3] == ("House", 5 / 6)
    with pytest.raises(ValueError, match="key words"):
        run_license_scan(spark, [], [LicenseTemplate("House", "absent", "some text")])


def test_query_finds_exactly_the_notices_in_sample_corpus(spark, data_root):
    license_by_phrase = {
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs = read_rows(data_dir := data_root / "sf0.01", "documents", "doc_id", "text")
    expected = {
        (doc_id, name)
        for doc_id, text in docs
        for phrase, name in license_by_phrase.items()
        if phrase in text
    }
    rows = queries.license_notices(spark, str(data_dir)).collect()
    assert (
        expected
        and {(row.doc_id, n.license) for row in rows for n in row.notices} == expected
    )
