import itertools
import re

import pytest

from tallyhouse.llm import license_scan, queries
from tallyhouse.llm.license_scan import Banding, find_notices, scan_licenses
from tallyhouse.llm.license_templates import DEFAULT_TEMPLATES, Template
from tallyhouse.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    build_documents_df,
    get_physical_plan,
    prose,
    splits_skewed_join,
    with_conflicting_columns,
)


def split_normalized_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@pytest.mark.parametrize("shingles", [1, 2, 3, 4, 100])
def test_lsh_banding_meets_false_negative_bound(shingles):
    banding = Banding()
    assert (1 - banding.similarity(shingles) ** banding.rows) ** banding.bands(
        shingles
    ) <= banding.miss_probability


def test_every_template_matches_its_license_at_any_position(spark):
    cases = list(
        itertools.product(DEFAULT_TEMPLATES, [(0, 0), (0, 9), (31, 0), (40, 40)])
    )
    texts = [
        f"{prose(1, words_before)} {template.text.upper()} {prose(2, words_after)}"
        for template, (words_before, words_after) in cases
    ]
    actual = collect_sorted_rows(
        find_notices(build_documents_df(spark, texts)),
        "doc_id",
        "license",
        "containment",
    )
    assert actual == [
        (doc_id, template.license, 1.0) for doc_id, (template, _) in enumerate(cases)
    ]


def test_detects_common_short_notices(spark):
    # The projects and copyright holders in these notices are fictional.
    notices = [
        ("Pearcart is available under Apache License 2.0", "Apache-2.0"),
        ("The MIT License (MIT)", "MIT"),
        ("MIT license, 2021 Mira Sol", "MIT"),
        ("GNU General Public License v3.0", "GPL-3.0"),
        ("GNU Lesser General Public License v2.1 only", "LGPL-2.1"),
        ("GNU Affero General Public License v3.0", "AGPL-3.0"),
        ("Pearcart is distributed under GPLv2", "GPL-2.0"),
        ('BSD 3-Clause "New" or "Revised" License', "BSD-3-Clause"),
        ("Mira went to MIT and has a license to fish", None),
        ("an Apache 2.0 web server", None),
    ]
    cases = list(itertools.product(notices, [30, 31]))
    docs = build_documents_df(
        spark,
        [
            f"{prose(1, words_before)} {text} {prose(2)}"
            for (text, _), words_before in cases
        ],
    )
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "licenses") == [
        (doc_id, name) for doc_id, ((_, name), _) in enumerate(cases)
    ]


def test_computes_exact_containment_for_edited_notices(spark):
    notice = prose(5, 60, "bb")
    words = notice.split()
    texts = [
        " ".join("other" if n % step == 3 else word for n, word in enumerate(words))
        for step in range(5, 40)
    ]
    notice_bigrams = set(itertools.pairwise(split_normalized_words(notice)))
    containments = [
        len(notice_bigrams & set(itertools.pairwise(split_normalized_words(text))))
        / len(notice_bigrams)
        for text in texts
    ]
    docs = build_documents_df(
        spark,
        [f"{prose(doc_id)} {text} {prose(0)}" for doc_id, text in enumerate(texts)],
    )
    matches_df = find_notices(docs, [Template("Made-Up", "own", "permissive", notice)])
    assert collect_sorted_rows(matches_df, "doc_id", "containment") == [
        case for case in enumerate(containments) if case[1] >= 0.85
    ]
    assert min(containments) < 0.85 < max(containments)


def test_ignores_scattered_phrases_and_unknown_versions(spark):
    scattered_text = f"Apache License Version 2 {prose(1)} 2.0"
    texts = [
        scattered_text,
        "all rights are reserved",
        "GNU General Public License version 9",
    ]
    assert find_notices(build_documents_df(spark, texts)).count() == 0


def test_reports_most_restrictive_of_multiple_licenses(spark):
    texts = [
        f"Released under the MIT License. {prose(1, 100_000)} Licensed under CC BY-NC 4.0.",
        "Apache License, Version 2.0, or under the MIT License",
        "CC BY 4.0 or CC BY-SA 4.0",
    ]
    assert collect_sorted_rows(
        scan_licenses(build_documents_df(spark, texts)),
        "doc_id",
        "licenses",
        "license",
        "word_offset",
    ) == [
        (0, "CC-BY-NC-4.0,MIT", "CC-BY-NC-4.0", 100_007),
        (1, "Apache-2.0,MIT", "MIT", 6),
        (2, "CC-BY-4.0,CC-BY-SA-4.0", "CC-BY-SA-4.0", 5),
    ]


def test_batched_scans_match_single_scan_when_index_exceeds_broadcast_limit(
    spark, monkeypatch
):
    templates = [
        Template(f"Made-Up-{i}", str(i), "permissive", prose(i, 20, "bb"))
        for i in range(4)
    ]
    docs = build_documents_df(
        spark, [f"{prose(1)} {template.text} {prose(2)}" for template in templates]
    )
    single_scan_rows = collect_sorted_rows(find_notices(docs, templates))
    monkeypatch.setattr(license_scan, "INDEX_ROWS_PER_SCAN", 500)
    assert collect_sorted_rows(
        find_notices(docs, templates)
    ) == single_scan_rows and len(single_scan_rows) == len(templates)


def test_splits_skewed_join_on_duplicate_ids(spark):
    assert splits_skewed_join(spark, scan_licenses, "All rights reserved.")


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    assert collect_sorted_rows(
        scan_licenses(build_documents_df(spark, EDGE_CASE_TEXTS)),
        "n_licenses",
        "license",
    ) == [(0, None)] * len(EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(
        build_documents_df(
            spark, ["All rights reserved."] * 3 + ["none"], ids=[None, 1, 1, 2]
        )
    )
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "n_licenses") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
    ]
    assert scan_licenses(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, [Template("Short", "own", "permissive", "MIT")])


def test_query_matches_brute_force_template_search_without_python_udfs(
    spark, sample_tables
):
    phrases = [
        (f" {' '.join(split_normalized_words(template.text))} ", template.license)
        for template in DEFAULT_TEMPLATES
    ]
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_tables, "documents"), "doc_id", "text"
    ):
        normalized_text = f" {' '.join(split_normalized_words(text))} "
        expected.append(
            (
                doc_id,
                ",".join(
                    sorted(
                        {name for phrase, name in phrases if phrase in normalized_text}
                    )
                )
                or None,
            )
        )
    result = queries.license_findings(spark, sample_tables)
    assert collect_sorted_rows(result, "doc_id", "licenses") == expected and any(
        names for _, names in expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
