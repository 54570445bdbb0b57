import re
import textwrap

import pytest

from tasteweave.llm import licenses, queries
from tasteweave.llm.license_templates import TEMPLATES, LicenseTemplate
from tasteweave.llm.licenses import LicenseScanSettings, scan_licenses
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_passed_through,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, get_query_plan

MIT = TEMPLATES[0].text


def notices(spark, *texts: str | None) -> list[list]:
    return [
        row.notices
        for row in sorted(
            scan_licenses(make_df(spark, enumerate(texts), DOCS_SCHEMA)).collect()
        )
    ]


def license_matches(spark, *texts: str) -> list[list[tuple]]:
    return [
        [
            (notice.license, notice.confirmed, notice.differences)
            for notice in doc_notices
        ]
        for doc_notices in notices(spark, *texts)
    ]


def test_query_matches_substring_search(corpus):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
    }
    license_by_phrase |= {
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    docs = read_table_rows(corpus[1], "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            ",".join(
                license_by_phrase[phrase]
                for phrase in license_by_phrase
                if phrase in (text or "")
            ),
        )
        for doc_id, text in docs
    ]
    result = queries.document_licenses(*corpus)
    assert "Exchange" not in get_query_plan(result)
    assert_rows_equal(result.select("doc_id", "licenses"), expected)


def test_query_matches_brute_force_template_search(corpus):
    def normalize(text: str | None) -> str:
        return (
            " "
            + " ".join(re.findall(r"\d+(?:\.\d+)+|[^\W_]+", (text or "").lower()))
            + " "
        )

    templates = [(template.license, normalize(template.text)) for template in TEMPLATES]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in read_table_rows(corpus[1], "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    {name for name, template_text in templates if template_text in text}
                )
            ),
        )
        for doc_id, text in docs
    ]
    assert_rows_equal(
        queries.document_licenses(*corpus).select("doc_id", "licenses"), expected
    )


def test_prefilters_have_no_false_negatives_on_edited_notices(spark):
    class NoPrefilterSettings(LicenseScanSettings):
        def most_missing(self, template_words):
            return len(template_words)

    short_templates = [
        template.text.split() for template in TEMPLATES if len(template.text) < 200
    ]
    texts = [
        " ".join([*words[:i], "odd", *words[i + n :]])
        for words in short_templates
        for i in range(len(words))
        for n in (1, 2)
    ]
    matcher = licenses._LicenseMatcher(NoPrefilterSettings())
    assert [
        list(map(tuple, doc_notices)) for doc_notices in notices(spark, *texts)
    ] == [matcher.scan(text) for text in texts]


def test_confirms_only_licenses_the_text_grants(spark):
    # These notices are intentionally modified for this test.
    expected_by_text = {
        MIT.replace("without restriction", "for personal use only"): [],
        MIT.replace("free of charge", "for a fee"): [],
        "This is no longer licensed under the MIT License": [],
        "It isn't, in any\nsense, licensed under the MIT License.": [],
        "The words released under the MIT License do not apply.": [],
        "Do not panic. Licensed under the MIT License, with no warranty.": ["MIT"],
        "do not edit\n# Licensed under the MIT License": ["MIT"],
        "SPDX-License-Identifier: MIT AND GPL-3.0": ["GPL-3.0", "MIT"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND LGPL-2.1-only.": [
            "Apache-2.0",
            "LGPL-2.1-only",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT-0": [],
        "SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0": [],
        "Licensed under the GNU General Public License v3.0": ["GPL-3.0"],
        "Available under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
    }
    scanned = scan_licenses(
        make_df(spark, enumerate(expected_by_text), DOCS_SCHEMA)
    ).collect()
    assert {row.text: row.licenses for row in scanned} == expected_by_text
    assert all(row.notices for row in scanned)


def test_identifies_each_template_regardless_of_formatting(spark):
    def format_as_comment(text: str) -> str:
        return textwrap.indent(textwrap.fill(text.upper(), 50), " * ")

    texts = [
        f"{generate_text(n, 20)}\n{format_as_comment(template.text)} {generate_text(n + 500, 20)}"
        for n, template in enumerate(TEMPLATES)
    ]
    matches = license_matches(spark, *texts)
    assert matches == [[(template.license, True, "")] for template in TEMPLATES]


def test_finds_all_consecutive_notices_in_long_document(spark):
    (doc_notices,) = notices(
        spark,
        generate_text(1, 50_000)
        + "".join(f"\n{template.text}" for template in TEMPLATES * 2),
    )
    assert [notice.license for notice in doc_notices] == [
        template.license for template in TEMPLATES * 2
    ]


def test_wording_differences_determine_whether_best_match_is_confirmed(spark):
    # These notices are intentionally modified for this test.
    expected_by_text = {
        MIT.replace("any person", "anyone"): ("MIT", True, "[-any person-]{+anyone+}"),
        MIT.replace("hereby granted", "hereby not granted"): ("MIT", False, "{+not+}"),
        "Licensed under the Apache License, Version 1.1": (
            "Apache-2.0",
            False,
            "[-2.0-]{+1.1+}",
        ),
        "This is not licensed under the MIT Licence.": ("MIT", False, ""),
    }
    matches = license_matches(spark, *expected_by_text)
    assert matches == [[expected] for expected in expected_by_text.values()]


def test_spans_use_code_point_offsets_and_license_mentions_are_ignored(spark):
    non_notice = "The driving license of the man was released under the terms of the deal, with the permission of all."
    actual = notices(spark, "😀 İ © All rights\nreserved!", non_notice, None, "")
    assert [
        [(notice.start, notice.end) for notice in doc_notices] for doc_notices in actual
    ] == [[(6, 25)], [], [], []]


def test_custom_templates_and_clashing_columns(spark):
    settings = LicenseScanSettings(
        [LicenseTemplate("House", "Shared under the house licence for members only")]
    )
    docs = make_df(
        spark,
        [(None, "Hello. Shared under the house licence, for members only.")] * 2,
        DOCS_SCHEMA,
    )
    scanned = scan_licenses(with_clashing_columns(docs), settings).collect()
    assert_passed_through(scanned)
    assert [row.licenses for row in scanned] == [["House"]] * 2
    with pytest.raises(ValueError):
        LicenseScanSettings([LicenseTemplate("Curt", "free")])
