"""All credentials in this module are fake test data and grant no access."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteweave.llm import queries
from tasteweave.llm.secret_scan import (
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
    build_span_report,
)
from tasteweave.llm.trigram_index import TrigramIndex
from tasteweave.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_native,
    assert_passed_through,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

PLAIN_RULES = [
    SecretRule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
    *RULES[3:],
]
EXAMPLES = [
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "AIza" + "x" * 35,
    "sk_live_" + "x" * 16,
    ".".join(["eyJ" + "x" * 8] * 3),
    "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
    "db://nobody:nothing@host.test",
]


def report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (start, rule_idx, f"{rule.kind}:{start}:{match.end()}")
        for rule_idx, rule in enumerate(PLAIN_RULES)
        for match in re.finditer(rule.pattern, text or "")
        if len(match[rule.group]) >= rule.min_length
        for start in [match.start(0 if rule.kind == "assign" else rule.group)]
    )
    counts = [
        sum(rule_idx == target_idx for _, rule_idx, _ in spans)
        for target_idx in range(3)
    ]
    base_spans = ",".join(span for _, rule_idx, span in spans if rule_idx < 3)
    return (
        doc_id,
        *counts,
        sha256(base_spans.encode()).hexdigest(),
        ",".join(span for _, _, span in spans),
    )


def satisfies(text: str, term: TrigramQuery | str) -> bool:
    if isinstance(term, TrigramQuery):
        return (all if term.operator == "&" else any)(
            satisfies(text, subterm) for subterm in term.terms
        )
    return term in text.lower()


def test_query_matches_full_scan(corpus):
    result = queries.document_secrets(*corpus)
    assert_native(result)
    assert_rows_equal(
        result,
        [
            report(*doc)
            for doc in read_table_rows(corpus[1], "documents", "doc_id", "text")
        ],
    )


def test_adjacent_and_overlapping_secrets_match_full_scan(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWd",
        "API_key",
        "apikey",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "İ😀",
        *"==:  \"'\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        " ".join(EXAMPLES),
        ("a" * 24 + " ") * 5000,
        *["." * n + "secret=abcdef" for n in range(1015, 1027)],
    ]
    docs = [
        (rng.choice([None, 7, rng.randint(-(2**63), 2**63 - 1), n, -n]), text)
        for n, text in enumerate(texts)
    ]
    scanned = scan_secrets(with_clashing_columns(make_df(spark, docs, DOCS_SCHEMA)))
    rows = scanned.collect()
    assert_passed_through(rows)
    assert {secret.kind for row in rows for secret in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert_rows_equal(build_span_report(scanned), [report(*doc) for doc in docs])


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark):
    docs = make_df(spark, [(1, f"é Token = '{'a' * 24}' password=short")], DOCS_SCHEMA)
    spans = "assign:2:35,hex:11:35"
    assert_rows_equal(
        build_span_report(scan_secrets(docs)),
        [(1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)],
    )


def test_persisted_index_marks_exactly_the_documents_matching_a_new_query(
    spark, tmp_path
):
    docs = make_df(spark, [(n, generate_text(n, 12)) for n in range(200)], DOCS_SCHEMA)
    TrigramIndex.build(docs, str(tmp_path / "index"))
    index = TrigramIndex.open(spark, str(tmp_path / "index"))
    query = build_trigram_query("(kalo|shavel).*ren")
    marked = index.mark_candidates(docs, {"wanted": query}).collect()
    assert all(row.wanted == satisfies(row.text, query) for row in marked)
    assert 0 < sum(row.wanted for row in marked) < 100
    scanned = scan_secrets(docs, [SecretRule("long", "[a-z]{11,}")], index).collect()
    assert all(
        len(row.secrets) == len(re.findall("[a-z]{11,}", row.text)) for row in scanned
    )


def test_overlapping_secrets_are_redacted_once(spark):
    expected_by_text = {
        f"é token={'a' * 24}xx, AKIA{'0' * 30}": "é token=*, *",
        "clean": "clean",
        "": "",
        None: None,
    }
    redacted = redact_secrets(
        scan_secrets(make_df(spark, enumerate(expected_by_text), DOCS_SCHEMA)), "*"
    )
    assert_rows_equal(
        redacted.select("doc_id", "text"), enumerate(expected_by_text.values())
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{24,}",
        "abc|d",
        "(abc)?",
        "ab.cd",
        "[^a]bc",
        r"\p{L}abc",
        "[a[bcd]e]",
        "éé",
    ],
)
def test_patterns_without_mandatory_trigrams_require_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+") == TrigramQuery(
        "&", frozenset(["aki", "kia"])
    )


def _compound_regex_strategy(inner):
    repeated = st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}?"])
    )
    subpatterns = st.lists(inner, min_size=2, max_size=4)
    return (
        repeated
        | subpatterns.map("".join)
        | subpatterns.map(lambda choices: f"({'|'.join(choices)})")
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.recursive(
        st.sampled_from(r"ab Cde f é . [gH] [^a] \d [0-3]".split()),
        _compound_regex_strategy,
    ),
    st.data(),
)
def test_every_regex_match_satisfies_its_trigram_query(pattern, data):
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )
