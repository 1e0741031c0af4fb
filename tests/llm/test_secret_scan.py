"""Test strong detectors against Python regexes, and paired weak matches with handwritten cases.

All credentials and hosts in this file are fake test data.
"""

import random
import re

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillstar.llm.secret_scan import (
    MAX_GAP,
    STRONG_DETECTORS,
    find_secrets,
    redact_secrets,
)

ACCESS_ID = "AKIA" + "MADEUP0123456789"
BARE_KEY = "madeUp/Key0madeUp/Key1madeUp/Key2madeUp3"
HEX = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    candidates = [
        ("assign", 6, [match.span() for match in assignments if len(match[2]) >= 6]),
        ("access", 20, [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text)]),
        ("hex", 24, [match.span() for match in re.finditer("[0-9a-f]+", text)]),
    ]
    findings = [
        (kind, start, end)
        for kind, min_length, spans in candidates
        for start, end in spans
        if end - start >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def collect_findings(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(
        find_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.spans] for row in rows
    ]


def test_strong_findings_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += [
        ACCESS_ID,
        ACCESS_ID[:-1],
        HEX[:23],
        HEX[:24],
        "token=",
        "secret' = '",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [
        rows[0],
        (0, HEX),
        (None, HEX),
        (None, ACCESS_ID),
        (400, f"é token={HEX} " * 20_000),
    ]
    result = find_secrets(create_documents_df(spark, rows)).collect()
    strong_kinds = {detector.name for detector in STRONG_DETECTORS}
    assert len(result) == len(rows)
    for row in result:
        assert [
            tuple(span) for span in row.spans if span.kind in strong_kinds
        ] == reference_secret_spans(row.text or "")


def test_assignment_span_includes_key_but_only_value_is_validated_and_redacted(spark):
    texts = [f"😀 my_Token' = '{ACCESS_ID}'", "password = 12345", "apikey:123456"]
    assert collect_findings(spark, texts) == [
        [("assign", f"Token' = '{ACCESS_ID}"), ("access", ACCESS_ID)],
        [],
        [("assign", "apikey:123456")],
    ]
    redacted_rows = sorted(
        redact_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in redacted_rows] == [
        "😀 my_Token' = '[REDACTED]'",
        "password = 12345",
        "apikey:[REDACTED]",
    ]


def test_reports_weak_matches_paired_with_complementary_match(spark):
    cases = {
        "user=ann pwd=h!9": [("account", "ann"), ("weak_secret", "h!9")],
        "DB_HOST: db.example\nDB_PASS: 'x#y1'": [
            ("host", "db.example"),
            ("weak_secret", "x#y1"),
        ],
        f"{ACCESS_ID} and {BARE_KEY}": [("access", ACCESS_ID), ("bare_key", BARE_KEY)],
        "login: bob password=longenough": [
            ("account", "bob"),
            ("assign", "password=longenough"),
        ],
        "sql://ann:p4ss@db.example:5432/x": [
            ("url_user", "ann"),
            ("url_password", "p4ss"),
            ("url_host", "db.example:5432"),
        ],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_ignores_unpaired_distant_or_cross_scope_weak_matches(spark):
    clean_texts = [
        "pwd=h!9 pin=1234",
        "user=ann host=db.example",
        f"checksum {BARE_KEY} from https://files.example/a",
        "user=ann\n \npwd=h!9",
        "user=ann\n[other]\npwd=h!9",
        "user=ann password=${FROM_ENVIRONMENT}",
        prose(1, 500),
    ]
    assert collect_findings(spark, clean_texts) == [[]] * len(clean_texts)


def test_max_gap_boundary_is_exact_at_any_offset(spark):
    cases = [
        (offset, gap) for offset in range(0, 420, 35) for gap in (MAX_GAP, MAX_GAP + 1)
    ]
    texts = [
        " " * offset + "user=ann" + "pwd=".rjust(gap) + "h!9" for offset, gap in cases
    ]
    assert list(map(len, collect_findings(spark, texts))) == [
        2 * (gap == MAX_GAP) for _, gap in cases
    ]


def test_redaction_replaces_merged_spans_and_preserves_other_data(spark):
    redactions = {
        f"😀 token={HEX}.tail, {ACCESS_ID}\ufeff": "😀 token=[REDACTED], [REDACTED]\ufeff",
        f"{HEX} user=ann": "[REDACTED] user=[REDACTED]",
        "user=ann pwd=h!9\n" * 5000: "user=[REDACTED] pwd=[REDACTED]\n" * 5000,
    }
    rows = [*enumerate(redactions), *make_edge_case_rows()]
    result_df = redact_secrets(
        with_conflicting_columns(create_documents_df(spark, rows)),
        length_column="n_chars",
    )
    expected_df = create_documents_df(
        spark, [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    )
    assert sort_rows(result_df.select(expected_df.columns)) == sort_rows(expected_df)
    assert result_df.select(expected_df.columns).dtypes == expected_df.dtypes
    assert_extra_columns_preserved(result_df)
    assert find_secrets(expected_df).filter("size(spans) > 0").isEmpty()


def test_handles_empty_input_and_conflicting_columns(spark):
    assert redact_secrets(create_documents_df(spark, [])).collect() == []
    assert_extra_columns_preserved(
        find_secrets(with_conflicting_columns(create_documents_df(spark, [(1, HEX)]))),
        "spans",
    )
