"""Test secret scanning against a Python regex reference. All credentials in this file are fake."""

import hashlib
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    load_recorded_rows,
)
from tests.support import get_test_data_dir, collect_records, collect_sorted_tuples
from vesselflow.llm import queries
from vesselflow.llm.secret_scan import BASE_RULES, RULES, Rule, SecretLedger, redact

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "Q7" * 8

SECRET_EDGE_CASES = list(
    enumerate(
        [
            f"é😀 Token = '{HEX_SECRET}' and\nPASSWORD:{AWS_ACCESS_KEY}, then {HEX_SECRET[:23]} g{HEX_SECRET[:24]}g",
            'token=token: abcdefg secret=short api_key"  =  "long-enough" apikey=12345 passwd=123456',
            f"AKIASHORT {AWS_ACCESS_KEY}{AWS_ACCESS_KEY} paſſword=abcdefgh toKen=abcdefgh",
            HEX_SECRET,
            f"{HEX_SECRET} ü " * 20_000,
        ]
    )
)


def reference_base_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_finding_spans(row: dict) -> list[tuple[str, int, int]]:
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["findings"]
    ]


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


def test_scan_matches_reference_spans_on_edge_cases(spark, ledger):
    rows = (
        EDGE_CASE_ROWS
        + SECRET_EDGE_CASES
        + SECRET_EDGE_CASES[:2]
        + [(None, SECRET_EDGE_CASES[0][1])]
    )
    records = collect_records(
        ledger.scan(create_docs_df(spark, rows), rules=BASE_RULES)
    )
    assert sort_rows(
        (row["doc_id"], get_finding_spans(row)) for row in records
    ) == sort_rows((doc_id, reference_base_spans(text)) for doc_id, text in rows)


def test_query_counts_and_digests_match_reference(spark):
    expected = []
    for doc_id, text in load_recorded_rows("sf0.01"):
        kinds = [kind for kind, _, _ in reference_base_spans(text)]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_base_spans(text, whole_matches=True)
        )
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.secret_spans(spark, get_test_data_dir("sf0.01"))
    assert collect_sorted_tuples(result, *result.columns) == expected
    assert any(row[-1] for row in expected)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f"é😀 Token = '{HEX_SECRET}' PASSWORD:{AWS_ACCESS_KEY}"),
        (2, "secret=short ftp://me:made-up@host"),
        (3, None),
    ]
    create_docs_df(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = "assign:3:44,hex:12:44,assign:46:75,access:55:75"
    digest, empty_digest = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in (serialized_spans, "")
    )
    result = queries.secret_spans(spark, str(tmp_path))
    assert collect_sorted_tuples(result, *result.columns) == [
        (1, 2, 1, 1, digest, serialized_spans),
        (2, 0, 0, 0, empty_digest, "url_password:22:29"),
        (3, 0, 0, 0, empty_digest, ""),
    ]


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, ledger):
    def scan_history(history: list[tuple], rules: tuple[Rule, ...]) -> tuple[dict, int]:
        revisions_df = spark.createDataFrame(
            history, "path string, revision int, text string"
        )
        records = collect_records(
            ledger.scan(revisions_df, ["path", "revision"], rules)
        )
        n_pairs = sum(
            len(row["rule_versions"]) for row in collect_records(ledger.entries())
        )
        return {
            (row["path"], row["revision"]): get_finding_spans(row) for row in records
        }, n_pairs

    history = [("a", 1, HEX_SECRET), ("b", 1, HEX_SECRET), ("a", 2, "pin 1234")]
    assert scan_history(history, BASE_RULES)[1] == 2 * 3

    history += [("c", 3, HEX_SECRET), ("c", 4, AWS_ACCESS_KEY)]
    spans, n_pairs = scan_history(history, BASE_RULES)
    assert (spans["c", 3], spans["c", 4], n_pairs) == (
        [("hex", 0, 32)],
        [("access", 0, 20)],
        3 * 3,
    )

    spans, n_pairs = scan_history(
        history, (*BASE_RULES[:2], Rule("hex", r"\b[0-9a-f]{4}\b"))
    )
    assert (spans["a", 2], spans["b", 1], n_pairs) == ([("hex", 4, 8)], [], 3 * 3 + 3)


def test_rescan_of_known_blobs_writes_no_files_and_returns_only_input_rows(
    spark, ledger
):
    ledger.scan(
        create_docs_df(spark, [(1, HEX_SECRET), (2, AWS_ACCESS_KEY), (3, "clean")])
    )
    files_before = ledger.folder.names()
    records = collect_records(ledger.scan(create_docs_df(spark, [(7, AWS_ACCESS_KEY)])))
    assert [(row["doc_id"], get_finding_spans(row)) for row in records] == [
        (7, [("access", 0, 20)])
    ]
    assert ledger.folder.names() == files_before


def test_redact_masks_all_secret_kinds_and_preserves_other_text(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        private_key.replace(
            "\n", "\nProc-Type: 4,ENCRYPTED\n" + "bWFkZS11cA-" * 50_000, 1
        ): "[REDACTED]",
        private_key.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"): "[REDACTED]",
        f"github_pat_{'Z' * 22}_{'Z' * 59}, glpat-{'Z' * 20}": "[REDACTED], [REDACTED]",
        f"AIza{'Z' * 35} sk_live_{'Z' * 24} AIzaZZ": "[REDACTED] [REDACTED] AIzaZZ",
        f"é token='{HEX_SECRET}.x' 😀 {AWS_ACCESS_KEY}": "é token='[REDACTED]' 😀 [REDACTED]",
        f"{HEX_SECRET}{AWS_ACCESS_KEY}!": "[REDACTED]!",
        f"{private_key} ghp_{'Z' * 36} xoxb-{'Z' * 12}": "[REDACTED] [REDACTED] [REDACTED]",
        f"ftp://me:made-up@host eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}": "ftp://me:[REDACTED]@host [REDACTED]",
    }
    rows = EDGE_CASE_ROWS + [
        (doc_id, text) for doc_id in (1, 1, None) for text in cases
    ]
    docs_df = create_docs_df(spark, rows)
    redacted_df = redact(docs_df, ledger)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sort_rows(
        (i, cases.get(text, text)) for i, text in rows
    )
    assert not any(
        row["findings"]
        for row in collect_records(ledger.scan(redacted_df, rules=RULES))
    )


def test_empty_table(spark, ledger):
    assert ledger.scan(create_docs_df(spark, [])).count() == 0
