"""Tests for secret span detection against a Python regex reference. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql.functions import regexp_replace

from marketlens.llm import jobs
from marketlens.llm.secret_scan import find_secrets, summarize_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import assert_rows, physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KINDS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text: str | None) -> tuple:
    """Return the base span count for each kind, followed by the spans as a comma-separated string."""
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_KINDS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[2] == kind for span in spans) for kind, *_ in SECRET_KINDS]
    return *counts, ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def test_job_base_spans_match_reference(spark, sample_dir):
    spans_df = jobs.secret_spans(spark, sample_dir)
    assert "Python" not in physical_plan(spans_df) and "Arrow" not in physical_plan(
        spans_df
    )
    expected = [
        (doc_id, *reference_spans(text)) for doc_id, text, _ in sample_rows(sample_dir)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        spans_df.select(
            *spans_df.columns[:5], regexp_replace("spans", r",owned:\d+:\d+", "")
        ),
        [
            (*row[:-1], sha256(row[-1].encode()).hexdigest(), row[-1])
            for row in expected
        ],
    )
    assert not spans_df.filter("n_owned > 0").isEmpty()


def test_base_spans_match_reference_on_overlapping_patterns_and_edge_cases(spark):
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "Q7" * 4,
    ]
    fragments += ["0af3" * 3, "x.y", "secret=", "=token"]
    rows = [(n, "".join(Random(n).choices(fragments, k=80)), "a") for n in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (7, "token=token = abcdefg", "a"),
        (8, f"{'5e' * 12} " * 20_000, "a"),
    ]
    summary_df = summarize_secrets(documents(spark, rows))
    assert_rows(
        summary_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_spans"),
        [(doc_id, *reference_spans(text)) for doc_id, text, _ in rows],
    )
    for row in summary_df.collect():
        assert (
            ",".join(re.findall(r"(?:assign|access|hex)[\d:]+", row.spans))
            == row.base_spans
        )


def test_assignment_span_covers_full_match_when_value_meets_min_length(spark):
    rows = [
        (1, f'😀 Token = "{"0af3" * 6}"', "a"),
        (2, "password = abcde, passwd:abcdef", "a"),
    ]
    assert_rows(
        summarize_secrets(documents(spark, rows)).select("doc_id", "base_spans"),
        [(1, "assign:2:35,hex:11:35"), (2, "assign:18:31")],
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark, either_size):
    shared_token = "ghx_7Kq2Lm9Zp4Rt8Vw1Yb6Nc3"
    single_owner_token = "ghx_1Fd8Hs5Jk2Mn7Qw4Ty9Ux6"
    rows = [
        *((n, f"{shared_token} token={shared_token}", f"owner{n}") for n in range(3)),
        (3, f"{single_owner_token} token={single_owner_token}", None),
        (4, f"é {single_owner_token}", None),
        (4, f"é {single_owner_token}", None),
        (5, "password=changeme secret=hunter", "owner0"),
        (6, "averyveryverylongwordwith1digit", "owner0"),
    ]
    assert_rows(
        find_secrets(documents(spark, rows)).drop("value_hash"),
        [
            *((n, "assign", 27, 59, 3, 3, "example") for n in range(3)),
            (3, "owned", 0, 26, 1, 2, "live"),
            (3, "assign", 27, 59, 1, 2, "live"),
            (3, "owned", 33, 59, 1, 2, "live"),
            (4, "owned", 2, 28, 1, 2, "live"),
            (4, "owned", 2, 28, 1, 2, "live"),
            (5, "assign", 0, 17, 1, 1, "example"),
            (5, "assign", 18, 31, 1, 1, "unsure"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert summarize_secrets(documents(spark, [])).collect() == []
