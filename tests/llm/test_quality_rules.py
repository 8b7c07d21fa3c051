"""Tests for quality statistics against a Python reference, and boilerplate rules on synthetic hosts."""

from collections import Counter
from random import Random

from marketlens.llm import jobs
from marketlens.llm.quality_rules import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    random_text,
    split_words,
)
from tests.support import assert_rows, assert_same_table, physical_plan


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )
    assert_same_table(result_df, run_reference_sql(sample_dir, "quality_verdicts"))


def test_statistics_match_reference_on_edge_cases_and_repetitive_text(spark):
    fragments = ["a", "b", "#c", " ", " ", " ", "\n", "\r\n", "\xa0"]
    rows = [
        (n, "".join(Random(n).choices(fragments, k=4 * n)), f"host{n}")
        for n in range(120)
    ]
    # Include enough distinct trigrams to cause collisions between their short hashes.
    rows += [*EDGE_CASE_ROWS, (999, " ".join(map(str, range(300_000))), "numbers")]
    result_df = apply_quality_rules(documents(spark, rows))
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text, _ in rows]
    assert_rows(result_df.select("doc_id", *STATISTICS, "base_failed"), expected)


def test_removes_lines_above_per_host_frequency_thresholds(spark, either_size):
    content = [random_text(4, seed) for seed in range(9)]
    cases = [
        (
            (1, f"Page 1 of 9\n{content[0]}\n\npage  22 OF 9", None),
            (f"{content[0]}\n", 2, False),
        ),
        ((2, f"{content[1]}\nPage 2 of 9", None), (content[1], 1, True)),
        ((2, f"{content[1]}\nPage 2 of 9", None), (content[1], 1, True)),
        (
            (None, f"{content[2]}\nPage 3 of 9\n{content[3]}", None),
            (f"{content[2]}\n{content[3]}", 1, True),
        ),
        ((4, "Page 4 of 9", None), ("", 1, False)),
        ((5, None, None), (None, 0, False)),
        # Host "b" has the line in only two distinct texts, one of which has many duplicates.
        (
            (2, f"{content[1]}\nPage 2 of 9", "b"),
            (f"{content[1]}\nPage 2 of 9", 0, True),
        ),
        *(((n, "Page 2 of 9", "b"), ("Page 2 of 9", 0, True)) for n in range(10, 15)),
        # Host "c" has the line in three texts, which does not exceed half of its documents.
        *(
            ((20 + n, f"Page {n} of 9", "c"), (f"Page {n} of 9", 0, True))
            for n in range(3)
        ),
        *(((30 + n, content[n], "c"), (content[n], 0, True)) for n in range(6, 9)),
    ]
    thresholds = QualityThresholds(
        min_words=1, max_repeat_percent=100, max_line_documents=2, max_line_share=0.5
    )
    result_df = apply_quality_rules(
        documents(spark, [row for row, _ in cases]), limits=thresholds
    )
    assert_rows(
        result_df.select("doc_id", "text", "n_removed_lines", "kept", "key"),
        [(row[0], *expected, "key") for row, expected in cases],
    )


def test_removes_rare_boilerplate_but_keeps_near_duplicates_on_large_host(
    spark, tmp_path
):
    # The synthetic footer and near-duplicate body each appear in under 2% of the host's documents.
    footer = "All rights reserved."
    body = random_text(80, -2)
    texts = [random_text(60, n) for n in range(1_000)]
    texts[:11] = [f"{text}\n{footer}" for text in texts[:11]]
    texts[11:21] = [f"{text}\nIn just ten texts" for text in texts[11:21]]
    texts[21:36] = [f"{body}\n{random_text(3, n)}" for n in range(21, 36)]
    data_dir = str(tmp_path)
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    result_df = jobs.quality_verdicts(spark, data_dir)
    assert_rows(
        result_df.select("doc_id", "n_removed_lines", "n_removed_words", "kept"),
        [(n, int(n < 11), 3 * (n < 11), True) for n in range(1_000)],
    )
    assert_same_table(result_df, run_reference_sql(data_dir, "quality_verdicts"))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
