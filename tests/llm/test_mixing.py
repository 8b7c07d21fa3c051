"""Tests for source targets (against a water-filling reference), sampling rates and copy counts."""

import math
from collections import defaultdict
from itertools import cycle
from random import Random

import pytest

from marketlens.llm import jobs
from marketlens.llm.mixing import MixConfig, mix_documents, plan_mix
from marketlens.llm.recipe import TRAINING_MIX
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows, split_words
from tests.support import assert_rows, physical_plan, collect_tuples


def reference_targets(rows: list[tuple], config: MixConfig) -> dict:
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(config.weights))
    )
    targets, remaining_budget = {}, config.budget * sum(sizes.values())
    while weights:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name
            for name in allocations
            if allocations[name] > config.max_copies * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = config.max_copies * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]
    return targets


def assert_balanced(rows_by_source: dict, targets: dict, max_copies: int) -> None:
    assert set(rows_by_source) == set(targets)
    for source, plan_rows in rows_by_source.items():
        target = targets[source]
        tolerance = 1e-4 * targets[source]
        assert [row.target for row in plan_rows] == pytest.approx(
            [target] * len(plan_rows)
        )
        assert {row.source_size for row in plan_rows} == {
            sum(row.size for row in plan_rows)
        }
        assert abs(sum(row.rate * row.size for row in plan_rows) - target) <= tolerance
        abs_error = abs(sum(row.taken for row in plan_rows) - target)
        assert abs_error <= max(row.size for row in plan_rows) / 2 + tolerance
        for row in plan_rows:
            assert (
                math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= max_copies
            )
            assert row.taken == row.copies * row.size
        unclipped_rows = [
            row for row in plan_rows if row.size and 1e-200 < row.rate < max_copies
        ]
        tilts = [math.log(row.rate) / row.size for row in unclipped_rows]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_job_meets_source_targets_within_tolerance(spark, sample_dir):
    rows = sample_rows(sample_dir)
    plan_df = jobs.source_mix(spark, sample_dir)
    assert "Python" not in physical_plan(plan_df) and "Arrow" not in physical_plan(
        plan_df
    )
    rows_by_id = {row.doc_id: row for row in plan_df.collect()}
    rows_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        assert rows_by_id[doc_id].size == len(split_words(text))
        rows_by_source[source].append(rows_by_id[doc_id])
    assert_balanced(rows_by_source, reference_targets(rows, TRAINING_MIX), max_copies=2)


def test_plan_is_partition_invariant_with_edge_cases_and_skewed_sources(
    spark, either_size
):
    rng = Random(0)
    sources = ["hot"] * 20 + ["Z", "￿", "😀", "null", None]
    rows = [(n, "w " * rng.randint(0, 200), rng.choice(sources)) for n in range(600)]
    rows += [*EDGE_CASE_ROWS, (700, None, "wordless")]
    config = MixConfig(weights=(5, 2, 1), budget=0.4, max_copies=3)
    plan_df = plan_mix(documents(spark, rows), config)
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(rows)
    assert_balanced(rows_by_source, reference_targets(rows, config), max_copies=3)
    assert_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(3), config),
        collect_tuples(plan_df),
    )


def test_budget_exceeding_available_data_repeats_every_row_unchanged(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", None)])
    assert_rows(
        mix_documents(docs_df, MixConfig(budget=5, max_copies=2)),
        collect_tuples(docs_df) * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), TRAINING_MIX).collect() == []


def test_weights_must_be_positive():
    with pytest.raises(ValueError):
        MixConfig(weights=(1, 0))
