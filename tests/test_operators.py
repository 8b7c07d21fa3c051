"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from marketlens.operators import history, joins, matching, quality, reports, respelling
from marketlens.operators.components import connected_components
from marketlens.operators.cooccurrence import count_co_occurrences
from marketlens.operators.labels import aggregate_by_label
from marketlens.sources.workspace import materialize
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows,
    make_df,
    physical_plan,
    settings,
    collect_tuples,
)


class TestJoins:
    @pytest.fixture
    def rows(self, spark):
        key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
        return spark.range(0, 6_000, numPartitions=8).select(key.alias("key"))

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, spark, rows, how):
        lookup_rows = [(7, "a"), (7, "b"), (4, "c"), (None, "d")]
        lookup = make_df(spark, "key bigint, name string", lookup_rows)
        with settings(spark, LARGE_INPUT_SETTINGS):
            assert len(joins.hot_keys(rows, ["key"])) == 2
            salted = joins.skew_join(rows, lookup, ["key"], how)
            assert_rows(salted, collect_tuples(rows.join(lookup, "key", how)))

    @pytest.mark.parametrize(
        "layout", ["spread", "one partition", "shuffled by the key"]
    )
    def test_hot_key_is_spread_across_partitions(self, spark, rows, layout):
        if layout == "one partition":
            rows = materialize(rows.coalesce(1), "one-file")
        elif layout == "shuffled by the key":
            rows = spark.range(6_000).selectExpr("greatest(id % 9, 7) AS key", "id")
            rows = rows.repartition("key")
        no_coalesce_conf = {
            **LARGE_INPUT_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, no_coalesce_conf):
            joined = joins.skew_join(rows, rows.groupBy("key").count(), ["key"])
            key_partition_counts = Counter(
                collect_tuples(joined.select("key", spark_partition_id()))
            )
        assert sum(key == 7 for key, _ in key_partition_counts) >= 4

    def test_skew_join_rejects_full_join_and_mismatched_key_types(self, spark, rows):
        with pytest.raises(ValueError, match="full"):
            joins.skew_join(rows, rows, ["key"], "full")
        with pytest.raises(TypeError), settings(spark, LARGE_INPUT_SETTINGS):
            joins.skew_join(rows, make_df(spark, "key int", [(7,)]), ["key"])

    @pytest.mark.parametrize(
        "limit, is_broadcast", [("200000", True), ("50000", False)]
    )
    def test_lookup_table_is_broadcast_only_below_threshold(
        self, spark, rows, limit, is_broadcast
    ):
        lookup = make_df(spark, "key bigint, name string", [(7, "x" * 100_000)])
        with settings(spark, {joins.BROADCAST_SETTING: limit}):
            joined = joins.LookupTable(lookup).join_to(rows, ["key"])
        assert ("BroadcastExchange" in physical_plan(joined)) == is_broadcast
        assert joined.count() == 2_001


class TestHistory:
    @pytest.mark.usefixtures("either_size")
    def test_get_latest_records_keeps_ties_and_duplicates(self, spark):
        latest_rows = [(1, 9, "a"), (1, 9, "a"), (1, 9, None), (2, 3, "c")]
        df = make_df(
            spark, "key int, time int, value string", [*latest_rows, (1, 3, "d")]
        )
        assert_rows(history.get_latest_records(df, ["key"], "time"), latest_rows)

    def test_as_of_join_returns_effective_value(self, spark):
        versions = [(1, 5, "a"), (1, 8, "b"), (None, 0, "x")]
        expected = [(1, 5, "a"), (1, 7, "a"), (1, 9, "b")]
        expected += [(1, 4, None), (2, 9, None), (None, 9, None)]
        actual = history.as_of_join(
            make_df(spark, "key int, day int", [row[:2] for row in expected]),
            make_df(spark, "key int, day int, value string", versions),
            "key",
            "day",
            "value",
        )
        assert_rows(actual, expected)

    def test_value_intervals_within_and_across_days(self, spark):
        rng, events, expected = random.Random(3), [], []
        for key, (count, change_prob) in enumerate(
            [(600, 0.5), (600, 0.01), (20, 0.3), (9, 0), (1, 0)]
        ):
            value, key_events = 0, []
            for epoch in sorted(rng.sample(range(-900_000, 900_000), count)):
                value = (value + (rng.random() < change_prob)) % 3
                key_events.append((key, epoch, value))
            runs = [
                list(run) for _, run in groupby(key_events, key=lambda event: event[2])
            ]
            ends = [run[0][1] for run in runs[1:]] + [None]
            expected += [
                (key, r[0][1], end, r[0][2], len(r)) for r, end in zip(runs, ends)
            ]
            events += key_events
        df = make_df(spark, "key int, epoch bigint, value int", events)
        assert_rows(
            history.compute_value_intervals(df, "key", "epoch", "value"), expected
        )


class TestReports:
    def test_subtotals_recompute_distinct_counts(self, spark):
        df = make_df(
            spark, "a string, b string, id int", [("x", "p", 1), ("x", None, 1)]
        )
        assert_rows(
            reports.with_subtotals(df, "a", "b", count_distinct("id")),
            [("x", "p", False, 1), ("x", None, False, 1), ("x", "SUBTOTAL", True, 1)],
        )

    def test_rank_by_count_assigns_consecutive_ranks(self, spark):
        rows = [(n % 2, n, max(1, 50 - n % 300)) for n in range(3_000)]
        counts = make_df(spark, "g int, k int, n int", rows)
        ranked = reports.rank_by_count(counts, "g", "n", "k", "r")
        ordered = sorted(collect_tuples(ranked), key=lambda row: (row[0], row[3]))
        assert [row[3] for row in ordered] == 2 * list(range(1, 1_501))
        assert [(row[0], -row[2]) for row in ordered] == sorted(
            (g, -n) for g, _, n in rows
        )


class TestComponents:
    @pytest.mark.usefixtures("either_size")
    def test_handles_long_chains_hub_and_isolated_nodes(self, spark):
        ordered = list(range(70))
        shuffled = random.Random(5).sample(range(100, 170), 70)
        memberships = [
            (node, f"{chain[0]}:{index + offset}")
            for chain in (ordered, shuffled)
            for index, node in enumerate(chain)
            for offset in (0, 1)
        ]
        memberships += 2 * [(node, "hub") for node in range(200, 300)]
        memberships += [
            (300, None),
            (400, None),
            (500, "own"),
            (None, "own"),
            (None, "hub"),
        ]
        actual = connected_components(
            make_df(spark, "n bigint, a string", memberships), "n", "a"
        )
        nodes = {node for node, _ in memberships} - {None}
        assert_rows(actual, [(node, node // 100 * 100) for node in nodes])


class TestCoOccurrences:
    @pytest.mark.parametrize(
        "min_groups, block_size", [(1, 99), (1, 4), (2, 4), (3, 1)]
    )
    def test_matches_brute_force_pair_counts(self, spark, min_groups, block_size):
        rng = random.Random(7)
        groups = {
            (scope, group): sorted(
                rng.sample(range(24), rng.choice([1, 2, 2, 3, 4, 5, 13]))
            )
            for scope in "xy"
            for group in range(40)
        }
        counts = Counter(
            (key[0], *p)
            for key, items in groups.items()
            for p in combinations(items, 2)
        )
        rows = [(*key, item) for key, items in groups.items() for item in items]
        members = make_df(spark, "scope string, g int, item int", rows)
        assert_rows(
            count_co_occurrences(
                members, "g", "item", ["scope"], min_groups, block_size
            ),
            [(*pair, count) for pair, count in counts.items() if count >= min_groups],
        )

    def test_avoids_pair_explosion_for_large_group(self, spark):
        large_group = spark.range(300_000).select(
            lit(0).alias("g"), col("id").alias("item")
        )
        members = large_group.union(
            make_df(spark, "g int, item bigint", [(1, 5), (1, 6), (2, 6), (2, -1)])
        )
        assert_rows(
            count_co_occurrences(members, "g", "item", min_groups=2), [(5, 6, 2)]
        )


class TestTotalsByLabel:
    @pytest.mark.usefixtures("either_size")
    @pytest.mark.parametrize("many_labels", [2, 99])
    def test_matches_brute_force_join_and_aggregate(self, spark, many_labels):
        rng = random.Random(11)
        labels = {
            item: rng.sample([None, *"abcdef"], rng.randint(0, 5)) for item in range(12)
        }
        lines = [
            (n % 2, rng.randrange(25), rng.choice([None, *labels]), n)
            for n in range(150)
        ]
        lines_by_key = defaultdict(list)
        for month, group, item, amount in lines:
            for label in labels.get(item) or [None]:
                lines_by_key[month, label].append((group, amount))
        actual = aggregate_by_label(
            make_df(spark, "month int, g int, item int, amount int", lines),
            make_df(
                spark,
                "item int, label string",
                [(i, x) for i in labels for x in labels[i]],
            ),
            "g",
            "item",
            ["month"],
            many_labels,
        )
        expected = [
            (*key, len(dict(rows)), sum(n for _, n in rows))
            for key, rows in lines_by_key.items()
        ]
        assert_rows(actual, expected)

    def test_avoids_join_fanout_for_hot_item_with_many_labels(self, spark):
        base_df = spark.range(100_000).withColumn("item", lit(1))
        lines = base_df.withColumn("amount", lit(2))
        labels = base_df.withColumnRenamed("id", "label")
        actual = (
            aggregate_by_label(lines, labels, "id", "item")
            .groupBy("groups", "amount")
            .count()
        )
        assert_rows(actual, [(100_000, 200_000, 100_000)])


@pytest.mark.usefixtures("either_size")
class TestMatching:
    RULES = [
        (1, [["Chef", None], ["de-cuisine", "pâtissier"]]),
        (2, [["cuisine"], ["chef"]]),
        (3, [["chef"], ["", "adjoint"], ["de"]]),
        (4, [["", "chef"], ["", "x"]]),
        (5, [["chef"], []]),
        (6, [["chef"], ["chef"]]),
        (7, 40 * [["a", "b", "c"]]),
    ]
    TEXTS = [
        (1, "chef de cuisine"),
        (2, "d'chef pâtissier"),
        (3, ""),
        (4, " ".join("abca" * 10)),
    ]

    def matches(self, spark, match_fn):
        texts = make_df(spark, "id int, text string", [*self.TEXTS, (5, None)])
        rules = make_df(
            spark, "rule_id int, word_groups array<array<string>>", self.RULES
        )
        return match_fn(texts, "text", rules).select("id", "rule_id").distinct()

    def test_matches_in_any_order(self, spark):
        actual = self.matches(spark, matching.match_in_any_order)
        assert_rows(actual, [(1, 1), (1, 2), (1, 6), (4, 7)])

    def test_matches_as_phrase_without_enumerating_combinations(self, spark):
        assert_rows(
            self.matches(spark, matching.match_as_phrase),
            [(1, 1), (1, 3), (1, 4), (4, 7)],
        )

    def test_finds_phrases_at_end_of_long_text(self, spark):
        texts = make_df(
            spark, "id int, text string", [(1, "x " * 100_000 + "a b a"), (2, None)]
        )
        phrases = make_df(
            spark, "phrase string", [("a",), ("a b",), ("x a b a",), ("a x",), ("",)]
        )
        actual = matching.find_phrases(texts, "text", phrases).select("id", "phrase")
        assert_rows(actual, [(1, "a"), (1, "a"), (1, "a b"), (1, "x a b a")])


@pytest.mark.usefixtures("either_size")
class TestRespelling:
    TEXTS = 2 * [(" labour  Labour labour, a b\tc labour",)] + [("",), (None,)]

    @pytest.fixture(params=["short mapping", "long mapping", "table"])
    def spellings(self, request, spark):
        mapping = {"labour": "labor", "a": "labour", "Labour": "Labour"}
        if request.param == "long mapping":
            mapping |= {f"old{n}": f"new{n}" for n in range(2_000)}
        schema = "word string, replacement string"
        return (
            make_df(spark, schema, mapping.items())
            if request.param == "table"
            else mapping
        )

    def test_replaces_whole_words_once(self, spark, spellings):
        texts = make_df(spark, "text string", self.TEXTS)
        assert_rows(
            respelling.replace_words(texts, "text", spellings, "new").drop("text"),
            2 * [(" labor  Labour labour, labour b\tc labor", 3)]
            + [("", 0), (None, None)],
        )

    def test_reports_changed_word_positions(self, spark, spellings):
        assert_rows(
            respelling.find_changed_words(
                make_df(spark, "text string", self.TEXTS), "text", spellings
            ),
            2 * [(1, "labour", "labor"), (5, "a", "labour"), (7, "labour", "labor")],
        )


class TestQuality:
    def test_counts_failing_rows_or_values_by_check_type(self, spark):
        models = {
            "child": make_df(
                spark, "id string", [(v,) for v in ("a", "b", "b", "b", None, None)]
            ),
            "parent": make_df(spark, "id string", [("a",), ("a",), (None,)]),
        }
        checks = [
            quality.ColumnChecks("child", "id", True, True, ["a"], "parent"),
            quality.ColumnChecks("parent", "id", accepted=["a"]),
        ]
        assert_rows(
            quality.build_quality_report(models, checks).drop("column_name"),
            [
                ("child", "unique", 1, False),
                ("child", "not_null", 2, False),
                ("child", "accepted_values", 1, False),
                ("child", "relationships", 3, False),
                ("parent", "accepted_values", 0, True),
            ],
        )
