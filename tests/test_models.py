"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    desc,
    struct,
    transform,
    when,
)

from marketlens.functions.text import token_text
from marketlens.operators.matching import match_in_any_order
from marketlens.plans.engagement import click_model, forecasting, recommender
from marketlens.plans.engagement import jobs as engagement
from marketlens.plans.retail import customer_models
from marketlens.plans.retail import jobs as retail
from marketlens.plans.taxonomy import classifier, suggestions
from marketlens.plans.taxonomy import jobs as taxonomy
from marketlens.sources.tables import read_table
from marketlens.sources.workspace import materialize
from tests.support import assert_rows, reference_rows, make_df, table, collect_tuples


def group_values_by_key(pairs) -> dict:
    grouped = defaultdict(set)
    for key, value in pairs:
        grouped[key].add(value)
    return grouped


def clicked_titles(data_dir: str, condition: str) -> dict[int, set[int]]:
    query = f"""SELECT account_id, title_id FROM seeker_views
                    WHERE clicked > 0 AND account_id + title_id IS NOT NULL AND {condition}"""
    return group_values_by_key(reference_rows(data_dir, query))


class TestTitleAffinity:
    @pytest.mark.usefixtures("either_size")
    def test_matches_reference_personalized_pagerank(self, spark, odd_dir):
        titles_by_account = clicked_titles(odd_dir, "true")
        accounts_by_title = group_values_by_key(
            (t, account) for account, ts in titles_by_account.items() for t in ts
        )
        cohort = clicked_titles(odd_dir, "in_cohort").keys()
        weights = restart_weights = {
            account: (account in cohort) / len(cohort) for account in titles_by_account
        }
        for _ in range(10):
            title_scores = {
                title: sum(
                    weights[account] / len(titles_by_account[account])
                    for account in accounts
                )
                for title, accounts in accounts_by_title.items()
            }
            weights = {
                account: 0.85
                * sum(title_scores[t] / len(accounts_by_title[t]) for t in titles)
                + 0.15 * restart_weights[account]
                for account, titles in titles_by_account.items()
            }
        assert sum(title_scores.values()) == pytest.approx(1)
        assert_rows(
            engagement.cohort_title_affinity(spark, odd_dir), title_scores.items()
        )


class TestClickRates:
    CELLS = """SELECT title_id, device, in_cohort, count(*), count(*) FILTER (clicked > 0)
               FROM seeker_views WHERE event_date >= DATE '2025-03-24' GROUP BY 1, 2, 3"""

    @pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
    def test_log_loss_beats_global_rate_baseline(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        [(global_rate,)] = reference_rows(
            data_dir,
            """SELECT count(*) FILTER (clicked > 0) / count(*) FROM seeker_views
               WHERE event_date < DATE '2025-03-24'""",
        )
        predictions = engagement.click_rate_model(spark, data_dir).toPandas()

        def log_loss(rate):
            non_clicks = predictions.test_rows - predictions.test_clicks
            return -(
                predictions.test_clicks * np.log(rate) + non_clicks * np.log(1 - rate)
            ).sum()

        assert log_loss(predictions.predicted_rate) <= 0.97 * log_loss(global_rate)

    @pytest.mark.usefixtures("either_size")
    def test_predicts_valid_rate_for_every_held_out_combination(self, spark, odd_dir):
        predictions = engagement.click_rate_model(spark, odd_dir)
        assert_rows(
            predictions.drop("predicted_rate"), reference_rows(odd_dir, self.CELLS)
        )
        assert all(0 < row.predicted_rate < 1 for row in predictions.collect())

    def test_does_not_train_on_held_out_clicks(self, spark, odd_dir):
        cutoff = engagement.TRAINING_CUTOFF
        impressions = read_table(spark, odd_dir, "impressions")
        cohort = engagement.qualified_cohort_accounts(spark, odd_dir)
        masked = impressions.withColumn(
            "clicked", when(col("event_date") < cutoff, col("clicked"))
        )
        full_result, masked_result = (
            click_model.predict_click_rates(df, cohort, cutoff)
            for df in (impressions, masked)
        )
        assert_rows(
            full_result.drop("test_clicks"),
            collect_tuples(masked_result.drop("test_clicks")),
        )


class TestRecommendations:
    PAST = "event_date < DATE '2025-03-24'"

    @staticmethod
    def assert_complete(
        recommendations: list[tuple], clicked: dict[int, set[int]]
    ) -> None:
        known_titles = set().union(*clicked.values())
        titles = group_values_by_key(
            (account, title) for account, _, title in recommendations
        )
        lengths = {
            account: min(10, len(known_titles) - len(seen))
            for account, seen in clicked.items()
        }
        ranks = [
            (account, n + 1)
            for account, length in lengths.items()
            for n in range(length)
        ]
        assert sorted(row[:2] for row in recommendations) == sorted(ranks)
        for account, seen in clicked.items():
            assert len(titles[account]) == lengths[account]
            assert titles[account] <= known_titles and titles[account].isdisjoint(seen)

    def test_beats_popularity_baseline(self, spark, large_sample_dir):
        train_clicks = clicked_titles(large_sample_dir, self.PAST)
        test_clicks = clicked_titles(large_sample_dir, f"NOT {self.PAST}")
        recommendations = collect_tuples(
            engagement.title_recommendations(spark, large_sample_dir)
        )
        self.assert_complete(recommendations, train_clicks)
        popularity = Counter(
            title for titles in train_clicks.values() for title in titles
        )
        ranked_titles = sorted(
            popularity, key=lambda title: (-popularity[title], title)
        )
        baseline_hits = sum(
            title in test_clicks[account]
            for account, seen in train_clicks.items()
            for title in [
                title for title in ranked_titles[: len(seen) + 10] if title not in seen
            ][:10]
        )
        assert (
            sum(title in test_clicks[account] for account, _, title in recommendations)
            >= 1.5 * baseline_hits
        )

    @pytest.mark.usefixtures("either_size")
    def test_returns_complete_lists_on_edge_case_data(self, spark, odd_dir):
        recommendations = collect_tuples(
            engagement.title_recommendations(spark, odd_dir)
        )
        self.assert_complete(recommendations, clicked_titles(odd_dir, self.PAST))

    def test_is_independent_of_input_order(self, spark, odd_dir):
        impressions = read_table(spark, odd_dir, "impressions")
        shuffled = impressions.repartition(5).sortWithinPartitions(desc("title_id"))
        expected = collect_tuples(recommender.recommend_titles(impressions, tastes=4))
        assert_rows(recommender.recommend_titles(shuffled, tastes=4), expected)

    @pytest.mark.parametrize("alike", [1, 60])
    def test_recommends_remaining_titles_when_nearly_all_are_clicked(
        self, spark, alike
    ):
        clicked = {-1: set(range(2_500)), -2: set(range(3, 2_500))}
        clicked |= {account: {7} for account in range(alike)}
        rows = [
            {"account_id": a, "title_id": t}
            for a, titles in clicked.items()
            for t in titles
        ]
        impressions = table(
            spark, "impressions", rows, clicked=1, traffic_group="regular"
        )
        self.assert_complete(
            collect_tuples(recommender.recommend_titles(impressions)), clicked
        )


class TestForecast:
    @pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
    def test_beats_naive_last_month_baseline(self, spark, request, folder):
        forecasts = engagement.engagement_forecast(
            spark, request.getfixturevalue(folder)
        ).toPandas()
        error = (forecasts.forecast_engaged - forecasts.actual_engaged).abs().sum()
        assert error < (forecasts.last_engaged - forecasts.actual_engaged).abs().sum()

    def test_handles_short_and_negative_series(self, spark, odd_dir):
        expected = reference_rows(
            odd_dir,
            """WITH series AS (
                   SELECT top_label, country, CAST(date_trunc('month', month_start) AS DATE) AS m,
                          CAST(sum(ifnull(engaged, 0)) AS BIGINT) AS engaged
                   FROM occupation_monthly WHERE top_label || country IS NOT NULL GROUP BY 1, 2, 3
               )
               SELECT * FROM (
                   SELECT top_label, country,
                          unnest([make_date(2025, n, 1) FOR n IN [2, 3, 4]]) AS m,
                          max_by(engaged, series.m)
                   FROM series WHERE series.m < DATE '2025-02-01' GROUP BY 1, 2
               ) LEFT JOIN series USING (top_label, country, m)""",
        )
        forecasts = engagement.engagement_forecast(spark, odd_dir)
        assert_rows(forecasts.drop("forecast_engaged"), expected)
        assert all(0 <= row.forecast_engaged < np.inf for row in forecasts.collect())

    def test_extrapolates_trend_and_seasonality_without_leakage(self, spark):
        def simulate_engagement(month: int) -> int:
            return int(10_000 * 1.2 ** (month / 12) * (2 if month % 12 == 2 else 1))

        rows = [
            {
                "month_start": date(2023 + n // 12, n % 12 + 1, 1),
                "engaged": simulate_engagement(n) * (n < 25),
            }
            for n in range(28)
        ]
        series = table(
            spark, "occupation_monthly", rows, top_label="Office", country="NL"
        )
        forecasts = (
            forecasting.forecast(series, date(2025, 2, 1))
            .orderBy("month_start")
            .collect()
        )
        expected = [simulate_engagement(n) for n in (25, 26, 27)]
        assert [row.forecast_engaged for row in forecasts] == pytest.approx(
            expected, rel=0.01
        )

    def test_uses_full_history_and_stays_finite_for_mistyped_year(self, spark):
        # NL grows tenfold each year; BE has a single month with the year mistyped as 24.
        rows = [
            {
                "month_start": date(2021 + n // 12, n % 12 + 1, 1),
                "engaged": int(10 ** (4 + n / 12)),
            }
            for n in range(48)
        ]
        rows += [{"month_start": date(24, 1, 1), "engaged": 5, "country": "BE"}]
        series = table(
            spark, "occupation_monthly", rows, top_label="Office", country="NL"
        )
        forecasts = forecasting.forecast(series, date(2025, 1, 1), months=1).collect()
        actual = {row.country: row.forecast_engaged for row in forecasts}
        assert (
            actual["NL"] == pytest.approx(10**8, rel=0.05)
            and 0 <= actual["BE"] < np.inf
        )


class TestCustomerClusters:
    PROFILES = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date),
               count(DISTINCT order_id), sum(amount)
        FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id"""
    SCHEMA = "customer_id int, recency_days int, completed_orders int, lifetime_revenue decimal"

    @pytest.mark.parametrize(
        "folder", ["small_sample_dir", "sample_dir", "large_sample_dir"]
    )
    def test_within_cluster_variance_is_low(self, spark, request, folder):
        customers = retail.customer_clusters(
            spark, request.getfixturevalue(folder)
        ).toPandas()
        features = np.log1p(customers.iloc[:, 1:4].to_numpy(float).clip(0))
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        cluster_ids = customers.cluster_id.to_numpy()
        assert set(cluster_ids) == {0, 1, 2, 3}
        centroids = np.array(
            [features[cluster_ids == n].mean(axis=0) for n in range(4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
        assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.45 * (
            features**2
        ).sum()

    def test_profiles_match_reference_on_edge_case_data(self, spark, odd_dir):
        customers = retail.customer_clusters(spark, odd_dir)
        assert_rows(
            customers.drop("cluster_id"), reference_rows(odd_dir, self.PROFILES)
        )

    @pytest.mark.parametrize("revenues", [[5], [5, 5, 5], [-3, 0, 90, 90]])
    def test_handles_fewer_distinct_points_than_clusters(self, spark, revenues):
        rows = [(n, 1, 1, Decimal(revenue)) for n, revenue in enumerate(revenues)]
        profiles = make_df(spark, self.SCHEMA, rows)
        clustered = customer_models.cluster_profiles(profiles).orderBy("customer_id")
        assert [row.cluster_id for row in clustered.collect()] == [
            r == 90 for r in revenues
        ]


class TestRepeatPurchase:
    SCHEMA = (
        "customer_id int, past_orders int, recency_days int, tenure_days int, recent_orders int, "
        "bought_again boolean"
    )

    @pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
    def test_held_out_auc(self, spark, request, folder):
        customers = retail.repeat_purchase_model(
            spark, request.getfixturevalue(folder)
        ).toPandas()
        held_out = customers[customers.is_held_out]
        positive_scores = held_out.repeat_probability[held_out.bought_again].to_numpy()
        negative_scores = held_out.repeat_probability[~held_out.bought_again].to_numpy()
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.65

    @pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
    def test_purchase_histories_match_reference(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        expected = reference_rows(
            data_dir,
            """SELECT customer_id, count(DISTINCT order_id) FILTER (days < 0) AS past,
                      -max(days) FILTER (days < 0), bool_or(days BETWEEN 0 AND 181),
                      customer_id % 5 = 0
               FROM (SELECT *, order_date - DATE '2024-10-23' AS days FROM shop_orders)
               WHERE status = 'completed' AND order_id + customer_id + days IS NOT NULL
               GROUP BY customer_id HAVING past > 0""",
        )
        customers = retail.repeat_purchase_model(spark, data_dir)
        assert_rows(customers.drop("repeat_probability"), expected)

    @pytest.mark.parametrize("buyers_from", [4, 99])
    def test_does_not_train_on_held_out_labels(self, spark, buyers_from):
        def predict_probabilities(held_out_label: bool):
            rows = [
                (n, n + 1, 9, 9, 1, n >= buyers_from if n else held_out_label)
                for n in range(9)
            ]
            histories = make_df(spark, self.SCHEMA, rows)
            scored = customer_models.predict_repeat_purchase(
                histories, col("customer_id") == 0
            )
            return [
                row.repeat_probability
                for row in scored.orderBy("customer_id").collect()
            ]

        assert predict_probabilities(True) == pytest.approx(
            predict_probabilities(False)
        )


class TestOccupationClassifier:
    @pytest.mark.parametrize(
        "folder, accuracy", [("sample_dir", 0.5), ("large_sample_dir", 0.7)]
    )
    def test_held_out_accuracy(self, spark, request, folder, accuracy):
        data_dir = request.getfixturevalue(folder)
        examples = reference_rows(
            data_dir,
            """SELECT DISTINCT job_id, title, occupations[1] AS code FROM job_snapshots
               WHERE title IS NOT NULL AND len(occupations) = 1 AND code <> ''
                 AND job_id % 5 = 0""",
        )
        predictions = set(
            collect_tuples(taxonomy.title_occupation_classifier(spark, data_dir))
        )
        assert len(predictions.intersection(examples)) >= accuracy * len(examples)

    @pytest.mark.usefixtures("either_size")
    def test_predicts_one_occupation_per_title(self, spark, odd_dir):
        query = (
            "SELECT DISTINCT job_id, title FROM job_snapshots WHERE title IS NOT NULL"
        )
        titles = reference_rows(odd_dir, query)
        predictions = collect_tuples(
            taxonomy.title_occupation_classifier(spark, odd_dir)
        )
        assert sorted(row[:2] for row in predictions) == sorted(titles)
        codes_per_title = group_values_by_key(row[1:] for row in predictions).values()
        assert all(len(codes) == 1 and None not in codes for codes in codes_per_title)

    @pytest.mark.parametrize("first_held_out, expected", [(2, "cook"), (0, None)])
    def test_does_not_train_on_held_out_labels(self, spark, first_held_out, expected):
        rows = [
            {"job_id": 1, "title": "Chef", "occupations": ["cook"]},
            {"job_id": 2, "title": "Pilot", "occupations": ["aviator"]},
        ]
        predictions = classifier.propose_occupations(
            table(spark, "job_snapshots", rows), col("job_id") >= first_held_out
        )
        assert_rows(predictions, [(1, "Chef", expected), (2, "Pilot", expected)])


class TestKeywordSuggestions:
    @pytest.mark.usefixtures("either_size")
    def test_suggests_missing_keywords_and_ignores_noise(self, spark):
        # Synthetic titles; the misspellings are intentional.
        titles = 20 * ["Pastry chef", "Senior pastry chef"] + 6 * ["Senior pastry cook"]
        titles += ["Pastry chefs", "Pastyr chef", "Pastri chef"] + 7 * [
            "Pastry kitchen lead"
        ]
        rows = [{"title": title, "occupations": ["baker"]} for title in titles]
        rows += 3 * [{"title": "Pastry seller", "occupations": ["shop"]}]
        rows += [{"title": "Pastry seller", "occupations": ["baker"]}]
        rows += [
            {
                "title": None,
                "description": "We need a PASTRY\ncook.",
                "occupations": None,
            }
        ]
        # Rule terms appear next to a true synonym, stop words, and a name in duplicated text.
        descriptions = [
            "Our viennoiserie chef bakes",
            "A viennoiserie chef.",
            "Viennoiserie chef",
        ]
        descriptions += [
            "Help the chef with pastry and bread",
            "The chef makes pastry and tea",
        ]
        descriptions += 4 * ["Join Acme chef school"]
        rows += [
            {"description": text, "occupations": ["baker"]} for text in descriptions
        ]
        rows += [{"description": f"Sell the bread and cake no {n}"} for n in range(5)]
        snapshots = table(
            spark, "job_snapshots", [{"job_id": n} | r for n, r in enumerate(rows)]
        )
        rules = table(
            spark,
            "title_rules",
            [
                {"rule_id": 1, "word_groups": [["pastry", None], ["Chef"]]},
                {"rule_id": 2, "word_groups": [["pastry"], []]},
            ],
            occupation="baker",
        )
        assert_rows(
            suggestions.suggest_keywords(snapshots, rules),
            [
                (1, 0, "pastri", "misspelling", 1, 1.0, 0),
                (1, 0, "pastyr", "misspelling", 1, 1.0, 0),
                (1, 0, "viennoiserie", "synonym", 0, 1.0, 3),
                (1, 1, "kitchen lead", "synonym", 7, 1.0, 0),
                (1, 1, "chefs", "variant", 1, 1.0, 0),
                (1, 1, "cook", "synonym", 6, 1.0, 1),
            ],
        )

    def test_recovers_removed_terms(self, spark, large_sample_dir):
        rules = read_table(spark, large_sample_dir, "title_rules")
        without_first_term = transform(
            "word_groups", lambda group: F.slice(group, 2, 1_000)
        )
        suggested = suggestions.suggest_keywords(
            read_table(spark, large_sample_dir, "job_snapshots"),
            rules.withColumn("word_groups", without_first_term),
        )
        removed_terms = reference_rows(
            large_sample_dir,
            """SELECT rule_id, 1, word_groups[2][1] AS term
               FROM title_rules JOIN matched_jobs USING (rule_id)
               JOIN titled_snapshots USING (job_id)
               SEMI JOIN (SELECT job_id, unnest(occupations) AS occupation FROM job_snapshots)
                   USING (job_id, occupation)
               WHERE len(word_groups) = 2 AND list_contains(tokens, term)
                 AND len(word_groups[1]) > 1 AND len(word_groups[2]) > 1
                 AND NOT list_contains(word_groups[2][2:], term)
                 AND list_has_any(tokens, word_groups[1][2:])
               GROUP BY ALL HAVING count(DISTINCT job_id) >= 3""",
        )
        suggested_terms = {row[:3] for row in collect_tuples(suggested)}
        assert len(removed_terms) > 100
        assert len(suggested_terms.intersection(removed_terms)) >= 0.9 * len(
            removed_terms
        )

    def test_held_out_synonym_precision(self, spark, large_sample_dir):
        rules = read_table(spark, large_sample_dir, "title_rules")
        snapshots = read_table(spark, large_sample_dir, "job_snapshots")
        suggested = suggestions.suggest_keywords(
            snapshots.where("job_id % 3 > 0"), rules
        )

        def substitute_synonym(group, index):
            return when(index == col("group_index"), array("suggested_term")).otherwise(
                group
            )

        synonym_rules = (
            suggested.where("kind = 'synonym'")
            .join(rules, "rule_id")
            .select(
                struct("rule_id", "group_index", "suggested_term").alias("rule_id"),
                "occupation",
                transform("word_groups", substitute_synonym).alias("word_groups"),
            )
        )
        held_out = snapshots.where("job_id % 3 = 0").withColumn(
            "title", token_text("title")
        )
        matches = match_in_any_order(
            held_out, "title", materialize(synonym_rules, "amended")
        )
        is_correct = array_contains("occupations", col("occupation")).cast("int")
        precisions = [
            row[1] or 0
            for row in matches.groupBy("rule_id").agg(avg(is_correct)).collect()
        ]
        assert len(precisions) > 100 and np.mean(precisions) >= 0.8
