"""Test jobs against hand-computed results on small synthetic inputs with nulls, ties and duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from marketlens.catalog import get_all_jobs
from marketlens.plans.site import HOSTED_FEED, REPORT_DAY
from tests.odd_tables import to_epoch
from tests.support import assert_rows, write_tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
MONDAY = date(2023, 8, 21)
EVE, WEEK = date(2025, 4, 22), date(2025, 4, 21)
BEFORE, TODAY, AFTER = (to_epoch(f"2025-04-{day} 00:00:00") for day in (22, 23, 24))
ASSISTANTS_LABEL = "Executive & Personal Assistants"


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


RETAIL_INPUTS = {
    "raw_customers": rows(
        "customer_id email signup_date marketing_channel",
        (1, "Ann@x.org", "2024-01-05", "ads"),
        (1, "ann@x.org", "2024-01-05", "ads"),
        (2, " ann@x.org", "2024-01-20", "ads"),
        (3, "", "2024-02-01", "mail"),
        (None, None, None, None),
    ),
    "raw_products": rows(
        "product_id category collections tags",
        (
            10,
            "pans",
            ["all", "all", None],
            ["Size_L", "Size_L", "Use_on_gas", "plain", "_x", None],
        ),
        (10, "pans", ["all"], ["Colour_"]),
        (11, None, ["all", "sale"], ["Size_L"]),
        (12, "pots", [], ["size_L"]),
        (None, "pots", ["all"], ["Size_L"]),
    ),
    "raw_orders": rows(
        "order_id customer_id order_date status",
        (100, 1, "2024-01-10", "completed"),
        (100, 1, "2024-01-10", "completed"),
        (101, 2, "2024-03-01", "completed"),
        (102, 9, "2024-03-02", "refunded"),
        (103, None, None, "Completed"),
        (None, 3, None, ""),
        (104, 3, None, None),
    ),
    "raw_order_items": rows(
        "order_item_id order_id product_id quantity unit_price",
        (1, 100, 10, "1", "30"),
        (2, 100, 11, "many", "5"),
        (2, 101, 10, "2", "30"),
        (3, 101, 11, "3", "20"),
        (4, 102, 10, "1", "30"),
        (None, 999, 99, "1", "1"),
        (5, None, None, "1", "1"),
    ),
}
NEW_JOB = {
    "feed_id": HOSTED_FEED,
    "age_days": 0,
    "duplicate_status": 0,
    "visibility": "organic",
}
JOB_SITE_INPUTS = {
    "occupation_monthly": rows(
        "month_start top_label engaged engaged_connected",
        *2 * [(JANUARY, "Office", 4, 1)],
        (FEBRUARY, "Office", None, 3),
        (MARCH, None, 5, 5),
        occupation_label=ASSISTANTS_LABEL,
        country="NL",
    ),
    "title_rules": rows(
        "rule_id occupation word_groups stem_template",
        (1, "food", [["chef", None]], None),
        (2, "food_pastry", [["pastry", "tart"], ["chef"]], None),
        (3, "food", [["", "senior"], ["chef"]], None),
        (4, "hotel", None, "delegue general heberg".replace("e", "{{fr_e}}")),
        (5, "echo", None, "{{fr_e}}" * 40),
        (6, "", [["pilot"]], "{{unknown}}"),
    ),
    "job_snapshots": rows(
        "job_id epoch title occupations classes_attached classes_defined",
        (1, 1, "Pilot", ["air"], 1, 2),
        (1, 2, "Chef, pastry", ["food", "food", ""], 1, 4),
        (2, 5, "Délégué général héberg.", ["a_b_c"], 3, 0),
        (2, 5, "Chef", ["food"], 1, 2),
        (2, 5, "Chef", ["food"], 1, 2),
        (3, 7, "Eé" * 20, None, 1, 1),
        (4, 8, "Eé" * 21, ["food"], 2, 0),
        snapshot_hour="2023-08-21 09:00:00",
        country="FR",
        **NEW_JOB,
    ),
    "job_revenue_daily": rows(
        "job_id revenue_cents", (1, 50), (1, 50), (2, None), (4, -7), (9, 1)
    ),
}
VISIBILITY_INPUTS = {
    "config_snapshots": rows(
        "rule_id epoch deleted_at tag_ids tags",
        (1, BEFORE, None, ["5"], ["a"]),
        (1, TODAY, None, ["5", "x"], ["b"]),
        (2, TODAY, None, ["997"], []),
        (3, BEFORE - 1, None, ["5"], []),
        (3, TODAY, TODAY, ["5"], []),
        kind="rule",
        state="nowhere",
    )
    + rows(
        "partner_id epoch feed_ids partner_labels",
        (7, TODAY, [10, 11, None], ["jobs_platform_partner", None]),
        (8, TODAY + 1, [11, 12, HOSTED_FEED], ["jobs_platform_partner"]),
        (9, TODAY, [HOSTED_FEED], []),
        kind="partner",
    ),
    "visibility_updates": rows(
        "job_id epoch feed_id state rule_ids",
        *2 * [(1, BEFORE, 10, 0, ["01", "2", "x"])],
        (1, BEFORE, 10, 1, ["3"]),
        (2, BEFORE, 11, 0, ["1"]),
        (2, TODAY, 11, None, []),
        (3, TODAY, 12, 0, ["2"]),
        (4, TODAY, HOSTED_FEED, 0, ["3"]),
        (4, AFTER, HOSTED_FEED, 1, []),
    ),
    "job_snapshots": rows(
        "job_id feed_id country",
        *[(1, 10, "US"), (1, 11, "US"), (2, 11, None), (3, 12, "US")],
        epoch=TODAY,
    ),
    "job_revenue_daily": rows(
        "job_id job_key revenue_day country occupations revenue_cents",
        (1, "one", "2025-04-23", "US", ["a_b", "a_c"], 100),
        (1, "one", "2025-04-22", "US", ["a_b"], 10),
        (2, None, "2025-04-23", None, ["z"], -5),
        (5, "five", "2025-04-23", "US", ["a"], None),
    ),
}

RETAIL_EXPECTED = {
    "duplicate_key_violations": [
        ("raw_customers", "customer_id", "1", 2),
        ("raw_customers", "email", "ann@x.org", 2),
        ("raw_products", "product_id", "10", 2),
        ("raw_orders", "order_id", "100", 2),
        ("raw_order_items", "order_item_id", "2", 2),
    ],
    "null_value_violations": [
        ("raw_customers", "customer_id", [None] * 8),
        ("raw_customers", "email", [None] * 8),
        ("raw_products", "product_id", [None, None, "pots", None, None]),
        ("raw_products", "category", ["11", None, None, None, None]),
        ("raw_orders", "order_id", [None, "3", None, ""]),
        ("raw_orders", "customer_id", ["103", None, None, "Completed"]),
        ("raw_order_items", "order_item_id", [None, "999", "99", "1", "1"]),
    ],
    "orphan_key_violations": [
        ("raw_orders", "customer_id", 102, 9),
        ("raw_order_items", "order_id", None, 999),
        ("raw_order_items", "product_id", None, 99),
    ],
    "unaccepted_status_values": [("Completed", 1), ("", 1)],
    "collection_tag_facets": [
        ("all", "Size", "L", 2),
        ("all", "Use", "on_gas", 1),
        ("all", "Colour", "", 1),
        ("sale", "Size", "L", 1),
    ],
    "facet_drilldown_counts": [
        ("all", selected_tag, other_tag, 1)
        for selected_tag in ("Size_L", "Use_on_gas", "Colour_")
        for other_tag in ("Size_L", "Use_on_gas", "Colour_")
        if selected_tag != other_tag
    ],
    "facet_sales": [
        ("Size", "L", 2, 2, 180),
        ("Use", "on_gas", 1, 2, 120),
        ("Colour", "", 1, 2, 120),
        ("size", "L", 1, 0, 0),
    ],
    "category_monthly_sales": [
        (JANUARY, "pans", 1, 0, 0, 60, 0.0),
        (JANUARY, None, 1, 0, 0, 0, 0.0),
        (MARCH, "pans", 1, 1, 0, 60, 0.5),
        (MARCH, None, 1, 0, 0, 60, 0.0),
    ],
    "product_pair_affinity": [(10, 11, 2, 2, 2, 1.0)],
    "mart_revenue_reconciliation": [
        ("repeated", "repeated", 2, 60, 120, 120),
        ("repeated", "single", 2, 0, 0, 0),
        ("single", "repeated", 1, 60, 60, 120),
        ("single", "single", 1, 60, 60, 60),
    ],
    "channel_tier_subtotals": [
        ("ads", "low_value", 1, 60),
        ("ads", "mid_value", 1, 120),
        ("ads", "SUBTOTAL", 2, 180),
        ("mail", "no_purchase", 1, 0),
        ("mail", "SUBTOTAL", 1, 0),
    ],
    "customer_tier_changes": [
        (1, JANUARY, "no_purchase", "low_value", 60),
        (2, MARCH, "no_purchase", "mid_value", 120),
    ],
    "signup_cohort_retention": [(JANUARY, 0, 2, 1, 0.5), (JANUARY, 2, 2, 1, 0.5)],
    "customer_identity_groups": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "mart_revenue_concentration": [
        ("customer_value_mart", 1, 120, 1, 240, 1.0),
        ("customer_value_mart", 2, 120, 1, 240, 1.0),
        ("customer_value_mart", 3, 0, 3, 240, 1.0),
        ("product_performance_mart", 10, 240, 1, 240, 0.8),
        ("product_performance_mart", 11, 60, 2, 300, 1.0),
        ("product_performance_mart", 12, 0, 3, 300, 1.0),
    ],
}
JOB_SITE_EXPECTED = {
    "occupation_engagement_metrics": [
        (month, "Office", ASSISTANTS_LABEL, "NL", metric, value)
        for month, values in [(JANUARY, (8.0, 2.0, 0.25)), (FEBRUARY, (0.0, 3.0, None))]
        for metric, value in zip(
            ("engaged", "engaged_connected", "connected_rate"), values
        )
    ],
    "occupation_engagement_trend": [
        (JANUARY, "Office", ASSISTANTS_LABEL, "NL", 8, 2, 0.25, None, None),
        (FEBRUARY, "Office", ASSISTANTS_LABEL, "NL", 0, 3, None, None, None),
    ],
    "title_group_matches": [(1, 6, 1), (1, 1, 2), (1, 2, 2), (2, 1, 5)],
    "title_phrase_matches": [(1, 6, 1), (1, 1, 2), (1, 3, 2), (2, 1, 5), (2, 3, 5)],
    "title_template_matches": [(2, 4, 5), (3, 5, 7)],
    "unused_rule_terms": [
        (2, 0, "tart", False, False),
        (3, 0, "", True, False),
        (3, 0, "senior", True, False),
    ],
    "title_rule_validation": [
        (1, "blank_term"),
        (3, "blank_term"),
        (4, "too_large"),
        (5, "too_large"),
        (6, "no_occupation"),
        (6, "unknown_macro"),
    ],
    "rule_precision_recall": [
        (1, "food", 2, 3, 2, 1.0, 2 / 3),
        (2, "food_pastry", 1, 0, 0, 0.0, None),
        (3, "food", 0, 3, 0, None, 0.0),
        (6, "", 1, 1, 1, 1.0, 1.0),
    ],
    "rule_conflict_pairs": [(1, 2, 1, 0.5), (1, 6, 1, 0.5), (2, 6, 1, 1.0)],
    "unmatched_title_ranking": [
        ("FR", 1, "délégué général héberg", 1),
        ("FR", 2, "eé" * 20, 1),
        ("FR", 3, "eé" * 21, 1),
    ],
    "occupation_reclassification": [
        ("food", "food_pastry", 1, 100),
        *((old, new, 1, 0) for old in ("a_b_c", "food") for new in ("food", "hotel")),
        (None, "echo", 1, 0),
        ("food", None, 1, -7),
    ],
    "attach_rate_reconciliation": [
        (MONDAY, "FR", "air", 1, 0.5, 0.5, "equal"),
        (MONDAY, "FR", "food", 1, 0.5, None, "ported_only"),
        (MONDAY, "FR", "", 1, 0.25, None, "ported_only"),
        (MONDAY, "FR", "a_b_c", 2, None, 3.0, "original_only"),
        (MONDAY, "FR", "food", 2, 1.0, 0.5, "different"),
        (MONDAY, "FR", "food", 4, None, 2.0, "original_only"),
    ],
}
VISIBILITY_EXPECTED = {
    "active_hiding_rules": [(1, 5), (1, None)],
    "jobs_hidden_by_rules": [(1, BEFORE, [1])],
    "hidden_jobs_per_rule": [(1, 1, 0, True), (2, 2, 1, True), (3, 1, 1, False)],
    "rule_snapshot_changes": [
        (1, REPORT_DAY, True, True, ["b"], ["a"]),
        (3, REPORT_DAY, True, False, [], []),
    ],
    "partner_feed_members": [(10, 1), (11, 1)],
    "partner_hidden_share": [
        (7, 2, 2, 1, 0.5),
        (8, 2, 3, 2, 2 / 3),
        (9, 0, 0, 0, None),
    ],
    "partner_feed_networks": [(7, [7, 8], 3, 3), (9, [9], 0, 0)],
    "daily_hidden_job_trend": [
        *((EVE - timedelta(days), 0, 0, 0, 0) for days in range(1, 31)),
        (EVE, 2, 2, 2, 0),
        (REPORT_DAY, 4, 3, 2, 1),
    ],
    "revenue_while_hidden": [
        (EVE, "US", 10, 0, 0),
        (REPORT_DAY, "US", 100, 100, 1),
        (REPORT_DAY, None, -5, -5, 1),
    ],
    "occupation_tree_revenue": [
        (WEEK, "a", 1, 110, 2, 0.55),
        (WEEK, "a_b", 2, 110, 1, 1.1),
        (WEEK, "a_c", 2, 100, 1, 1.0),
        (WEEK, "z", 1, -5, 0, None),
    ],
    "job_volume_parity": [(WEEK, "US", 2, 2, 1, 1 / 3), (WEEK, None, 1, 1, 1, 1.0)],
}
EXAMPLES = [
    (RETAIL_INPUTS, RETAIL_EXPECTED),
    (JOB_SITE_INPUTS, JOB_SITE_EXPECTED),
    (VISIBILITY_INPUTS, VISIBILITY_EXPECTED),
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run jobs concurrently in separate Spark sessions, since a single job leaves most cores idle."""

    def assert_job_output(name: str, data_dir: str, expected: list[tuple]) -> None:
        assert_rows(get_all_jobs()[name](spark.newSession(), data_dir), expected)

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for input_tables, expected_by_job in EXAMPLES:
            data_dir = write_tables(tmp_path_factory.mktemp("worked"), input_tables)
            for name, expected in expected_by_job.items():
                futures[name] = pool.submit(assert_job_output, name, data_dir, expected)
        yield futures


@pytest.mark.parametrize(
    "name", [name for _, expected_by_job in EXAMPLES for name in expected_by_job]
)
def test_job_output_matches_expected_rows(outcomes, name):
    outcomes[name].result()
