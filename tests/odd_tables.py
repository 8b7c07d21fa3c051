"""Generate small, schema-conforming input tables full of edge cases.

All names, addresses and malformed values are synthetic. Low cardinality and frequent nulls make
ties and duplicates common, and each ID column is skewed so that one key has a third of the rows.
"""

import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

HOSTED_FEED = 50461
BAD_DATES = [
    "",
    "2024-02-30",
    "0000-01-01",
    "2024-5-1",
    "2024-05-01\n",
    "２０２４-05-01",
    "n/a",
]
ID_TEXTS = ["1", "2", "3", "4", "005", " 6 ", "7\n", "-1", "", "x", "9" * 19]
CODES = ["a", "a_b", "a_b", "a_c", "a_b_c", "d", "d_e", "_x", "y_", "a__b", ""]
WORDS = (
    "chef Chefs CHEF d'hôtel d’hôtel l‘hôtel hôtel hôtel hotels de la cuisine cuisinier "
    "labour Labour labour, flavour humour s d' o''clock 2x8 担当 - ★ local locaux"
).split() + ["", "chef\nde", "la cuisine"]
TERMS = WORDS + ["chef de", "de la", '"chef"', " ", "Chef-de", "missing"]
UNLISTED_WORDS = ["baker", "Baker,", "zoë", "𝒜", "ｚ", "7", "?!", "chef"]
TEMPLATE_PARTS = (
    "{{fr_'}}hôtel{{fr_s}}|ch{{fr_e}}f{{fr_s}}|loca{{fr_lesa}}| | | d{{fr_e}} |{{fr_s}}|chef|"
    "{{FR_E}}|{{}}|{|{{{fr_s}}}|"
).split("|") + ["{{fr_e}}" * 40]


def to_epoch(timestamp: str) -> int:
    """Convert an ISO-format UTC date or timestamp to epoch seconds."""
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


# Timestamps at and around the midnight boundaries of the reporting periods.
BOUNDARY_EPOCHS = [
    to_epoch(day) + offset
    for day in ("2025-03-23", "2025-04-22", "2025-04-23", "2025-04-24")
    for offset in (-1, 0, 1, 40_000)
]


class _Dice(random.Random):
    def any(self, *values: object) -> object:
        return None if self.random() < 0.06 else self.choice(values)

    def mostly(self, common_value: object, *rare_values: object) -> object:
        return (
            common_value if self.random() < 0.8 else self.choice([None, *rare_values])
        )

    def key(self, count: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(-1, count)

    def list_of(self, values: Sequence, max_length: int = 3) -> list | None:
        return self.any([self.any(*values) for _ in range(self.randint(0, max_length))])

    def text(
        self, parts: Sequence[str], max_parts: int, separator: str = " "
    ) -> str | None:
        return self.any(
            separator.join(self.choices(parts, k=self.randint(0, max_parts)))
        )

    def day(self, start_date: str, count: int, step: int = 1) -> date:
        return date.fromisoformat(start_date) + timedelta(
            days=step * self.randrange(count)
        )

    def date_text(self, day: date) -> str | None:
        return self.mostly(str(day), f" {day}", f"{day} ", *BAD_DATES)

    def rows(self, count: int, row_factory: Callable[["_Dice"], dict]) -> list[dict]:
        rows = [row_factory(self) for _ in range(count)]
        rows += self.choices(rows, k=count // 8)
        self.shuffle(rows)
        return rows


def _random_impression(dice: _Dice) -> dict:
    return {
        "event_date": dice.day(
            dice.choice(["2024-10-21", "2024-12-29", "2025-03-22"]), 5
        ),
        "device": dice.choice(["desktop", "mobile", ""]),
        "account_id": dice.any(dice.key(60)),
        "title_id": dice.any(dice.key(130)),
        "clicked": dice.any(0, 0, 1, 1, 2, -1),
        "country": dice.mostly("us", "US", "fr", ""),
        "traffic_group": dice.mostly("regular", "spider", "Spider", "privileged", ""),
    }


def _random_profile(dice: _Dice) -> dict:
    return {
        "account_id": dice.any(dice.key(50)),
        "profile_date": dice.day(
            dice.choice(["2010-12-31", "2024-10-22", "2024-12-30"]), 3
        ),
        "country": dice.mostly("us", "US"),
        "searchable": dice.mostly("yes", "no", "Yes"),
        "degree": dice.any("law", "lawn care", "x\nattorney", "Law", "art", ""),
        "last_title": dice.mostly("attorney", "attorney\nassistant", "Attorney", ""),
    }


def _random_snapshot(dice: _Dice) -> dict:
    epoch = dice.choice([to_epoch("2023-08-21"), to_epoch("2025-04-23")])
    epoch += dice.choice([-1, 0, 3_599, 7_200, 86_399, 86_400])
    hour = f"{datetime.fromtimestamp(epoch, UTC):%Y-%m-%d %H}:00:00"
    edge_case_hours = [
        f" {hour}",
        f"{hour} ",
        hour[:10],
        f"{hour[:14]}30:59",
        f"{hour[:11]}24:00:00",
    ]
    return {
        "job_id": dice.key(90),
        "epoch": epoch,
        "snapshot_hour": dice.mostly(hour, hour.replace(" ", "T"), *edge_case_hours),
        "country": dice.any("US", "US", "JP", "FR", "us", "ZA", ""),
        "feed_id": dice.any(HOSTED_FEED, HOSTED_FEED, dice.key(30)),
        "feed_type": dice.any("xml", "api", "SUBTOTAL", ""),
        "title": dice.choice(
            ["Chef de cuisine", dice.text(WORDS, 6), dice.text(UNLISTED_WORDS, 4)]
        ),
        "description": dice.text(WORDS, 30),
        "occupations": dice.list_of(CODES),
        "visibility": dice.any(
            "organic", "jobalert", "sponsored", "sponsored", "nowhere"
        ),
        "sponsorship": dice.mostly("spon_active", "paused"),
        "duplicate_status": dice.mostly(0, 1, 2),
        "age_days": dice.mostly(0, 1, -1),
        "classes_attached": dice.any(0, 1, 2, 5, -1),
        "classes_defined": dice.any(3, 4, 7, 9, 0, -1),
    }


def _random_charge(dice: _Dice) -> dict:
    day = dice.day(dice.choice(["2023-08-20", "2023-08-26", "2025-04-22"]), 3)
    job_id = dice.key(40)
    return {
        "revenue_day": dice.date_text(day),
        "country": dice.mostly("US", "FR", " US", ""),
        "job_key": dice.mostly(f"key{job_id}", ""),
        "job_id": dice.any(job_id),
        "occupations": dice.list_of(CODES),
        "revenue_cents": dice.any(0, 1, 57, -33, 10**13),
        "load_date": dice.day("2025-04-25", 6),
    }


def _random_update(dice: _Dice) -> dict:
    return {
        "job_id": dice.key(90),
        "epoch": dice.choice(BOUNDARY_EPOCHS),
        "feed_id": dice.mostly(dice.key(30), HOSTED_FEED),
        "state": dice.any(0, 0, 1, 3, -1),
        "rule_ids": dice.list_of(ID_TEXTS, 5),
        "load_date": dice.day("2025-04-25", 6),
    }


def _random_config_snapshot(dice: _Dice) -> dict:
    partner_id = dice.key(25)
    return {
        "epoch": dice.choice(BOUNDARY_EPOCHS),
        "kind": dice.choice(["rule", "rule", "partner", "partner", "Rule"]),
        "rule_id": dice.any(dice.key(9)),
        "state": dice.mostly("nowhere", "organic", "Nowhere"),
        "deleted_at": dice.mostly(None, 0),
        "tag_ids": dice.list_of(["997", "0997", *ID_TEXTS]),
        "tags": dice.list_of(["cat_risk", "CAT_RISK", "spam", "é", "𝒜", "ｚ", ""]),
        "partner_id": dice.any(partner_id),
        "feed_ids": dice.list_of(
            [partner_id, partner_id, partner_id + 1, HOSTED_FEED], 2
        ),
        "partner_labels": dice.list_of(
            ["jobs_platform_partner", "Jobs_Platform_Partner"]
        ),
    }


def _random_occupation_month(dice: _Dice) -> dict:
    return {
        "month_start": date(
            dice.randint(2023, 2025), dice.randint(1, 5), dice.choice([1, 1, 15])
        ),
        "top_label": dice.any("Office", "office", ""),
        "occupation_label": dice.mostly("Executive & Personal Assistants", "Cooks"),
        "country": dice.mostly("NL", "nl", "US"),
        "engaged": dice.any(0, 0, 10, 400, -10),
        "engaged_connected": dice.any(0, 3, 50),
    }


def _random_title_rule(dice: _Dice, rule_id: int) -> dict:
    word_groups = [dice.list_of(TERMS, 9) for _ in range(dice.randint(0, 3))]
    return {
        "rule_id": rule_id,
        "occupation": dice.any(*CODES),
        "word_groups": dice.mostly(word_groups),
        "stem_template": dice.text(TEMPLATE_PARTS, 3, ""),
    }


def _random_customer(dice: _Dice) -> dict:
    email = f"user{dice.randrange(70)}@example.org"
    return {
        "customer_id": dice.any(dice.key(60)),
        "first_name": dice.mostly("Ann", "", " Zoë"),
        "last_name": dice.mostly("Lee", 'O"Neil, Jr.\r\n'),
        "email": dice.mostly(
            email, email.upper(), f" {email}", "ÉVA@example.org", "", " "
        ),
        "signup_date": dice.date_text(dice.day("2024-01-31", 3, 30)),
        "country": dice.any("US", "CA"),
        "state": dice.mostly("WA", "NULL"),
        "marketing_channel": dice.any("email", "search", ""),
    }


def _random_product(dice: _Dice) -> dict:
    return {
        "product_id": dice.any(dice.key(25)),
        "product_name": dice.mostly("Whisk", "a\\b", ""),
        "category": dice.any("Tools", "tools", ""),
        "launch_date": dice.date_text(
            dice.choice([date.min, date(1582, 10, 10), date.max])
        ),
        "is_active": dice.any("true", " YES ", "Off", "0", "t\n", "maybe", ""),
        "collections": dice.list_of(["all", "All", "new", ""]),
        "tags": dice.list_of(
            ["Diet_Vegan", "diet_Vegan", "a_b_c", "a_", "_x", "sale", "%_+"], 6
        ),
    }


def _random_order(dice: _Dice) -> dict:
    order_id = dice.key(150)
    day = dice.day(
        dice.choice(["2024-01-31", "2024-03-31", "2024-10-22", "2025-04-22"]), 2
    )
    return {
        "order_id": dice.any(order_id),
        "customer_id": dice.mostly(order_id // 2, dice.key(70)),
        "order_date": dice.date_text(day),
        "status": dice.mostly(
            "completed", "refunded", "cancelled", "Completed", "completed ", ""
        ),
    }


def _item(dice: _Dice) -> dict:
    edge_case_prices = [
        "99999999.994",
        "99999999.995",
        "1e2",
        "12.",
        ".5",
        "1,5",
        "NaN",
        "5\t",
        "",
    ]
    return {
        "order_item_id": dice.any(dice.key(400)),
        "order_id": dice.any(dice.key(170)),
        "product_id": dice.any(dice.key(30)),
        "quantity": dice.any(
            "1", "1", "2", " +3 ", "-1", "0", "1.0", "1234567890", "٣", ""
        ),
        "unit_price": dice.mostly(
            dice.any("50", "100.00", " 12.345", "-0.005"), *edge_case_prices
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    dice = _Dice(seed)
    charges = dice.rows(600, _random_charge)
    redelivered_charges = [
        {**charge, "load_date": date(2025, 5, 9)} for charge in charges[:60]
    ]
    return {
        "impressions": dice.rows(2_500, _random_impression),
        "profiles": dice.rows(200, _random_profile),
        "job_snapshots": dice.rows(1_500, _random_snapshot),
        "job_revenue_daily": charges + redelivered_charges,
        "visibility_updates": dice.rows(700, _random_update),
        "config_snapshots": dice.rows(500, _random_config_snapshot),
        "occupation_monthly": dice.rows(300, _random_occupation_month),
        "title_rules": [
            _random_title_rule(dice, rule_id)
            for rule_id in dice.sample(range(500), 120)
        ],
        "raw_customers": dice.rows(100, _random_customer),
        "raw_products": dice.rows(60, _random_product),
        "raw_orders": dice.rows(300, _random_order),
        "raw_order_items": dice.rows(600, _item),
    }
