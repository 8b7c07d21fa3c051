"""Tests for the exact text of generated search rules."""

from hashlib import sha256
from random import Random

import pytest

from marketlens.functions.text import token_text
from marketlens.plans.taxonomy import rule_text, templates
from marketlens.plans.taxonomy.templates import FRENCH_MACROS, Macros
from tests.support import assert_rows, make_df, table, collect_tuples


@pytest.fixture
def keyword_sets(spark):
    groups_per_rule = [
        [["a", "b"], ["x", None, "y"]],
        [["a", "", "a"]],
        [["a"], [None]],
        [],
        None,
    ]
    rows = [
        {"rule_id": n, "word_groups": groups}
        for n, groups in enumerate(groups_per_rule)
    ]
    return table(spark, "title_rules", rows)


def create_title_rules_table(spark, *stem_templates: str | None):
    rows = [
        {"rule_id": n, "stem_template": template}
        for n, template in enumerate(stem_templates)
    ]
    return table(spark, "title_rules", rows)


def test_phrase_rules(keyword_sets):
    assert_rows(
        rule_text.phrase_rules(keyword_sets),
        [
            (0, 4, 'title:("a x" OR "a y" OR "b x" OR "b y")'),
            (1, 3, 'title:("a" OR "" OR "a")'),
        ],
    )


def test_group_rules(keyword_sets):
    assert_rows(
        rule_text.group_rules(keyword_sets, field="body"),
        [(0, 4, "body:((a OR b) (x OR y))"), (1, 3, "body:(a OR  OR a)")],
    )


def test_expands_french_template_with_five_slots(spark):
    rules_df = create_title_rules_table(
        spark, "{{fr_'}}h{{fr_e}}b{{fr_e}}rgement{{fr_s}} loca{{fr_lesa}}"
    )
    rule = templates.template_rules(rules_df, FRENCH_MACROS).first()
    assert rule.phrase_count == 5 * 4 * 4 * 2 * 4
    assert rule.rule_text.startswith('title:("hebergement local" OR ')
    assert rule.rule_text.endswith(' OR "l‘hêbêrgements locaux")')
    digest = sha256(rule.rule_text.encode()).hexdigest()
    assert digest == "1cbf7bcb2215f1c8c5e845247edec1bb6f80ae539c37946edb88acabd134f9eb"


def test_rejected_templates_do_not_block_valid_templates(spark):
    stem_templates = [
        "{{{n}}}{{n}}",
        "",
        "{{n}}" * 3,
        "{{n}}" * 99,
        "{{n}}" * 99 + "{{N}}{{n}}",
        None,
    ]
    macros = Macros({"n": ["1", "2"]}, phrase_limit=4)
    assert_rows(
        templates.template_rules(
            create_title_rules_table(spark, *stem_templates), macros
        ),
        [
            (0, "ok", 4, 'title:("{1}1" OR "{1}2" OR "{2}1" OR "{2}2")'),
            (1, "ok", 1, 'title:("")'),
            (2, "too_large", None, None),
            (3, "too_large", None, None),
            (4, "unknown_macro", None, None),
        ],
    )


def test_per_slot_matching_is_equivalent_to_full_expansion(spark, either_size):
    rng = Random(0)
    template_parts = [
        "{{fr_'}}",
        "{{fr_e}}",
        "{{fr_s}}",
        " ",
        "-",
        "'",
        "d",
        "É",
        "ΑΣ",
        "{{none}}",
    ]
    title_parts = ["d", "l'", "d‘", "e", "é", "s", "ΑΣ", " ", " ", "'"]
    stem_templates = [
        "".join(rng.choices(template_parts, k=rng.randint(1, 5))) for _ in range(150)
    ]
    rows = [
        {"rule_id": n, "stem_template": template}
        for n, template in enumerate(stem_templates)
    ]
    rules_df = table(spark, "title_rules", rows)
    title_rows = [("".join(rng.choices(title_parts, k=12)),) for _ in range(150)]
    titles_df = make_df(spark, "title string", title_rows).select(
        token_text("title").alias("tokens")
    )

    def collect_matches(limit: int) -> set:
        macros = Macros(FRENCH_MACROS.options, limit)
        return set(
            collect_tuples(
                templates.match_templates(titles_df, "tokens", rules_df, macros)
            )
        )

    expanded_matches = collect_matches(limit=10_000)
    assert collect_matches(limit=0) == expanded_matches and len(expanded_matches) > 500
