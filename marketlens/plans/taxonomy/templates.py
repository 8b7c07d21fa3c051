"""Stem templates: text whose ``{{name}}`` slots each stand for all options of a macro."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    col,
    concat,
    create_map,
    exists,
    explode,
    explode_outer,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from marketlens.functions.text import append_each, open_token_text, pieces, token_text
from marketlens.operators.joins import LookupTable
from marketlens.operators.matching import find_phrases, padded
from marketlens.plans.taxonomy.rule_text import quoted_alternatives

OK = "ok"
UNKNOWN_MACRO = "unknown_macro"
TOO_LARGE = "too_large"

_ANCHOR_CHARS = 4
_SLOT_PATTERN = r"\{\{([^{}]*)\}\}"


@dataclass(frozen=True)
class Macros:
    """The ordered options of each macro, and the most phrases that a template is expanded to."""

    options: Mapping[str, Sequence[str]]
    phrase_limit: int = 10_000

    def __post_init__(self) -> None:
        if not all(self.options.values()):
            raise ValueError("Every macro needs at least one option")

    def status(self, template: Column) -> Column:
        """Whether a template is ``ok``, has an ``unknown_macro`` or is ``too_large``.

        Nothing is expanded, and the count stops growing at the limit, so it cannot overflow.
        """
        slots = self._slot_options(template)
        count = aggregate(
            slots,
            lit(1).cast("bigint"),
            lambda count, slot: least(
                count * array_size(slot), lit(self.phrase_limit + 1)
            ),
        )
        return (
            when(exists(slots, lambda slot: slot.isNull()), UNKNOWN_MACRO)
            .when(count > self.phrase_limit, TOO_LARGE)
            .when(template.isNotNull(), OK)
        )

    def phrases(self, template: Column) -> Column:
        """All phrases of an ``ok`` template. Slots vary independently, the rightmost fastest."""
        return aggregate(self.choices(template), _empty_string_array(), append_each)

    def choices(self, template: Column) -> Column:
        """A template as lists of texts, so that a phrase is one text from each list in turn."""
        literals = split(template, _SLOT_PATTERN)
        endings = zip_with(
            self._slot_options(template),
            F.slice(literals, 2, array_size(literals)),
            lambda options, literal: append_each(options, array(literal)),
        )
        return concat(array(F.slice(literals, 1, 1)), endings)

    def _slot_options(self, template: Column) -> Column:
        entries = [
            (lit(name), lit(list(options))) for name, options in self.options.items()
        ]
        by_name = create_map(*(part for entry in entries for part in entry))
        by_name = by_name.cast("map<string,array<string>>")
        names = regexp_extract_all(template, lit(_SLOT_PATTERN), 1)
        return transform(names, lambda name: try_element_at(by_name, name))


# French elided articles, accents on an e, plurals, and the endings of adjectives in -al.
FRENCH_MACROS = Macros(
    {
        "fr_'": ("", "d'", "d‘", "l'", "l‘"),
        "fr_e": ("e", "è", "é", "ê"),
        "fr_s": ("", "s"),
        "fr_lesa": ("l", "le", "les", "ux"),
    }
)


def _empty_string_array() -> Column:
    return lit([""]).cast("array<string>")


def has_stray_brace(template: Column) -> Column:
    """Whether a template has a brace outside its slots, which is likely a mistyped slot."""
    return regexp_replace(template, _SLOT_PATTERN, "").rlike("[{}]")


def expand(rules: DataFrame, macros: Macros) -> DataFrame:
    """Each template rule's ``status`` and, if it is ok, its ``phrases``."""
    template = col("stem_template")
    # Templates are tiny until expanded, so their file size would put them all in one task.
    templates = rules.filter(template.isNotNull()).repartition(
        rules.sparkSession.sparkContext.defaultParallelism, "rule_id"
    )
    phrases = when(col("status") == OK, macros.phrases(template))
    checked = templates.withColumn("status", macros.status(template))
    return checked.select("rule_id", "status", phrases.alias("phrases"))


def template_rules(rules: DataFrame, macros: Macros, field: str = "title") -> DataFrame:
    """The search rule of each template. A refused one has its status and no rule."""
    return expand(rules, macros).select(
        "rule_id",
        "status",
        array_size("phrases").cast("bigint").alias("phrase_count"),
        quoted_alternatives("phrases", field).alias("rule_text"),
    )


def template_phrases(rules: DataFrame, macros: Macros) -> DataFrame:
    """The distinct token texts of each ``ok`` template's phrases."""
    variants = expand(rules, macros).select(
        "rule_id", explode_outer("phrases").alias("phrase")
    )
    return variants.withColumn("phrase", token_text("phrase")).distinct()


def match_templates(
    rows: DataFrame, tokens: str, rules: DataFrame, macros: Macros
) -> DataFrame:
    """Pair each row with the ``rule_id`` of the templates that have a phrase in its token text.

    No template is too large: those beyond the phrase limit are tested slot by slot instead of being
    expanded. A template with an unknown macro has no phrases. A pair can appear more than once.
    """
    copied = rows.withColumn("_searched", col(tokens))
    matches = find_phrases(copied, "_searched", template_phrases(rules, macros)).drop(
        "phrase"
    )
    large = rules.filter(macros.status(col("stem_template")) == TOO_LARGE)
    large = large.select(
        "rule_id", macros.choices(col("stem_template")).alias("_choices")
    )
    return matches.unionByName(_match_slot_by_slot(rows, tokens, large))


def _match_slot_by_slot(
    rows: DataFrame, tokens: str, templates: DataFrame
) -> DataFrame:
    """Join on how a phrase can begin, then extend only the beginnings that the text contains."""

    def grown(beginnings: Column, choice: Column) -> Column:
        return transform(append_each(beginnings, choice), open_token_text)

    def opening(beginnings: Column, choice: Column) -> Column:
        # One more character tells whether an apostrophe at the anchor's end is an inner one.
        cut = transform(
            grown(beginnings, choice), lambda text: text.substr(1, _ANCHOR_CHARS + 1)
        )
        return array_distinct(cut)

    def anchor(text: Column) -> Column:
        return _without_final_sigma(
            substring_index(text, " ", 1).substr(1, _ANCHOR_CHARS)
        )

    def is_in_text(beginning: Column) -> Column:
        start = _without_final_sigma(concat(lit(" "), token_text(beginning)))
        return _without_final_sigma(padded(tokens)).contains(start)

    def extend(beginnings: Column, choice: Column) -> Column:
        return array_distinct(F.filter(grown(beginnings, choice), is_in_text))

    openings = transform(
        aggregate("_choices", _empty_string_array(), opening), token_text
    )
    anchors = array_remove(array_distinct(transform(openings, anchor)), "")
    index = LookupTable(templates.withColumn("_anchor", explode(anchors)))
    token_starts = explode(array_distinct(transform(pieces(tokens), anchor)))
    candidates = index.join_to(rows.withColumn("_anchor", token_starts), ["_anchor"])
    phrases = aggregate("_choices", _empty_string_array(), extend)
    is_match = exists(
        phrases, lambda phrase: padded(tokens).contains(padded(token_text(phrase)))
    )
    return candidates.filter(is_match).drop("_anchor", "_choices")


def _without_final_sigma(text: Column) -> Column:
    """Lower case spells the end of a cut-off Greek word differently from its middle."""
    return replace(text, lit("ς"), lit("σ"))
