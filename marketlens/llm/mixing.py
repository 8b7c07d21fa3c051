"""Mixing sources to target weights by entropy balancing.

Based on Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all document sampling
rates that meet each source's target word count without exceeding ``max_copies``, those closest in
relative entropy to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one
exponential ``tilt`` parameter per source. The tilts minimise a convex dual. Since sources are
disjoint, its Hessian is diagonal, and a Newton step for all sources is a single aggregation over a
histogram of document sizes.

Only built-in Spark expressions are used, and no text is shuffled to compute the plan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    exp,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketlens.functions.numbers import sum_or_zero
from marketlens.llm.columns import (
    wrap_with_join_key,
    unwrap_with_results,
    text_or_empty,
    word_count,
)
from marketlens.operators.joins import LookupTable, skew_join
from marketlens.operators.reports import sum_by
from marketlens.operators.running_totals import with_running_totals
from marketlens.sources.workspace import materialize

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 200
_BANDS_PER_LOGIT, _BANDS_PER_ZONE = 256, 64


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for the mixed corpus.

    ``weights`` are assigned to sources in code point order, nulls last, and cycle if there are more
    sources than weights. The total target is ``budget`` times the corpus word count. No document is
    sampled more than ``max_copies`` times; a source's shortfall is redistributed among the other
    sources by weight.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.weights or min(*self.weights, self.budget, self.max_copies) <= 0:
            raise ValueError(
                f"The weights, the budget and the copies must be positive: {self}"
            )


def _assign_source_weights(histogram: DataFrame, weights: Sequence[float]) -> DataFrame:
    source_sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    partitioned = source_sizes.repartitionByRange("source").withColumn(
        "range", spark_partition_id()
    )
    ranked = with_running_totals(
        materialize(partitioned, "sources"),
        {"rank": lit(1)},
        col("range"),
        col("source"),
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return materialize(
        ranked.select("source", "source_size", weight.alias("weight")), "weights"
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by weighted water-filling, capped at each source's capacity."""
    capacity = config.max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * col("weight")
        total_words, capped_words, uncapped_weight = sources.select(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, capacity)),
            sum_or_zero(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (config.budget * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            target = least(capacity.cast("double"), words_per_weight * col("weight"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_estimate


def _sampling_rate(config: MixConfig) -> Column:
    exponent = col("tilt") * col("size")
    return when(exponent < math.log(config.max_copies), exp(exponent)).otherwise(
        config.max_copies
    )


def _newton_step(
    histogram: DataFrame, state: DataFrame, config: MixConfig
) -> DataFrame:
    """Take one Newton step on the dual, falling back to bisection if it leaves the root bracket."""
    rate = _sampling_rate(config)
    tilt = col("tilt")
    words = col("words")
    slope = when(rate < config.max_copies, words * rate * col("size"))
    derivatives = (
        skew_join(histogram, state, ["source"])
        .groupBy(*state.columns)
        .agg(F.sum(words * rate).alias("expected"), sum_or_zero(slope).alias("hessian"))
    )
    gradient = col("expected") - col("target")
    has_converged = F.abs(gradient) <= _TOLERANCE * col("target")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    # Round to single precision so that summation order does not affect reproducibility.
    newton_tilt = (tilt - try_divide(gradient, col("hessian"))).cast("float")
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(has_converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    return derivatives.withColumns({**updates, "is_solved": has_converged}).select(
        *state.columns
    )


def _with_tilts(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve the dual for each source's tilt. The initial bracket relies on nonzero sizes >= 1."""
    max_tilt = math.log(config.max_copies)
    mean_rate = coalesce(try_divide("target", "source_size"), lit(1.0))
    initial_state = {
        "tilt": when(mean_rate >= config.max_copies, max_tilt).otherwise(0.0),
        "low": least(lit(0.0), log(mean_rate)),
        "high": lit(max_tilt),
        "is_solved": lit(False),
    }
    state = targets.withColumns(initial_state)
    for _ in range(_MAX_NEWTON_STEPS):
        state = materialize(_newton_step(histogram, state, config), "tilts")
        if state.filter(~col("is_solved")).isEmpty():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(f"The tilts did not settle in {_MAX_NEWTON_STEPS} steps")


def _sampling_priority(config: MixConfig) -> Column:
    """Return the priority for rounding a document's sampling rate up, or null for an integer rate.

    Selecting the lowest values first gives each document a probability close to the fractional part
    of its rate (Rosén's Pareto sampling), and lets sampling stop at the source's target.
    """

    def logit(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    return logit(col("draw")) - logit(_sampling_rate(config) % 1)


def _find_cutoff_step(steps: DataFrame, step_col: str) -> DataFrame:
    """Return each source's last step that starts below target, and the words still needed then."""
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy(step_col)
    ) - col("words")
    return (
        steps.withColumn("wanted", col("wanted") - preceding_words)
        .filter(col(step_col).isNotNull() & (col("wanted") > 0))
        .groupBy("source")
        .agg(F.max(step_col).alias(step_col), F.min("wanted").alias("wanted"))
    )


def _compute_priority_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the priority cutoff for an extra copy that brings each source closest to its target.

    Word counts are aggregated into narrow priority bands, and bands into zones, to locate the band
    in which a source reaches its target. Only that band is sorted. Each band is expected to hold at
    most 0.1% of a source's documents.
    """
    with_priority = skew_join(doc_sizes, tilts, ["source"]).withColumn(
        "priority", _sampling_priority(config)
    )
    with_priority = with_priority.withColumn(
        "band", floor(col("priority") * _BANDS_PER_LOGIT)
    )
    bands = with_priority.groupBy("source", "target", "band").agg(
        F.sum(col("size") * floor(_sampling_rate(config))).alias("certain"),
        sum_or_zero(when(col("band").isNotNull(), col("size"))).alias("words"),
    )
    bands = materialize(
        bands.withColumn("zone", floor(col("band") / _BANDS_PER_ZONE)), "bands"
    )
    source_window = Window.partitionBy("source")
    zones = bands.drop("band").transform(sum_by("source", "target", "zone"))
    zones = zones.withColumn(
        "wanted", col("target") - F.sum("certain").over(source_window)
    )
    cutoff_bands = _find_cutoff_step(
        bands.join(_find_cutoff_step(zones, "zone"), ["source", "zone"]), "band"
    )

    cutoff_band_docs = with_priority.join(cutoff_bands, ["source", "band"])
    steps = cutoff_band_docs.groupBy("source", "band", "wanted", "priority").agg(
        F.sum("size").alias("words")
    )
    midpoint = F.sum("words").over(source_window.orderBy("priority")) - col("words") / 2
    selections = steps.withColumn(
        "taken", when(midpoint <= col("wanted"), col("priority"))
    )
    band_start = F.min("band") / _BANDS_PER_LOGIT
    return selections.groupBy("source").agg(
        coalesce(F.max("taken"), band_start).alias("cutoff")
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Return every row with the following sampling plan columns added.

    - ``size``: the document's word count.
    - ``source_size`` and ``target``: its source's actual and target word counts.
    - ``rate``: its sampling rate; ``copies``: that rate rounded up or down.
    - ``taken``: the total word count of those copies.

    A source's sampled word count differs from its target by at most half a document, plus the
    solver's tolerance of 0.01%. Copy counts are deterministic for the same rows and seed,
    regardless of partitioning.

    Null or empty text has size 0 and rate 1. A null source sorts last. The random draw depends on
    id and text, so rows with a null id are included, and duplicate rows are all counted and rounded
    the same way. Empty input returns no rows. Other columns pass through unless their names collide
    with an output column.
    """
    source_name = col("document")[source_col].cast("string")
    documents = wrap_with_join_key(docs).select(
        "document",
        # Build a non-null join key that sorts by source name, nulls last.
        coalesce(concat(lit("="), source_name), lit("null")).alias("source"),
        word_count(text_or_empty("document.text")).alias("size"),
        ((pmod(xxhash64("key", lit(config.seed)), 2**52) + 0.5) / 2**52).alias("draw"),
    )
    doc_sizes = materialize(documents.drop("document"), "sizes")
    histogram = doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    histogram = materialize(histogram, "size-histogram")
    targets = _with_targets(_assign_source_weights(histogram, config.weights), config)
    tilts = _with_tilts(histogram, targets, config)
    plan = LookupTable(
        tilts.join(
            _compute_priority_cutoffs(doc_sizes, tilts, config), "source", "left"
        )
    )

    copies = floor(_sampling_rate(config)) + when(
        _sampling_priority(config) <= col("cutoff"), 1
    ).otherwise(0)
    results = {name: col(name) for name in ("size", "source_size", "target")}
    results |= {
        "rate": _sampling_rate(config),
        "copies": copies,
        "taken": copies * col("size"),
    }
    return unwrap_with_results(plan.join_to(documents, ["source"], "left"), results)


def mix_documents(
    docs: DataFrame, config: MixConfig, source_col: str = "source"
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its ``plan_mix`` copy count."""
    row_struct = struct("*").alias("row")
    plan = plan_mix(
        docs.select("doc_id", "text", col(source_col).alias("source"), row_struct),
        config,
    )
    return plan.select(inline(array_repeat("row", col("copies").cast("int"))))
