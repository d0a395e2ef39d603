"""Repeating and thinning documents so that each source gives its share of the words.

This is entropy balancing (Hainmueller, 2012). A document's copies start out binomial with mean 1.
The distributions nearest to those that meet every source's word target are exponential tilts of
them, by the document's size times one multiplier per source. The multipliers minimize a convex
dual, which Newton's method solves for all sources at once. The mean copies are then rounded.

All of it runs inside the JVM, and sources stay distributed however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartlens.llm.frames import (
    lookup_join,
    lookup_join_by_group,
    materialize_and_release_shuffles,
    unique_column_name,
    word_count,
)
from cartlens.operators.running import cumulative_ranking

# Adds `weight` to a table of `source` and `source_size`.
Weighting = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 100
# How finely the cut between rounding up and down is placed. It bounds what a source gathers.
_NUM_PRIORITIES = 4096
# A document with over this share of its source is rounded on its own, so a source has under 100.
_HEAVY_SHARE = 0.01


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weigh sources by name; `None` names the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Deal the weights out again and again to the sources, by code point and with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = cumulative_ranking(sources, [asc_nulls_last("source")], "source_size")
        weight = lit([float(weight) for weight in cycle])[
            (col("rank") - 1) % len(cycle)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """What the mix should hold.

    The sources share `budget` times the corpus's words by weight. No document gets more than
    `max_copies`, so a target stops at that multiple of its source and the others share the excess.
    The tilt goes by size to the power `length_power`: at 1 it moves long documents first and so
    changes the fewest, at 0 it treats all documents of a source alike.
    """

    weights: Weighting
    budget: float = 1.0
    max_copies: int = 2
    length_power: float = 1.0
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_copies < 2 or self.budget < 0:
            raise ValueError(
                "A mix needs max_copies of at least 2 and a budget of at least 0"
            )


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add `target`, raising the words per unit of weight until no more sources become full."""
    weight = col("weight")
    limit = col("source_size") * float(recipe.max_copies)
    level, full = 0.0, None
    while True:
        is_full = (weight > 0) & (weight * level >= limit)
        size, now_full, full_words, open_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_full),
            F.sum(when(is_full, limit).otherwise(0.0)),
            F.sum(when(~is_full, weight.cast("decimal(28, 15)"))),
        ).first()
        if now_full == full or not open_weight:
            return sources.withColumn("target", least(weight * level, limit))
        full = now_full
        level = max(level, (recipe.budget * size - full_words) / float(open_weight))


def _sampling_rate(size: Column, multiplier: Column, recipe: MixConfig) -> Column:
    """The mean copies under the tilt. A document without words gets none."""
    odds_against = (recipe.max_copies - 1) * exp(
        -multiplier * size**recipe.length_power
    )
    return when(size > 0, recipe.max_copies / (1 + odds_against)).otherwise(0.0)


def _newton_step(cells: DataFrame, sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Sum the dual's gradient and curvature over all documents, and move the open multipliers.

    The step is taken on the log odds of the share of possible words, which is nearly linear in the
    multiplier. One that leaves the interval known to hold the solution is replaced by bisection.
    """
    size = col("size")
    multiplier = col("multiplier")
    target = col("target")
    rate = _sampling_rate(size, multiplier, recipe)
    words = col("count") * size * rate
    slope = words * size**recipe.length_power * (1 - rate / recipe.max_copies)
    unsolved = sources.filter("NOT solved").select("source", multiplier)
    # Decimal sums are the same in any order, so reruns agree to the last copy.
    sums = [
        F.sum(term.cast("decimal(38, 9)")).cast("double") for term in (words, slope)
    ]
    moments = (
        lookup_join(cells, col("source"), unsolved, "multiplier")
        .filter(multiplier.isNotNull())
        .groupBy("source")
        .agg(struct(sums[0].alias("words"), sums[1].alias("slope")))
    )
    reached = col("moments.words")
    limit = col("source_size") * recipe.max_copies
    solved = col("solved") | (
        F.abs(reached - target) <= recipe.tolerance * target + 0.5
    )
    low = when(reached < target, multiplier).otherwise(col("low"))
    high = when(reached > target, multiplier).otherwise(col("high"))
    gap = ln(try_divide(target * (limit - reached), reached * (limit - target)))
    step = try_divide(gap * reached * (limit - reached), limit * col("moments.slope"))
    is_inside = (multiplier + step > low) & (multiplier + step < high)
    middle = (low + high) / 2
    moved = (
        when(solved, multiplier).when(is_inside, multiplier + step).otherwise(middle)
    )
    return (
        lookup_join(sources, col("source"), moments, "moments")
        .withColumns({"multiplier": moved, "low": low, "high": high, "solved": solved})
        .drop("moments")
    )


def _solve_dual(cells: DataFrame, targets: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's `multiplier`. It is infinite where the target is all or nothing."""
    is_full = col("target") >= col("source_size") * recipe.max_copies
    is_void = col("target") <= 0
    start = when(is_full, float("inf")).when(is_void, float("-inf")).otherwise(0.0)
    # Beyond these bounds even a document of one word has a rate that is all or nothing.
    bounds = {"low": lit(-50.0), "high": lit(50.0)}
    sources = targets.withColumns(
        {"multiplier": start, "solved": is_full | is_void, **bounds}
    )
    for _ in range(_MAX_NEWTON_STEPS):
        sources = materialize_and_release_shuffles(_newton_step(cells, sources, recipe))
        if sources.filter("NOT solved").isEmpty():
            return sources.drop("solved", *bounds)
    raise ArithmeticError("The multipliers of the mix did not converge")


def _place(size: Column, draw: Column, source: Column, recipe: MixConfig) -> Column:
    """A document's place in its source's queue for one more copy; null if its rate is whole.

    Its priority is drawn as in Pareto sampling: it falls in the front half with a chance equal to
    the fraction of its rate. Heavy documents have negative places, longest first, from which the
    priority is the remainder.
    """
    fraction = _sampling_rate(size, source.multiplier, recipe) % 1
    against = draw * (1 - fraction)
    in_favour = fraction * (1 - draw)
    drawn = floor(_NUM_PRIORITIES * try_divide(against, against + in_favour))
    lead = when(
        size > _HEAVY_SHARE * source.source_size, size * _NUM_PRIORITIES
    ).otherwise(0)
    return when(fraction > 0, least(drawn, lit(_NUM_PRIORITIES - 1)) - lead)


def _rounding_step(so_far: Column, waiting: Column) -> Column:
    """Decide the next place of a queue, given the words still `missing` and those `left` in it.

    A heavy document follows its draw, unless the rest of the queue could not make up for that; if
    so chosen it is `raised`. The light ones are rounded up to the `cut` that comes nearest.
    """
    missing = so_far.missing
    words = waiting.words
    place = waiting.place
    left, is_heavy = so_far.left - words, place < 0
    shortfall, excess = (
        greatest(gap, lit(0.0)) for gap in (missing - left, words - missing)
    )
    is_drawn = pmod(place, lit(_NUM_PRIORITIES)) < _NUM_PRIORITIES // 2
    is_raised = is_heavy & when(shortfall == excess, is_drawn).otherwise(
        shortfall > excess
    )
    return struct(
        when(is_heavy & ~is_raised, missing)
        .otherwise(missing - words)
        .alias("missing"),
        left.alias("left"),
        when(is_raised, array_append(so_far.raised, place))
        .otherwise(so_far.raised)
        .alias("raised"),
        when(~is_heavy & (2 * missing > words), place)
        .otherwise(so_far.cut)
        .alias("cut"),
    )


def _with_rounding(
    sized: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add the `rounding` that brings each source near its target: the outcome of its queue."""
    size, tilt = col("size"), col("tilt")
    tilts = sources.select("source", struct("multiplier", "source_size"))
    sure = size * floor(_sampling_rate(size, tilt.multiplier, recipe))
    queues = (
        lookup_join_by_group(sized, "source", tilts, "tilt")
        .groupBy("source", _place(size, col("draw"), tilt, recipe).alias("place"))
        .agg(F.sum(size).alias("words"), F.sum(sure).alias("sure"))
        .withColumn("waiting", when(col("place").isNotNull(), struct("place", "words")))
        .groupBy("source")
        .agg(
            struct(
                F.sum("sure").alias("sure"),
                zeroifnull(F.sum("waiting.words")).alias("words"),
                sort_array(collect_list("waiting")).alias("places"),
            )
        )
    )
    nobody = struct(
        (col("target") - col("queue.sure")).alias("missing"),
        col("queue.words").alias("left"),
        array().cast("array<long>").alias("raised"),
        lit(-1).cast("long").alias("cut"),
    )
    queued = lookup_join(sources, col("source"), queues, "queue")
    return queued.withColumn(
        "rounding", aggregate("queue.places", nobody, _rounding_step)
    )


def _uniform_draw(recipe: MixConfig) -> Column:
    """A number between 0 and 1 that depends on nothing but the document and the seed."""
    bits = shiftrightunsigned(xxhash64(lit(recipe.seed), "doc_id", "text"), 12)
    return (bits + 0.5) / 2**52


def _compute_document_sizes(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    measures = word_count().alias("size"), _uniform_draw(recipe).alias("draw")
    return materialize_and_release_shuffles(docs.select("doc_id", "source", *measures))


def _build_source_plan(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per `source`, a struct of all that decides the copies of its documents."""
    cells = materialize_and_release_shuffles(sized.groupBy("source", "size").count())
    sizes = cells.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets = _with_targets(
        materialize_and_release_shuffles(recipe.weights(sizes)), recipe
    )
    sources = _with_rounding(sized, _solve_dual(cells, targets, recipe), recipe)
    settings = struct(
        "source_size", "target", "multiplier", "rounding.raised", "rounding.cut"
    )
    return materialize_and_release_shuffles(
        sources.select("source", settings.alias("plan"))
    )


def _copy_count(size: Column, draw: Column, plan: Column, recipe: MixConfig) -> Column:
    place = _place(size, draw, plan, recipe)
    is_raised = when(place < 0, array_contains(plan.raised, place)).otherwise(
        place <= plan.cut
    )
    return floor(_sampling_rate(size, plan.multiplier, recipe)) + when(
        is_raised, 1
    ).otherwise(0)


def plan_copies(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per input row: its `size` in words, its tilted `rate` and its whole `copies`.

    `source_size` and `target` are those of its `source`, where null is a source of its own. The
    copies miss a target by at most half the words at one of 4,096 priorities. In a small source
    that is half a document, and mostly a short one, as the long ones are rounded first. A document
    without words gets no copy. Repeated rows each count, and get the same copies. The result does
    not depend on partitioning.
    """
    sized = _compute_document_sizes(docs, recipe)
    size = col("size")
    plan = col("plan")
    return lookup_join_by_group(
        sized, "source", _build_source_plan(sized, recipe), "plan"
    ).select(
        "doc_id",
        "source",
        "size",
        "plan.source_size",
        "plan.target",
        _sampling_rate(size, plan.multiplier, recipe).alias("rate"),
        _copy_count(size, col("draw"), plan, recipe).alias("copies"),
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each row as often as `plan_copies` says, numbered from 1 in a last column `copy`.

    If the documents have a column of that name, underscores are added to the new one.
    """
    copy = unique_column_name(docs, "copy")
    own = unique_column_name(docs, "measures")
    measures = struct(word_count().alias("size"), _uniform_draw(recipe).alias("draw"))
    copies = _copy_count(col(own)["size"], col(own).draw, col(copy), recipe)
    numbers = F.slice(lit(list(range(1, recipe.max_copies + 1))), 1, copies.cast("int"))
    return (
        lookup_join_by_group(
            docs,
            "source",
            _build_source_plan(_compute_document_sizes(docs, recipe), recipe),
            copy,
        )
        # The generator has the words counted once, however often the copies refer to them.
        .withColumn(own, explode(array(measures)))
        .withColumn(copy, explode(numbers))
        .drop(own)
    )
