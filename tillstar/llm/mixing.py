"""Mix sources to target weights using full copies plus Pareto order sampling for the remainder.

A source whose target is r times its word count contributes floor(r) copies of every document. The
remainder is a sample of fixed size n = sum of p, where document i has inclusion probability p(i).
Documents are ranked by random odds divided by their inclusion odds, and the n lowest are selected.
See Rosén, "On sampling with probability proportional to size" (1997).

A fixed number of documents can still vary in total word count, so several samples are drawn and
each source uses the one closest to its target.

The resulting plan has one row per source with its rank cutoff. Applying it does not shuffle text.
Building it ranks documents across range partitions, so no source has to fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.expressions import WORD_PATTERN
from tillstar.llm.frames import (
    PassthroughColumns,
    checkpoint_with_shuffle_cleanup,
    with_columns_evaluated_once,
)
from tillstar.operators.joins import lookup_join, clear_partitioning
from tillstar.operators.running import with_row_numbers, with_running_sums

# Weights keyed by source, or assigned round-robin to sources in code point order (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]

# The word count at which the default preference reaches half that of a very long document.
_HALF_PREFERENCE_WORDS = 200


def measure(docs: DataFrame, preference: Column | None = None) -> DataFrame:
    """Compute the per-document statistics used by `plan_mix` and `allocate_copies`.

    Returns `doc_id`, `source`, `size` (word count), `identity` (a hash of ID and text) and
    `preference`, checkpointed so the text is read only once. `preference` ranges from 0 to 1, and
    higher values make a document more likely to be sampled within its source. By default it
    increases with size, so fragments are sampled less often than full texts.
    """
    _, doc_stats = _measure_documents(docs, preference)
    return checkpoint_with_shuffle_cleanup(
        doc_stats.select("doc_id", "source", "size", "identity", "preference")
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    draws: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return one row per source with `source_size`, `target` word count and sampling parameters.

    A budget of `share` times the total word count is split among sources by weight. Each target is
    capped at `max_repeats` times the source size, and the excess is redistributed to other sources.
    Null is treated as its own source. Sources without a weight get a target of 0.
    """
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count_if(F.col("size") > 0).alias("documents"),
        F.sum(F.when(F.col("size") > 0, F.col("preference")))
        .cast("double")
        .alias("preferences"),
        F.sum(F.col("size") * F.col("preference"))
        .cast("double")
        .alias("preferred_size"),
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    mean_preference = F.try_divide("preferred_size", "source_size")
    max_adjustment = F.least(fraction, 1 - fraction)
    expected_sample_size = fraction * F.col("documents") + max_adjustment * (
        F.col("preferences") - mean_preference * F.col("documents")
    )
    sources = _with_targets(
        checkpoint_with_shuffle_cleanup(totals), weights, share, max_repeats
    ).select(
        "source",
        "source_no",
        "source_size",
        "target",
        F.floor(rate).cast("int").alias("whole_copies"),
        fraction.alias("fraction"),
        max_adjustment.alias("leeway"),
        mean_preference.alias("mean_preference"),
        F.round(expected_sample_size).cast("bigint").alias("sample_size"),
        F.lit(seed).alias("seed"),
    )
    sources = checkpoint_with_shuffle_cleanup(sources)
    return checkpoint_with_shuffle_cleanup(
        sources.join(
            _select_best_samples(doc_stats, sources, draws), "source_no", "left"
        )
    )


def allocate_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's number of `copies` and its source's `source_size` and `target`.

    Null or empty text has size 0 and gets no copies. Sampling uses a hash of the document ID and
    text, so it is deterministic regardless of partitioning, and duplicate rows get the same result.
    """
    is_sampled = F.coalesce(_pareto_rank() <= F.col("highest_rank"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    planned_df = _join_source_plan(doc_stats, plan)
    return planned_df.select(
        *doc_stats.columns, "source_size", "target", copies.alias("copies")
    )


def mix(
    docs: DataFrame, weights: Weights, preference: Column | None = None, **options
) -> DataFrame:
    """Build the mixed corpus by replicating each row as determined by `allocate_copies`.

    All input columns are preserved. `options` are passed to `plan_mix`.
    """
    plan = plan_mix(measure(docs, preference), weights, **options)
    passthrough, doc_stats = _measure_documents(docs, preference)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return passthrough.restore(allocate_copies(doc_stats, plan).select("*", repeats))


def _measure_documents(
    docs: DataFrame, preference: Column | None
) -> tuple[PassthroughColumns, DataFrame]:
    passthrough = PassthroughColumns(
        docs,
        doc_id=corpus.doc_id(),
        source=F.col("source").cast("string"),
        text=corpus.text(),
        given=F.lit(None) if preference is None else preference,
    )
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint")
    doc_stats = with_columns_evaluated_once(
        passthrough.rows, size=word_count, identity=F.xxhash64("doc_id", "text")
    )
    default_preference = F.col("size") / (F.col("size") + _HALF_PREFERENCE_WORDS)
    clamped = F.greatest(
        F.lit(0), F.least(F.lit(1), F.coalesce("given", default_preference))
    )
    # Cast to decimal so sums do not depend on row order.
    return passthrough, doc_stats.withColumn(
        "preference", clamped.cast("decimal(7, 6)")
    )


def _with_targets(
    totals: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Add `source_no` and `target` = min(cap, weight * scale), finding the scale by water-filling.

    For each k, capping the first k sources to saturate and splitting the remaining words by weight
    gives a candidate scale. The correct scale is the largest candidate.
    """
    numbered_df = with_row_numbers(totals, [F.asc_nulls_last("source")], "source_no")
    sources = numbered_df.withColumns(
        {
            "weight": _source_weight(weights).cast("decimal(24, 12)"),
            "cap": F.col("source_size") * max_repeats,
        }
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_sums(
        sources.filter("weight > 0"),
        [F.col("cap").cast("double") / F.col("weight"), "source_no"],
        {"caps_so_far": F.col("cap"), "weight_so_far": F.col("weight")},
    )
    remaining_words = share * (total_words or 0) - (F.col("caps_so_far") - F.col("cap"))
    remaining_weight = F.lit(total_weight) - F.col("weight_so_far") + F.col("weight")
    scale = (
        running_totals.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least("cap", F.col("weight").cast("double") * scale)
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative.")
    if not isinstance(weights, Mapping):
        return F.lit(list(map(float, values)))[
            ((F.col("source_no") - 1) % len(values)).cast("int")
        ]
    matches = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*matches, F.lit(0.0))


def _join_source_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    renamed_plan = plan.withColumnRenamed("source", "planned_source")
    return lookup_join(
        df, renamed_plan, F.col("source").eqNullSafe(F.col("planned_source"))
    )


def _pareto_rank() -> Column:
    """Return the Pareto sampling rank: random odds divided by inclusion odds.

    Inclusion probabilities are calibrated so the expected word count matches the sample's target.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("seed", "draw", "identity"), 12) + 0.5
    ) / 2**52
    centered_preference = F.col("preference").cast("double") - F.col("mean_preference")
    inclusion_prob = F.col("fraction") + F.col("leeway") * centered_preference
    return F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)


def _select_best_samples(
    doc_stats: DataFrame, sources: DataFrame, draws: int
) -> DataFrame:
    """Return `source_no`, the `draw` closest to the target word count, and its `highest_rank`."""
    sample_keys = ["source_no", "draw"]
    candidates = (
        _join_source_plan(
            doc_stats.filter("size > 0"), sources.filter("sample_size > 0")
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
        .select(*sample_keys, _pareto_rank().alias("rank"), "size")
    )
    ranked_df = with_row_numbers(candidates, [*sample_keys, "rank"], "place")
    starts = ranked_df.groupBy(sample_keys).agg(F.min("place").alias("first_place"))
    bounds = starts.join(sources, "source_no").selectExpr(
        *sample_keys,
        "first_place + sample_size AS end_place",
        "fraction * source_size AS wanted"
    )
    sampled_df = lookup_join(
        ranked_df, checkpoint_with_shuffle_cleanup(bounds), sample_keys
    ).filter("place < end_place")
    sample_stats = (
        clear_partitioning(sampled_df)
        .groupBy(sample_keys)
        .agg(
            F.abs(F.sum("size") - F.max("wanted")).alias("miss"),
            F.max("rank").alias("highest_rank"),
        )
    )
    best_sample = F.min(F.struct("miss", "draw", "highest_rank")).alias("best")
    return (
        sample_stats.groupBy("source_no")
        .agg(best_sample)
        .select("source_no", "best.draw", "best.highest_rank")
    )
