"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling.

Each source first contributes as many full epochs as fit its target. For the remainder, each
document gets an exponential sampling key divided by its quality, and documents are selected in
ascending key order until the budget is exhausted. Only keys and sizes are shuffled; the full rows
are compared against one cutoff per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from nightrate.llm import frames
from nightrate.operators.bounded import create_local_df
from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import store, store_and_count, with_columns_no_pushdown
from nightrate.operators.ordering import with_running_totals

# A run of any characters except ASCII whitespace (space, and tab through carriage return).
_WORD = r"[!-\x{10FFFF}\x00-\x08\x0E-\x1F]++"
_SYMBOL = r"[!#$%&*+<=>@\[\\\]^_`{|}~]"
_QUALITY_RANGE = 1e-9, 1e9

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and the sampled ``copies``.

    A ``share`` of the total word count is allocated across sources by ``weights``: either a mapping
    (missing sources get weight 0) or a sequence cycled over the sources in code point order. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources. Documents are never split, so targets are met to within half a document.
    ``quality`` defaults to a weight that decreases with the symbol-to-word ratio; documents with
    null, NaN or non-positive quality are sampled last.

    A null source is treated as a separate source and sorts last. Null or blank text has size 0 and
    no copies. Rows with the same id, text and quality tie and are selected together. Sampling keys
    are hash-based, so results are deterministic. Long texts are not truncated. Empty input gives
    empty output. Other columns pass through unless an output column has the same name.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "weights and share must not be negative, and max_epochs at least 1"
        )
    rows = _with_sampling_keys(docs, quality, seed)
    sampling_keys = store(rows.drop("row"))
    sources, n_sources = store_and_count(
        sampling_keys.groupBy("origin").agg(
            F.sum("size").alias("source_size"),
            ceil(sqrt(count("*"))).alias("n_buckets"),
            exp(avg(log("key"))).alias("typical_key"),
        )
    )
    weighted = _with_source_weights(sources, n_sources, weights)
    targets = store(_allocate_targets(weighted, n_sources, share, max_epochs))
    plan = targets.join(
        _compute_cutoffs(sampling_keys, targets, n_sources), "origin", "left"
    )

    is_sampled = (col("key") <= col("last_key")) & (col("key") < col("refused_key"))
    copies = col("epochs") + when(is_sampled, 1).otherwise(0)
    planned = lookup_join(rows, store(plan), ["origin"], n_sources)
    planned = planned.withColumn("copies", when(col("size") > 0, copies).otherwise(0))
    return frames.unnest_row(planned, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: Weights, quality: Column | None = None, **kwargs
):
    """Repeat each row by its ``copies`` count from ``plan_mix``, preserving all input columns."""
    input_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    if quality is not None:
        input_columns["quality"], quality = quality, col("quality")
    plan = plan_mix(
        frames.nest_row(docs, **input_columns), weights, quality=quality, **kwargs
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return frames.unnest_row(plan.select("row", repeats))


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that preserves source order, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    text = frames.text_or_empty()
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), frames.id_sort_key(), text), 12)
    quality_signal = (
        regexp_count(text, lit(_SYMBOL)) if quality is None else quality.cast("double")
    )
    rows = frames.nest_row(
        docs,
        origin=_source_sort_key(col("source")),
        size=regexp_count(text, lit(_WORD)).cast("long"),
        draw=-log((doc_hash + 0.5) / 2**52),
        given=quality_signal,
    )
    rows = with_columns_no_pushdown(
        rows, size=col("size"), given=col("given"), draw=col("draw")
    )
    size = col("size") + 1
    quality_signal = col("given")
    weight = (
        size / (size + 4 * quality_signal)
        if quality is None
        else nanvl(quality_signal, lit(0.0))
    )
    min_quality, max_quality = map(lit, _QUALITY_RANGE)
    key = col("draw") / least(greatest(weight, min_quality), max_quality)
    return rows.select("row", "origin", "size", key.alias("key"))


def _with_source_weights(
    sources: DataFrame, n_sources: int, weights: Weights
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            sources.sparkSession, pairs, "source string, weight double"
        )
        weights_df = weights_df.select(
            _source_sort_key(col("source")).alias("origin"), "weight"
        )
        return lookup_join(sources, weights_df, ["origin"], len(pairs), "left").fillna(
            {"weight": 0.0}
        )
    with_ones = sources.withColumn("one", lit(1))
    numbered = with_running_totals(
        with_ones, [], ["origin"], ["one"], group_bound=n_sources
    )
    weight_array = lit([float(weight) for weight in weights])
    weight_index = ((col("one_upto") - 1) % len(weights)).cast("int")
    return numbered.select(*sources.columns, weight_array[weight_index].alias("weight"))


def _allocate_targets(
    sources: DataFrame, n_sources: int, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: equal words per unit weight, up to each source's cap.

    Sources saturate in order of cap / weight. Assuming that exactly the sources before a given one
    are saturated gives a lower bound on the fill level, so the true level is the largest bound.
    """
    size = col("source_size")
    weight = col("weight")
    cap = col("cap")
    capped = sources.withColumn("cap", when(weight > 0, size * max_epochs).otherwise(0))
    order_by = [try_divide(cap, weight), "origin"]
    totals = with_running_totals(
        capped, [], order_by, ["cap", "weight", "source_size"], None, n_sources
    )
    remaining_words = share * col("source_size_total") - (col("cap_upto") - cap)
    remaining_weight = col("weight_total") - col("weight_upto") + weight
    level = (
        totals.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )

    target = least(cap.cast("double"), weight * level)
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    budget = greatest(target - epochs * size, lit(0.0))
    return capped.withColumns({"target": target, "epochs": epochs, "budget": budget})


def _compute_cutoffs(
    sampling_keys: DataFrame, targets: DataFrame, n_sources: int
) -> DataFrame:
    """Find the keys at which each source's budget is exhausted, using two-level prefix sums.

    A source with n documents is split into about sqrt(n) buckets by key range. The first level
    sums whole buckets; the second sums only within the bucket that contains the cutoff.
    """
    normalized_key = -expm1(-col("key") / (2 * col("typical_key")))
    bucketed = lookup_join(
        sampling_keys.filter("size > 0"), targets, ["origin"], n_sources
    ).select(
        "origin",
        "size",
        "key",
        "budget",
        floor(normalized_key * col("n_buckets")).alias("bucket"),
    )
    size, remaining = col("size"), col("left")

    def sum_preceding_sizes(order_by: str) -> Column:
        return F.sum(size).over(Window.partitionBy("origin").orderBy(order_by)) - size

    buckets = bucketed.groupBy("origin", "budget", "bucket").agg(
        F.sum(size).alias("size")
    )
    cutoff_buckets = buckets.withColumn(
        "left", col("budget") - sum_preceding_sizes("bucket")
    )
    cutoff_buckets = cutoff_buckets.filter(
        (remaining >= 0) & (remaining < size)
    ).select("origin", "bucket", "left")
    keys = lookup_join(bucketed, cutoff_buckets, ["origin", "bucket"], n_sources)
    keys = keys.groupBy("origin", "left", "key").agg(F.sum(size).alias("size"))
    rejected_key = when(
        sum_preceding_sizes("key") + size / 2 > remaining, col("key")
    ).otherwise(float("inf"))
    return (
        keys.withColumn("refused", rejected_key)
        .groupBy("origin")
        .agg(F.max("key").alias("last_key"), F.min("refused").alias("refused_key"))
    )
