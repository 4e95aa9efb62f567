"""Mix sources to target weights using capped water-filling and deterministic resampling.

A source's epoch count is its target divided by its size. Every document is included once per full
epoch. For the fractional epoch, documents are selected in a seeded order until the remaining word
quota is filled, so each source is within one document of its target. The ordering is split into
strata so that a large source is never sorted in a single task. No Python runs on the executors.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from curbline.functions.columns import quoted
from curbline.llm.words import word_count
from curbline.operators.lookup import LookupTable, lookup
from curbline.storage.workspace import materialize

MAX_EPOCHS = 3
DOCS_PER_STRATUM = 1000

# Maps the ``source`` column to a weight. Evaluated on a DataFrame with one row per source.
WeightFunction = Callable[[Column], Column]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source in ``weights``, falling back to ``default``."""

    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return coalesce(*cases, lit(default))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""

    def get_weight(source: Column) -> Column:
        rank = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in weights])[rank % len(weights)]

    return get_weight


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to ``sources(source_size, weight)``, allocating ``budget`` by weight.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed
    until no source exceeds its cap. If all sources are capped, the remaining budget is unused.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_count = 0.0, None
    while True:
        is_capped = cap < weight * level
        count, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if count == prev_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (budget - (capped_total or 0.0)) / uncapped_weight)
        prev_count = count


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    docs_per_stratum: int = DOCS_PER_STRATUM,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, text, source)`` row to include in the mix.

    The budget is ``fraction`` times the total word count. Adds the row's ``size`` in words, its
    source's ``source_size`` and ``target``, and ``copies``.

    Null is treated as a separate source, and null or negative weights count as 0. Null texts and
    texts without words have size 0 and are included only in full epochs. Duplicate rows are counted
    separately, and ties in the seeded order are broken by id and size, so results are
    deterministic. Null ids are treated like any other id. Long texts are never split, and empty
    input returns no rows. Other columns pass through unchanged, including nulls, unless an added
    column has the same name.
    """
    new_cols = ["size", "source_size", "target", "copies"]
    aliases = {
        f"kept_{i}": c for i, c in enumerate(docs.columns) if c.lower() not in new_cols
    }
    df = docs.select(
        *(col(quoted(c)).alias(alias) for alias, c in aliases.items()),
        "doc_id",
        "source",
        coalesce(concat(lit("="), "source"), lit("")).alias("source_key"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        word_count("text").alias("size"),
    )
    counts = LookupTable.measured(df.groupBy("source_key").count(), "source_key")
    bucket = pmod("draw", ceil(col("count") / docs_per_stratum))
    df = lookup(df, counts).withColumn(
        "stratum", concat(bucket.cast("string"), "source_key")
    )

    strata = df.groupBy("source_key", "source", "stratum").agg(
        F.sum("size").alias("words")
    )
    quotas = _compute_quotas(materialize(strata), weight_fn, fraction, max_epochs)
    df = lookup(df, LookupTable.measured(quotas, "stratum"))
    copies = col("epochs") + col("is_extra").cast("int")
    plan = _mark_extra_copies(df).withColumn("copies", copies)
    return plan.select(*aliases, *new_cols).toDF(*aliases.values(), *new_cols)


def repeat_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return plan.withColumn("copy", explode(copy_indices))


def _running_window(*order_by: Column | str, within: str) -> WindowSpec:
    return (
        Window.partitionBy(within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _compute_quotas(
    strata: DataFrame, weight_fn: WeightFunction, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each stratum's full ``epochs`` and the word quota ``owed`` after preceding strata."""
    sizes = strata.groupBy("source_key", "source").agg(
        F.sum("words").alias("source_size")
    )
    weight = greatest(weight_fn(col("source")).cast("double"), lit(0.0))
    sources = materialize(sizes.withColumn("weight", weight))
    (total_words,) = sources.agg(F.sum("source_size")).first()
    targets = water_fill(sources, fraction * (total_words or 0), max_epochs)

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    offset = F.sum("words").over(_running_window("stratum", within="source_key")) - col(
        "words"
    )
    quota = col("target") - epochs * col("source_size") - offset
    return strata.join(targets, "source_key").select(
        "stratum",
        "source_size",
        "target",
        epochs.cast("int").alias("epochs"),
        quota.alias("owed"),
    )


def _mark_extra_copies(df: DataFrame) -> DataFrame:
    """Flag the documents that get an extra copy for the fractional epoch.

    Select documents in seeded order while they fit the quota, then add the shortest remaining ones
    while doing so brings the total closer to it.
    """
    size = col("size")
    running_size = F.sum(size).over(
        _running_window("draw", "doc_id", size, within="stratum")
    )
    df = df.withColumn("fits", running_size <= col("owed"))

    fits = col("fits")
    selected_size = F.sum(when(fits, size).otherwise(0)).over(
        Window.partitionBy("stratum")
    )
    additional_size = F.sum(when(~fits, size).otherwise(0)).over(
        _running_window(size, "draw", "doc_id", fits, within="stratum")
    )
    reduces_error = selected_size + additional_size - size / 2 < col("owed")
    return df.withColumn("is_extra", (size > 0) & (fits | reduces_error))
