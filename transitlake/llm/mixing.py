"""Mix text sources to target weights by weighted sampling without replacement.

Each source has a word budget. Whole passes over the source (epochs) are taken
first; the rest of the budget is filled with the documents whose exponential
keys, scaled by the documents' quality weights, are smallest (the sampling of
Efraimidis and Spirakis): a document of weight w gets the key -ln(u) / w.

Filling a budget needs running totals in key order. A source may hold a third
of all documents, so its keys are first counted in slices, then the slice in
which the budget runs out is cut again, and only the last cut is ordered row by
row. Slices are equally wide on a logarithmic scale: whatever the weights of a
source's documents, none of them holds more than a small share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.batches import WORD

MAX_REPEATS = 3
# Slices for each doubling of the key, first of the whole source, then of the slice in question.
# A slice holds at most about a quarter of 1 / SLICES of a source, a cut of it that of 1 / CUTS.
SLICES = 1 << 8
CUTS = 1 << 17
# One short row per source; beyond this many, Spark joins them by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: str) -> Column:
    """Number of words: runs of anything but blank and the controls tab to carriage return."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def symbol_weight(text: str, words: str) -> Column:
    """A quality weight from 0.05 to 1 that falls with the number of symbol runs per word."""
    runs = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>{}\\\^~=]+")), F.lit(0))
    return F.greatest(F.lit(0.05), F.lit(1.0) - runs / F.greatest(F.col(words), F.lit(1)))


def source_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of ``cycle`` in turn."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place + 1).cast("int")))


def targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share all words among sources by weight, none above ``max_repeats`` times its size.

    ``sources`` has one row per source (source, source_size, weight); the result
    adds ``target``. What a capped source cannot take is shared again by weight
    among the others. With the sources ordered by the level at which each is
    capped, the final level follows from running sums.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_level = Window.orderBy(F.col("_level"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (sources.withColumn("_level", limit / F.col("weight"))
              .withColumn("_place", F.row_number().over(by_level))
              .withColumn("_capped", F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("_open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_share", (F.sum("source_size").over(everything) - F.col("_capped")) / F.col("_open")))
    # The first source whose share stays below its cap sets the level for itself and all after it.
    final = F.min(F.when(F.col("_share") <= F.col("_level"), F.struct("_place", "_share"))).over(everything)["_share"]
    return ranked.withColumn("target", F.when(F.col("source_size") == 0, F.lit(0.0))
                             .otherwise(F.least(limit, F.coalesce(final, F.lit(float("inf"))) * F.col("weight")))
                             ).drop("_level", "_place", "_capped", "_open", "_share")


def sampling_key(identity: list[Column], weight: Column, seed: int) -> Column:
    """-ln(u) / weight with u in (0, 1) from a hash of the row, the same in every run."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(u) / F.greatest(weight, F.lit(1e-6))


def mix(df: DataFrame, source: str, size: str, weight: str, identity: list[str],
        cycle: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each row of ``df``.

    Returns ``df`` with source_size, target (words the mix wants of the row's
    source), copies and taken (copies times size); same-named input columns are
    replaced. A null source is a source of its own; a row of size zero or null
    is never taken. Null weights count as 1. Rows with equal ``identity`` and
    weight share one key, so they are taken or left together.
    """
    new = {"source_size", "target", "copies", "taken"}
    base = df.select(*[c for c in df.columns if c.lower() not in new])
    rows = base.withColumns({"_size": F.coalesce(F.col(size).cast("long"), F.lit(0)),
                             "_key": sampling_key([F.col(c) for c in identity], F.coalesce(F.col(weight), F.lit(1.0)), seed)})
    # Read three times below, so the small columns are written once.
    keys = rows.select(F.col(source).alias("source"), "_key", "_size", _slice(SLICES)).checkpoint()
    budget = _budgets(keys, cycle, max_repeats).checkpoint()
    if budget.count() <= BROADCAST_SOURCES:
        budget = F.broadcast(budget)
    joined = rows.join(budget, F.col(source).eqNullSafe(F.col("_source")), "left")
    extra = F.coalesce(F.col("_key") <= F.col("_last_key"), F.lit(False)).cast("long")
    copies = F.when(F.col("_size") == 0, 0).otherwise(F.col("_epochs") + extra).cast("long")
    return (joined.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("_size"))
            .drop("_size", "_key", "_source", "_epochs", "_last_key"))


def _slice(steps: int) -> Column:
    """The slice of a row's key, where ``steps`` slices double the key; a key of zero is in the first."""
    return F.floor(F.log2(F.greatest(F.col("_key"), F.lit(2.0**-60))) * steps).alias("_slice")


def _slice_sums(keys: DataFrame) -> DataFrame:
    return keys.groupBy("source", "_slice").agg(F.sum("_size").alias("_words"), F.max("_key").alias("_top"))


def _cut(slices: DataFrame, budget: DataFrame) -> DataFrame:
    """Per source: the slice in which its budget runs out, and the words and the last key before it.

    ``budget`` has _source, _rest (words still wanted) and what lies before
    all of ``slices``: _before and _last_before.
    """
    in_order = Window.partitionBy("source").orderBy("_slice")
    words = F.sum("_words").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    top = F.max("_top").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (slices.withColumns({"_sum": words, "_below": top})
            .join(budget, F.col("source").eqNullSafe(F.col("_source")))
            .filter(F.col("_before") + F.col("_sum") > F.col("_rest"))
            .groupBy("_source", "_rest")
            .agg(F.min(F.struct("_slice", (F.col("_before") + F.col("_sum") - F.col("_words")).alias("_before"),
                                F.coalesce("_below", "_last_before").alias("_last_before"))).alias("_cut"))
            .select("_source", "_rest", F.col("_cut._slice").alias("_cut_slice"), "_cut._before", "_cut._last_before"))


def _within(keys: DataFrame, cut: DataFrame) -> DataFrame:
    """The rows of ``keys`` in the slices of ``cut``, with the columns of both."""
    return keys.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_cut_slice")))


def _budgets(keys: DataFrame, cycle: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Per source: size, target, complete epochs and the last key taken once more."""
    slices = _slice_sums(keys)
    sizes = slices.groupBy("source").agg(F.sum("_words").alias("source_size"))
    empty = F.col("source_size") == 0
    wanted = (targets(source_weights(sizes, cycle), max_repeats)
              .withColumn("_epochs", F.when(empty, 0).otherwise(F.floor(F.col("target") / F.col("source_size"))))
              .select(F.col("source").alias("_source"), "source_size", "target", "_epochs",
                      (F.col("target") - F.col("_epochs") * F.col("source_size")).alias("_rest")))

    start = wanted.select("_source", "_rest", F.lit(0).cast("long").alias("_before"), F.lit(None).cast("double").alias("_last_before"))
    first = _cut(slices, start).checkpoint()
    inside = _within(keys, first).select("source", "_key", "_size", _slice(CUTS)).checkpoint()
    second = _cut(_slice_sums(inside), first.drop("_cut_slice"))

    # Within the last cut, a document is taken if more than half of it fits; if none does, the sample ends before it.
    by_key = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.col("_before") + F.sum("_size").over(by_key) - F.col("_size") / 2 < F.col("_rest")
    ends = (_within(inside, second).withColumn("_fits", fits).groupBy(F.col("_source").alias("_s"), "_last_before")
            .agg(F.max(F.when(F.col("_fits"), F.col("_key"))).alias("_last_fit"))
            .select("_s", F.coalesce("_last_fit", "_last_before").alias("_last_key")))
    return wanted.join(ends, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "_rest")
