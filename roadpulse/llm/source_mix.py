"""Mixing of sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored

#: Any word, in characters other than the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
#: Steps in which a source's words are added up along its documents' draws.
DRAW_STEPS = 1024
#: Sources of which the rates (some 50 bytes each) are sent to all executors rather than joined.
BROADCAST_SOURCES = 100_000
_PLAN = ["size", "source_size", "target", "copies"]


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the summed `source_size` of all sources among them by `weight`.

    A target stops at `most` times its source's size; what it leaves goes to the others by
    weight, until none is above. `sizes` has one row for each source (source, source_size,
    weight); adds target. The windows run over these rows only.
    """
    ceiling = F.col("source_size") * F.lit(most)
    # In the order in which rising shares reach their ceilings, those that do come first.
    order = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = ceiling * weights <= left * F.col("weight")
    level = F.try_divide(
        total - F.sum(F.when(F.col("full"), ceiling).otherwise(0.0)).over(everything),
        F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything),
    )
    target = F.when(F.col("full"), ceiling).otherwise(level * F.col("weight"))
    return sizes.withColumn("full", full).withColumn("target", target.cast("double")).drop("full")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weigh the sources 1, 2, ... `cycle` and again from 1, in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 42) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    `docs` has doc_id, text and source; `weights` one positive weight for each source
    (source, weight), by default those of `cyclic_weights`; a source that it lacks gets no
    share. A source's rate is its target over its size in words. A document is taken
    floor(rate) times, and once more if its draw, a hash of doc_id and `seed`, falls below
    the fraction left. That bound is measured along the source's own draws in words, so a
    few long documents do not move the source off its target. Returns the rows of `docs`
    with size, source_size, target and copies, which replace input columns of these names.

    A null text counts no words. A source without words has target 0, and its documents
    are not taken. Null is a source like any other. Repeated rows, and all rows without a
    doc_id in a source, share their draw. An empty table gives no rows.
    """
    docs = docs.drop(*_PLAN)
    size = word_count(F.col("text"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    step = F.floor(draw * DRAW_STEPS).cast("int")
    steps = stored(docs.groupBy("source", step.alias("step")).agg(F.sum(size).alias("words")), "mix-steps")
    sources = steps.groupBy("source").agg(F.sum("words").alias("source_size"))
    if weights is None:
        sources = cyclic_weights(sources)
    else:
        given = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("weighed")), "left").drop("weighed")
        sources = sources.fillna(1e-300, ["weight"])
    rates = source_targets(sources, most).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rates = rates.select(F.col("source").alias("of"), "source_size", "target", "rate")
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    along = Window.partitionBy("source").orderBy("step")
    passed = F.sum("words").over(along)
    reached = (passed - F.col("words") < wanted) & (passed >= wanted)
    cuts = (
        steps.join(rates, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("cut", F.when(reached, (F.col("step") + 1 - F.try_divide(passed - wanted, F.col("words"))) / DRAW_STEPS))
        .groupBy("of", "source_size", "target", "rate")
        .agg(F.coalesce(F.max("cut"), F.lit(0.0)).alias("cut"))
    )
    cuts = stored(cuts, "mix-rates")
    rates = F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts
    # All own columns of the documents in one, so that their names meet no others.
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), draw.alias("draw"), F.col("source").alias("drawn_from"))
    planned = rows.join(rates, F.col("drawn_from").eqNullSafe(F.col("of")))
    copies = F.floor("rate") + (F.col("draw") < F.col("cut")).cast("long")
    return planned.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 42) -> DataFrame:
    """The mixed corpus: every document of `docs` as often as `plan_mix` takes it, in the columns of `docs`.

    The column copy (from 0) tells the copies of a document apart; an input column copy is replaced.
    """
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = plan_mix(rows, weights, most, seed).where("copies > 0")
    copies = planned.select("row", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy_number"))
    return copies.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"), F.col("copy_number").alias("copy"))
