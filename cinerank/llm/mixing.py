"""Mixing sources to target weights by entropy balancing.

Every source gets a target of words. The rates at which its documents are taken stay as near
as possible, in entropy, to one copy each while their words add up to the target and no rate
exceeds the most copies allowed. The solution is an exponential tilt: the odds of a document's
rate are exp(tilt * size), and one number per source, the tilt, solves the convex dual by
Newton's method. Words and documents are summed per source and class of sizes first, so an
iteration reads a few hundred numbers per source, whatever the source holds.

Rates become whole copies for cells of documents (source, size class, slot of the doc_id's
hash): running sums are rounded, then cells are changed by one copy, largest first, while the
rest of the target allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.common import WORD, checkpointed, table, text_of

#: Size classes per doubling of the size, and slots that a class is dealt into.
CLASSES, SLOTS = 4, 64
#: Newton iterations, and passes that bring whole copies nearer to the target.
ITERATIONS, PASSES = 60, 6


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source: source, source_size, target.

    Sources in code-point order, null last, take the `weights` in turn. They divide `share`
    times all words by weight; a source stops at `most` times its own words and what it leaves
    is divided among the others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("top", most * F.col("source_size"))
    # Sources reach their tops in this order as the words per weight rise.
    rising = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("top"))
    final = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("top") / F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("top")).otherwise(F.least("top", final * F.col("weight")))
    return sources.select("source", "source_size", target.alias("target"))


def _tilt(levels: Column, target: Column, most: float) -> Column:
    """The tilt at which the rates of `levels` (documents n of mean size x) add up to `target`."""

    def step(state: Column, _: Column) -> Column:
        rate = lambda level: most / (1 + F.exp(-state["tilt"] * level["x"]) * (most - 1))
        zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope"))
        sums = F.aggregate(
            levels, zero,
            lambda s, level: F.struct(
                (s["sum"] + level["n"] * level["x"] * rate(level)).alias("sum"),
                (s["slope"] + level["n"] * level["x"] * level["x"] * rate(level) * (1 - rate(level) / most)).alias("slope"),
            ),
        )
        # One evaluation of the sums serves the bracket and the Newton step.
        return F.element_at(F.transform(F.array(sums), lambda s: _newton(state, s["sum"] - target, s["slope"])), 1)

    start = F.struct(F.lit(0.0).alias("tilt"), F.lit(-1e5).alias("low"), F.lit(1e5).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ITERATIONS)), start, step, lambda state: state["tilt"])


def _newton(state: Column, excess: Column, slope: Column) -> Column:
    """The next tilt by Newton's method, or the middle of the bracket where that leads outside."""
    low = F.when(excess < 0, state["tilt"]).otherwise(state["low"])
    high = F.when(excess > 0, state["tilt"]).otherwise(state["high"])
    next_tilt = F.when(slope > 0, state["tilt"] - excess / slope)
    inside = (next_tilt >= low) & (next_tilt <= high)
    return F.struct(F.when(inside, next_tilt).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high"))


def _cell(docs: DataFrame) -> dict[str, Column]:
    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES)).otherwise(-1).cast("int")
    return {"class": size_class, "slot": F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")}


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Copies of the documents of every cell: source, class, slot, copies, source_size, target.

    `sizes` has doc_id, source and size (words). Documents without words keep one copy.
    """
    targets = source_targets(sizes, weights, share, most)
    cells = checkpointed(sizes.withColumns(_cell(sizes)).groupBy("source", "class", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    levels = cells.where("words > 0").groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    by_source = Window.partitionBy("source")
    mean = F.sum("words").over(by_source) / F.sum("n").over(by_source)
    level = F.struct(F.col("n").cast("double").alias("n"), (F.col("words") / F.col("n") / F.col("mean")).alias("x"))
    solved = levels.withColumn("mean", mean).groupBy("source").agg(F.collect_list(level).alias("levels"), F.first("mean").alias("mean"))
    solved = targets.withColumnRenamed("source", "_source").join(solved, F.col("_source").eqNullSafe(F.col("source")), "left")
    solved = solved.select(
        F.col("_source"), "source_size", "target", "mean", _tilt(F.col("levels"), F.col("target") / F.col("mean"), float(most)).alias("tilt")
    )
    plan = cells.join(solved, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = most / (1 + F.exp(-F.col("tilt") * F.col("words") / F.col("n") / F.col("mean")) * (most - 1))
    largest = by_source.orderBy(F.desc("words"), "class", "slot")
    plan = plan.withColumn("rates", F.sum(rate).over(largest.rowsBetween(Window.unboundedPreceding, 0)))
    whole = F.floor(F.col("rates") + 0.5)
    plan = plan.withColumn("copies", whole - F.coalesce(F.lag(whole).over(largest), F.lit(0)))
    plan = plan.withColumn("copies", F.when(F.col("words") > 0, F.greatest(F.lit(0), F.least(F.lit(most), "copies"))).otherwise(1))
    for _ in range(PASSES):
        plan = plan.withColumn("left", F.col("target") - F.sum(F.col("copies") * F.col("words")).over(by_source))
        room = F.when(F.col("left") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        usable = room & (F.col("words") > 0) & (F.col("words") <= F.abs("left"))
        plan = plan.withColumn("usable", usable).withColumn(
            "upto", F.sum(F.when(F.col("usable"), F.col("words")).otherwise(0)).over(largest.rowsBetween(Window.unboundedPreceding, 0))
        )
        changed = F.col("usable") & (F.col("upto") <= F.abs("left"))
        plan = plan.withColumn("copies", F.col("copies") + F.when(changed, F.signum("left")).otherwise(0).cast("int"))
    return checkpointed(plan.select("source", "class", "slot", F.col("copies").cast("int").alias("copies"), "source_size", "target"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """`docs` (with doc_id, source, size) with copies, source_size and target of their cells."""
    plan = plan.select(F.col("source").alias("_source"), F.col("class").alias("_class"), F.col("slot").alias("_slot"), "copies", "source_size", "target")
    cell = _cell(docs)
    same = docs["source"].eqNullSafe(plan["_source"]) & (cell["class"] == plan["_class"]) & (cell["slot"] == plan["_slot"])
    return docs.join(plan, same).drop("_source", "_class", "_slot")


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """`docs` with every row repeated as often as the mix takes it, other columns untouched."""
    size = F.regexp_count(text_of(docs), F.lit(WORD)).cast("long")
    plan = mixing_plan(docs.select("doc_id", "source", size.alias("size")))
    named = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", size.alias("size"))
    taken = with_copies(named, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each of `documents`.

    doc_id, size (words; 0 for a null text), source_size, target (words of its source) and
    taken (words the mix takes of it, repeats counted). Repeated rows are taken equally often.
    """
    docs = table(spark, data_dir, "documents")
    size = F.regexp_count(text_of(docs), F.lit(WORD)).cast("long")
    sizes = checkpointed(docs.select("doc_id", "source", size.alias("size")))
    taken = (F.col("copies") * F.col("size")).cast("long")
    return with_copies(sizes, mixing_plan(sizes)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
