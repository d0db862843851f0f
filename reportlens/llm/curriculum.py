"""A training mix whose source weights change over time.

Each source has a weight schedule over the run.  Its integral gives the
source's share of all words; the inverse of the integral tells at which point
of the run a given word of the source is due.  Documents are ordered by that
training position.

Decisions need no sort of the corpus: the documents of a source form a stream
in hash order, and word counts per hash cell tell how far the stream is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.llm.text import packed, word_count
from reportlens.session import run_dir, write_table

CELLS = 1024
MAX_REPEATS = 3
#: In how many steps a source's plan says how many of its words have been read.
STEPS = 64
#: Weights at equal steps of the run; the mean of each schedule is its source's weight.
SCHEDULES = ([1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [1.5, 3.0, 4.5])


def cycled_schedules(sources: DataFrame) -> DataFrame:
    """Gives the sources, in code-point order with null last, the three schedules in turn.

    The table has one row per source, so one task can number it.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(SCHEDULES)
    choices = F.array(*(F.array(*map(F.lit, schedule)) for schedule in SCHEDULES))
    return sources.withColumn("schedule", F.get(choices, turn))


def _key(source: Column) -> Column:
    """A join key for ``source`` that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _cell(doc_id: Column, text: Column) -> Column:
    """The place of a document in its source's stream: a hash in 0..CELLS^2 - 1."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(CELLS * CELLS))


def _demand(schedule: Column) -> Column:
    """The running integral of ``schedule`` at its knots, by trapezoids, over a run of length 1."""
    return F.transform(
        F.sequence(F.lit(0), F.size(schedule) - 1),
        lambda k: (
            F.aggregate(F.slice(schedule, 1, k + 1), F.lit(0.0), lambda total, w: total + w)
            - (F.get(schedule, F.lit(0)) + F.get(schedule, k)) / 2
        )
        / (F.size(schedule) - 1),
    )


def training_position(schedule: Column, demand: Column, share: Column) -> Column:
    """When, in 0..1, a source with this schedule has given ``share`` of its words.

    Inverts the integral: within a step of the run the weight is linear, so the
    time that meets a demand solves a quadratic equation.
    """
    steps = F.size(schedule) - 1
    due = share * F.element_at(demand, -1)
    step = F.least(F.size(F.filter(demand, lambda d: d <= due)), steps) - 1
    first, last = F.get(schedule, step), F.get(schedule, step + 1)
    rest = F.greatest(due - F.get(demand, step), F.lit(0.0))
    root = F.sqrt(F.greatest(first * first + 2 * rest * (last - first) * steps, F.lit(0.0)))
    return step / steps + F.coalesce(F.try_divide(2 * rest, first + root), F.lit(0.0))


def _targets(sources: DataFrame) -> DataFrame:
    """Shares all words by weight, no source above MAX_REPEATS times its size.

    With the sources in order of size by weight, the level at which words are
    dealt out is the highest that any cut into capped and free sources gives.
    """
    limit = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "key")
    capped = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    free = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = sources.withColumn("level", (F.sum("source_size").over(every) - capped) / free)
    return levels.withColumn(
        "target", F.least(limit.cast("double"), F.max("level").over(every) * F.col("weight"))
    ).drop("level")


def _streams(cells: DataFrame) -> DataFrame:
    """Per source its words, and its cells in order with the words before each."""
    before = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    entry = F.struct("cell", "passed", "words")
    return (
        cells.withColumn("passed", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .groupBy("key")
        .agg(F.sum("words").alias("source_size"), F.sort_array(F.collect_list(entry)).alias("stream"))
    )


def _progress(stream: Column) -> Column:
    """How many words a source has given when a reader has passed 0, 1 ... STEPS equal parts of its cells."""
    last = lambda step: F.try_element_at(F.filter(stream, lambda c: c["cell"] < step * (CELLS // STEPS)), F.lit(-1))
    return F.transform(
        F.sequence(F.lit(0), F.lit(STEPS)), lambda step: F.coalesce(last(step)["passed"] + last(step)["words"], F.lit(0))
    )


def plan_mix(
    sizes: DataFrame, assign: Callable[[DataFrame], DataFrame] = cycled_schedules
) -> DataFrame:
    """One row per source: its size, target and schedule, and how much of it is read.

    ``sizes`` has ``source``, ``size`` and ``cell`` per document; ``assign``
    adds the array ``schedule`` to a table of the sources.  A source is read
    ``passes`` times in full and once more up to the cell ``last_cell``.  That
    cell is found in two steps, among 1024 coarse cells and then among the 1024
    fine cells of the one where the target falls, so words are only ever summed
    map-side and a source with most of the documents burdens no single task.
    """
    keyed = sizes.withColumn("key", _key(F.col("source")))
    coarse = keyed.groupBy("key", F.floor(F.col("cell") / CELLS).alias("cell")).agg(
        F.sum("size").alias("words")
    )
    streams = write_table(_streams(coarse), f"{run_dir(sizes.sparkSession, 'curriculum')}/streams")
    named = streams.select(
        "key", "source_size", F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("source")
    )
    weighted = (
        assign(named)
        .withColumn("demand", _demand(F.col("schedule")))
        .withColumn("weight", F.element_at("demand", -1))
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    reached = F.filter("stream", lambda cell: cell["passed"] <= F.col("rest"))
    sources = (
        _targets(weighted)
        .join(streams.select("key", "stream", _progress(F.col("stream")).alias("progress")), "key")
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("cut", F.try_element_at(reached, F.lit(-1)))
        .withColumn("left", F.col("rest") - F.col("cut.passed"))
        .drop("stream", "rest")
    )
    fine = (
        keyed.join(sources.select("key", F.col("cut.cell").alias("cut_cell")), "key")
        .filter(F.floor(F.col("cell") / CELLS) == F.col("cut_cell"))
        .groupBy("key", "cell")
        .agg(F.sum("size").alias("words"))
    )
    within = F.filter("stream", lambda cell: cell["passed"] + cell["words"] / 2 <= F.col("left"))
    last = F.coalesce(
        F.try_element_at(within, F.lit(-1))["cell"], F.col("cut.cell") * CELLS - 1, F.lit(-1)
    )
    return (
        sources.join(_streams(fine).select("key", "stream"), "key", "left")
        .withColumn("last_cell", last)
        .drop("stream", "cut", "left")
    )


def _repeats() -> Column:
    """How often a document beside its source's plan is read."""
    more = (F.col("cell") <= F.col("last_cell")).cast("long")
    return F.least(F.col("passes") + more, F.lit(MAX_REPEATS))


def _due(turn: Column) -> Column:
    """The training position of a document in the given pass over its source, by the words read before it."""
    part = F.col("cell") / (CELLS * CELLS // STEPS)
    step = F.floor(part).cast("int")
    before, after = F.get("progress", step), F.get("progress", step + 1)
    read = turn * F.col("source_size") + before + (part - step) * (after - before)
    share = F.least(F.try_divide(read, F.col("target")), F.lit(1.0))
    return training_position(F.col("schedule"), F.col("demand"), share)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        _cell(F.col("doc_id"), F.col("text")).alias("cell"),
    )


def _in_order(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``row`` and ``position`` of all copies that the mix reads, range-sorted by position.

    ``keyed`` has the documents packed in ``row`` with their ``key`` and ``cell``.
    """
    turns = F.filter(F.sequence(F.lit(1), F.lit(MAX_REPEATS)), lambda turn: turn <= _repeats())
    read = keyed.join(plan, "key").select(
        "row", F.explode(F.transform(turns, lambda turn: _due(turn - 1))).alias("position")
    )
    return read.repartitionByRange("position").sortWithinPartitions("position")


def mix_documents(
    docs: DataFrame, assign: Callable[[DataFrame], DataFrame] = cycled_schedules
) -> DataFrame:
    """The documents of the mix in training order, with the columns they came with.

    A document appears as often as the mix reads it, at most three times, each
    time at its own position; partitions follow each other in training order.
    Null and empty texts have size 0 and may appear; repeated rows share one
    decision; an empty table gives an empty one.
    """
    folder = run_dir(docs.sparkSession, "curriculum")
    sizes = write_table(_sized(docs), f"{folder}/sizes")
    plan = write_table(plan_mix(sizes, assign), f"{folder}/plan")
    keyed = packed(docs, key=_key(docs["source"]), cell=_cell(docs["doc_id"], docs["text"]))
    return _in_order(keyed, plan).select("row.*")


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``documents`` the words the mix takes and when it is first due.

    The mix is written without the texts, and ``taken`` counts the copies found
    in it.  ``position`` is null for documents the mix leaves out.
    """
    written = run_dir(spark, "curriculum")
    docs = _sized(spark.read.parquet(f"{folder}/documents.parquet"))
    sizes = write_table(docs.withColumn("number", F.monotonically_increasing_id()), f"{written}/sizes")
    plan = write_table(plan_mix(sizes), f"{written}/plan")
    keyed = packed(sizes, ["number"], key=_key(F.col("source")), cell=F.col("cell"))
    mixed = write_table(_in_order(keyed, plan).select("row.number", "position"), f"{written}/mix")
    copies = mixed.groupBy("number").agg(F.count("*").alias("copies"), F.min("position").alias("position"))
    return (
        sizes.withColumn("key", _key(F.col("source")))
        .join(plan.select("key", "source_size", "target"), "key")
        .join(copies, "number", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken"),
            "position",
        )
    )
