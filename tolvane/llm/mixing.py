"""Mixing sources to target weights by entropy balancing.

The mix is the set of document rates closest to "take every document once", in
relative entropy, that meets each source's word target. Its dual is convex with
one multiplier per source, and a document's rate is the exponential of that
multiplier times its size. Rates are then rounded into whole copies. Everything is stated in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tolvane.llm.rows import documents, folded, match_nulls, number_rows, small_side, stored, with_equal, word_count

WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Newton steps at most, and the relative distance to a target that ends them.
NEWTON_STEPS, NEAR = 60, 1e-9
#: Cells in which the documents of one source and size are numbered side by side.
CELLS = 256
#: Single copies added or dropped per source to close what rounding left open.
CORRECTIONS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Word target of each source, from ``(source, source_size)``.

    Sources in code point order, NULL last, take the weights in turn and share
    all words by them. A target stops at ``most`` times its source; what is cut
    off goes to the others by weight until none is above. That end state gives
    every source the smaller of its limit and ``level * weight``: sources are
    looked at in the order in which a rising level reaches their limits, and the
    level is what the words left allow for the weights left.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                    (F.pmod(turn, F.lit(len(weights))) + 1).cast("int")))
    rows = rows.withColumn("_limit", F.col("source_size") * float(most))
    whole = Window.partitionBy()
    earlier = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("_level", left / weight_left)
    rows = rows.withColumn("_open", F.col("_limit") > F.col("_level") * F.col("_weight"))
    level = F.max(F.when(F.col("_open"), F.struct(-F.col("_limit") / F.col("_weight"), F.col("_level")))).over(whole)
    first_open = level["_level"]
    return rows.select("source", "source_size", F.least(
        "_limit", F.coalesce(first_open * F.col("_weight"), F.col("_limit"))).alias("target"))


def document_rate(most: float) -> Column:
    """How often a document of ``size`` words is to be taken, by its source's ``multiplier`` (NULL at the source's limit)."""
    tilted = F.exp(F.col("multiplier") * F.col("size") / F.col("scale"))
    return F.when(F.col("size") == 0, F.lit(1.0)).otherwise(F.least(F.lit(float(most)), F.coalesce(tilted, F.lit(float(most)))))


def solve_multipliers(counts: DataFrame, goals: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``(source, multiplier)`` for which the rates of each source's documents give its target.

    ``counts`` has the number ``n`` of documents of each source and size, so that
    a step costs no more for many documents of one size. Every Newton step sums
    up the words that the present rates take (the dual's gradient) and how fast
    they grow with the multiplier (its curvature) over all sources at once. Known
    bounds close in on the solution: a step beyond them is replaced by their middle.
    """
    number = lambda value: F.lit(value).cast("double")
    state = stored(goals.where((F.col("target") > 0) & (F.col("target") < F.col("source_size") * most * (1 - NEAR))).select(
        "source", "target", "scale", number(0.0).alias("multiplier"), number(None).alias("low"), number(None).alias("high")))
    for _ in range(NEWTON_STEPS):
        held = with_equal(counts, state, ["source"])
        words = F.col("n") * F.col("size") * document_rate(most)
        sums = held.groupBy(*state.columns).agg(
            F.sum(words).alias("words"), F.sum(F.when(document_rate(most) < most, words * F.col("size") / F.col("scale"))).alias("growth"))
        m, off = F.col("multiplier"), F.log(F.col("words") / F.col("target"))
        sums = sums.withColumn("off", off).withColumn("low", F.when(off <= 0, m).otherwise(F.col("low"))).withColumn(
            "high", F.when(off > 0, m).otherwise(F.col("high")))
        low, high = F.coalesce("low", 2 * F.col("high") - 1), F.coalesce("high", 2 * F.col("low") + 1)
        newton = m - F.col("off") * F.col("words") / F.col("growth")
        inside = (newton > F.coalesce("low", number(float("-inf")))) & (newton < F.coalesce("high", number(float("inf"))))
        after = F.when(F.abs("off") < NEAR, m).when(inside, newton).otherwise((low + high) / 2)
        state = stored(sums.select("source", "target", "scale", after.alias("multiplier"), "low", "high", "off"))
        worst = state.agg(F.max(F.abs("off"))).first()[0]
        state = state.drop("off")
        if worst is None or worst < NEAR:
            break
    return state.select("source", "multiplier")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, key: str = "doc_id",
                  source: str = "source", text: str = "text") -> DataFrame:
    """One row per document with its size, its source's size and target, the rate, the copies taken and their words.

    A NULL or empty text has size 0 and is taken once. Rounding is systematic: with a
    source's documents in order of size, the copies of any leading run differ from
    the sum of its rates by less than one. A few single copies, of the documents whose size
    fits best, close the rest. Repeated rows count each; reruns agree.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    counts = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    words = F.col("n") * F.col("size")
    sizes = counts.groupBy("source").agg(F.sum(words).alias("source_size"), F.sum(words.cast("double") * F.col("size")).alias("_squares"))
    goals = source_targets(sizes.select("source", "source_size"), weights, most)
    scale = F.greatest(F.lit(1.0), F.col("_squares") / F.greatest(F.lit(1), F.col("source_size")))
    goals = stored(with_equal(goals, sizes.select("source", scale.alias("scale")), ["source"]))
    solved = solve_multipliers(counts, goals, most)
    goals = with_equal(goals, solved, ["source"], "left")

    # What the larger documents of a source take up before the first one of each size.
    rated = with_equal(counts, goals, ["source"]).withColumn("rate", document_rate(most))
    larger = Window.partitionBy("source").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rated = stored(rated.select(
        "source", "size", "source_size", "target", "rate", F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("_docs"),
        F.coalesce(F.sum(F.col("n") * F.col("rate")).over(larger), F.lit(0.0)).alias("_taken")))
    ranked = number_rows(rows.withColumn("_cell", folded(F.col("key"), CELLS)), ["source", "size"], ["_cell"], ["key"], "_own")
    plan = with_equal(ranked, rated, ["source", "size"])
    upto = lambda n: F.floor(F.col("_taken") + F.col("rate") * n + 0.5)
    plan = stored(plan.select("key", "source", "size", "source_size", "target", "rate", (F.col("_docs") + F.col("_own")).alias("place"), F.least(
        upto(F.col("_own") + 1) - upto(F.col("_own")), F.lit(most)).cast("long").alias("copies")))
    return _close_gaps(plan, most).select(
        F.col("key").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, key: str = "doc_id",
                    source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns.

    Rows that repeat a key are all taken as often as the one taken most; a row with a NULL key is taken once.
    """
    plan = stored(mix_documents(docs, weights, most, key, source, text).groupBy(key).agg(F.max("copies").cast("int").alias("_copies")))
    joined = docs.join(small_side(plan), key, "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    return joined.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*(F.col(f"`{c}`") for c in docs.columns))


def _close_gaps(plan: DataFrame, most: int) -> DataFrame:
    """Add or drop single copies of the document whose size is nearest to what its source still lacks or has too much."""
    moves = None
    gaps = plan.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    for _ in range(CORRECTIONS):
        now = plan if moves is None else _moved(plan, moves)
        held = now.join(gaps, match_nulls(now, gaps, ["source"])).drop(gaps["source"])
        free = F.when(F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
        rest = F.abs(F.abs("gap") - F.col("size"))
        better = held.where(free & (rest < F.abs("gap")) & (F.col("size") > 0))
        pick = better.groupBy("source").agg(F.min(F.struct(rest.alias("rest"), "place", "size", "gap")).alias("p"))
        pick = stored(pick.select("source", F.col("p.place").alias("place"), F.signum("p.gap").cast("long").alias("move"),
                                  (F.col("p.gap") - F.signum("p.gap") * F.col("p.size")).alias("gap")))
        left = gaps.join(pick, match_nulls(gaps, pick, ["source"]), "left")
        gaps = stored(left.select(gaps["source"], F.coalesce(pick["gap"], gaps["gap"]).alias("gap")))
        picked = pick.select("source", "place", "move")
        moves = picked if moves is None else moves.unionByName(picked)
    return _moved(plan, moves)


def _moved(plan: DataFrame, moves: DataFrame) -> DataFrame:
    total = moves.groupBy("source", "place").agg(F.sum("move").alias("move"))
    joined = plan.join(total, match_nulls(plan, total, ["source", "place"]), "left")
    return joined.select(*(plan[c] for c in plan.columns if c != "copies"),
                         (plan["copies"] + F.coalesce(total["move"], F.lit(0))).alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix takes each document of the corpus."""
    return mix_documents(documents(spark, root))
