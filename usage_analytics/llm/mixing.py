"""Temperature mixing: how often each source is read, and which documents make up its last, partial pass.

A source's weight is its token share raised to an exponent between 0 (all sources
equal) and 1 (as they are). The exponent is bisected until the mixture meets a target
entropy or a limit on repetition. The largest source is read once; every other source
is read as many times as its weight asks for.

A pass over a source is a permutation of blocks of documents, drawn by hash. The last
pass ends at the document with which the source's token budget is met. That end is one
(block, draw) pair per source, so documents are chosen without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_analytics.llm.shared import stored, text_of

#: Documents per block, on average.
BLOCK_DOCS = 1000
#: Midpoints tried in one pass over the shares: fifteen of them make four halvings.
MIDPOINTS = 15


def _entropy(exponent: float) -> Column:
    """Entropy of the weights at ``exponent``, as a share of the largest possible."""
    mass = F.sum(F.pow("share", F.lit(exponent)))
    weighted = F.sum(F.pow("share", F.lit(exponent)) * F.lit(exponent) * F.log("share"))
    return F.when(F.count("*") > 1, (F.log(mass) - weighted / mass) / F.log(F.count("*").cast("double"))).otherwise(1.0)


def _repeats(exponent: float) -> Column:
    """How often the smallest source is read at ``exponent`` when the largest is read once."""
    return F.pow(F.max("share") / F.min("share"), F.lit(1.0 - exponent))


def fit_exponent(shares: DataFrame, entropy: float | None = None, most_repeats: float | None = None) -> float:
    """Bisect the exponent over the column ``share`` (one row per source).

    With ``entropy`` (0 to 1, a share of the largest possible) it is the largest exponent whose
    mixture is at least that even; with ``most_repeats`` the smallest one under which no source
    is read more often than that.
    """
    if (entropy is None) == (most_repeats is None):
        raise ValueError("give either entropy or most_repeats")
    low, high = 0.0, 1.0
    for _ in range(6):
        tries = [low + (high - low) * i / (MIDPOINTS + 1) for i in range(1, MIDPOINTS + 1)]
        measure = [_entropy(x) if entropy is not None else _repeats(x) for x in tries]
        found = shares.agg(*measure).first()
        if found[0] is None:
            return 1.0
        if entropy is not None:
            below = [x for x, value in zip(tries, found, strict=True) if value >= entropy]
        else:
            below = [x for x, value in zip(tries, found, strict=True) if value > most_repeats]
        step = (high - low) / (MIDPOINTS + 1)
        low = max(below, default=low)
        high = low + step
    return low if entropy is not None else high


def _place(blocks: Column) -> tuple[Column, Column]:
    """Block and draw of a document within a pass: both follow from its source, doc_id and pass."""
    key = ["source", "doc_id", "pass"]
    return F.pmod(F.xxhash64(F.lit("block"), *key), blocks).alias("block"), F.xxhash64(F.lit("draw"), *key).alias("draw")


def reading_plan(docs: DataFrame, entropy: float | None = None, most_repeats: float | None = None) -> DataFrame:
    """One row per source: tokens, weight, passes, blocks, and end_block and end_draw of its last pass.

    Tokens are runs of non-space characters plus one for the end of the document, so that a
    source of empty texts counts too.
    """
    tokens = (F.regexp_count(text_of(), F.lit(r"\S+")) + 1).cast("bigint").alias("tokens")
    slim = stored(docs.select(F.col("doc_id"), F.col("source"), tokens), "mixing-tokens")
    sources = slim.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    shares = stored(sources.withColumn("share", F.col("tokens") / F.lit(total or 1)), "mixing-shares")
    exponent = fit_exponent(shares, entropy, most_repeats)
    mass = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    repeats = F.pow(F.col("tokens") / F.lit(largest or 1), F.lit(exponent - 1.0))
    plan = shares.select(
        "source", "tokens",
        (F.pow("share", F.lit(exponent)) / F.lit(mass)).alias("weight"),
        F.ceil(repeats - 1e-9).cast("int").alias("passes"),
        F.ceil(F.col("docs") / BLOCK_DOCS).cast("bigint").alias("blocks"),
        ((repeats - F.ceil(repeats - 1e-9) + 1) * F.col("tokens")).alias("budget"),
    )
    # The last pass: whole blocks while the budget lasts, then single documents of the block where it ends.
    last = slim.select(F.col("source").alias("of"), "doc_id", F.col("tokens").alias("n"))
    rows = last.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("pass", F.col("passes") - 1)
    rows = rows.select("source", "budget", "n", *_place(F.col("blocks")))
    before = lambda by, order: Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        rows.groupBy("source", "budget", "block").agg(F.sum("n").alias("n"))
        .withColumn("reached", F.sum("n").over(before("source", "block")))
        .filter("reached >= budget - 0.5")
        .groupBy("source").agg(F.min_by(F.struct("block", F.expr("budget - (reached - n)").alias("left")), "block").alias("end"))
        .select(F.col("source").alias("of"), F.col("end.block").alias("end_block"), "end.left")
    )
    inside = rows.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("end_block")))
    draws = (
        inside.withColumn("reached", F.sum("n").over(before("of", "draw")))
        .filter("reached - n < left")
        .groupBy("of", "end_block").agg(F.max("draw").alias("end_draw"))
    )
    return plan.join(draws, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "budget")


def mix(docs: DataFrame, entropy: float | None = None, most_repeats: float | None = None) -> DataFrame:
    """Every document as often as its source's weight asks for: the struct ``row`` plus the reading order.

    Returns row (the input row), pass (from 0), block, draw (order by these three) and weight.
    Documents without a source form a source of their own. No document is left out, because
    every source is read at least once. Repeated rows are read as often as they occur.
    """
    plan = stored(reading_plan(docs, entropy, most_repeats), "mixing-plan").withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id").join(plan, F.col("source").eqNullSafe(F.col("of")))
    read = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
    placed = read.select("row", "pass", "passes", "weight", "end_block", "end_draw", *_place(F.col("blocks")))
    in_budget = F.struct("block", "draw") <= F.struct(F.col("end_block").alias("block"), F.col("end_draw").alias("draw"))
    return placed.filter((F.col("pass") < F.col("passes") - 1) | F.coalesce(in_budget, F.lit(True))).select(
        "row", "pass", "block", "draw", "weight"
    )
