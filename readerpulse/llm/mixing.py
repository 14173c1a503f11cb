"""Mixing document sources to tempered weights, as repeated passes over permuted blocks.

A source with share p of all words gets a weight proportional to p**t. An exponent t of 1
keeps the corpus as it is; towards 0 all sources weigh the same. The exponent is found by
bisection inside one SQL expression, and the weights are then realised exactly in blocks:
each source is cut into blocks, every pass over a source takes its blocks in a new order,
and the last, partial pass stops where the source's budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.llm.components import kept

BLOCK_WORDS = 100_000
LEAST_BLOCKS = 16  # of a source, so that a partial pass can stop near its budget
MOST_BLOCKS = 100_000  # of a source, so that one task can order them; blocks of larger sources hold more words
BROADCAST_ROWS = 100_000
STEPS = 50  # each halves the range of the exponent


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def entropy(shares: Column, exponent: Column) -> Column:
    """Entropy in nats of the tempered weights of an array of shares."""
    total = F.aggregate(shares, F.lit(0.0), lambda s, p: s + F.pow(p, exponent))
    plain = F.aggregate(shares, F.lit(0.0), lambda s, p: s + F.pow(p, exponent) * F.log(p))
    return F.log(total) - exponent * plain / total


def repetition(shares: Column, exponent: Column) -> Column:
    """Passes over the smallest source while the largest is read once."""
    return F.pow(F.array_max(shares) / F.array_min(shares), F.lit(1.0) - exponent)


def exponent_for(shares: Column, max_repeats: float | None, target_entropy: float | None) -> Column:
    """The exponent between 0 and 1 nearest to 0 that keeps within the limit, by bisection.

    Repetition and entropy both fall as the exponent grows, so a middle that is over the
    limit moves the lower end up.
    """
    def halve(ends: Column, _: Column) -> Column:
        middle = (ends.low + ends.high) / 2
        over = (repetition(shares, middle) > max_repeats if target_entropy is None
                else entropy(shares, middle) > target_entropy)
        return F.struct(F.when(over, middle).otherwise(ends.low).alias("low"),
                        F.when(over, ends.high).otherwise(middle).alias("high"))

    ends = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), ends, halve).high


def source_words(docs: DataFrame, source: str, text: str) -> DataFrame:
    """(source, words): the words of each source, counted once and stored."""
    return kept(docs.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(F.col(text))).alias("words")))


def source_weights(totals: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """``totals`` (source, words) with ``weight`` and ``passes``: how often each source is read to reach its tempered weight.

    Without a budget the source that needs it least is read exactly once, so no document is
    left out; with one, about that many words are chosen in all. A source without any word
    is read once.
    """
    corpus = totals.where("words > 0").agg(F.collect_list(F.col("words").cast("double")).alias("sizes"), F.sum("words").alias("all"))
    corpus = corpus.withColumn("shares", F.transform("sizes", lambda w: w / F.col("all")))
    corpus = corpus.withColumn("exponent", F.when(F.size("shares") > 0, exponent_for(F.col("shares"), max_repeats, target_entropy)))
    corpus = corpus.withColumn("total", F.aggregate("shares", F.lit(0.0), lambda s, p: s + F.pow(p, F.col("exponent"))))
    joined = totals.join(F.broadcast(corpus.select("all", "exponent", "total")))  # one row
    weight = F.when(F.col("words") > 0, F.pow(F.col("words") / F.col("all"), F.col("exponent")) / F.col("total")).otherwise(0.0)
    joined = joined.withColumn("weight", weight)
    if budget is None:
        least = joined.agg(F.min(F.when(F.col("words") > 0, F.col("weight") / F.col("words"))).alias("least"))
        passes = F.col("weight") / F.col("words") / F.col("least")
        joined = joined.join(F.broadcast(least))  # one row
    else:
        passes = F.col("weight") / F.col("words") * budget
    passes = F.when(F.col("words") > 0, F.round(passes, 9)).otherwise(1.0)
    return joined.select("source", "words", "weight", passes.alias("passes"))


def within(frame: DataFrame) -> DataFrame:
    """``frame``, to be broadcast if it has few rows and joined by a shuffle otherwise."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def mix_sources(docs: DataFrame, max_repeats: float | None = 1.5, target_entropy: float | None = None,
                budget: int | None = None, seed: int = 0, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """``docs`` with each row once for every pass that reads it, plus ``pass`` (from 0) and ``slot``.

    Give either ``max_repeats`` (no source is read more often while the largest is read
    once) or ``target_entropy`` (nats). Sorting by ``slot`` (0 to 1) interleaves the
    sources evenly. NULL is a source of its own; NULL and empty texts count no words and
    stay with their block. A partial pass ends with the block that reaches the budget.
    Input columns named ``pass`` or ``slot`` are replaced; all others may have any name.
    The documents are read three times: for the words of each source, for those of each
    block, and for the result.
    """
    if target_entropy is not None:
        max_repeats = None
    docs = docs.drop("pass", "slot")
    names = docs.columns
    doc_id, source, text = (f"c{names.index(name)}" for name in (doc_id, source, text))
    docs = docs.toDF(*[f"c{i}" for i in range(len(names))])  # no name clashes with the columns added below
    weights = source_weights(source_words(docs, source, text), max_repeats, target_entropy, budget)
    size = F.greatest(F.col("words") / BLOCK_WORDS, F.lit(LEAST_BLOCKS))
    weights = kept(weights.select(F.col("source").alias("from"), "passes", F.ceil(F.least(size, F.lit(MOST_BLOCKS))).alias("blocks"),
                                  (F.col("words") * (F.col("passes") - F.floor("passes"))).alias("last")))
    blocked = docs.join(within(weights), F.col(source).eqNullSafe(F.col("from")))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), "blocks"))
    sizes = blocked.groupBy("from", "block", "passes", "last").agg(F.sum(word_count(F.col(text))).alias("words"))
    passes = sizes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))))
    order = Window.partitionBy("from", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    order = passes.withColumns({
        "rank": F.row_number().over(order) - 1,
        "before": F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words")})
    turns = Window.partitionBy("from")
    turn = F.row_number().over(turns.orderBy("pass", "rank")) - 1
    chosen = kept(order.where("pass < floor(passes) OR before < last").select(
        F.col("from").alias("chosen_from"), F.col("block").alias("chosen_block"), "pass", (turn / F.count("*").over(turns)).alias("slot")))
    found = blocked.join(within(chosen), F.col("from").eqNullSafe(F.col("chosen_from")) & (F.col("block") == F.col("chosen_block")))
    return found.select(*docs.columns, "pass", "slot").toDF(*names, "pass", "slot")
