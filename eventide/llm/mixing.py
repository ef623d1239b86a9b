"""Mix document sources to target weights by Pareto order sampling.

Each source gets a target number of words. Where a source has to give more words
than it holds, every document is first taken as many whole times as the target
surely needs; what remains is a sample of fixed size. For it each document draws
random odds, divided by its odds of inclusion, and the documents with the
smallest ratios are taken until the words of the target are reached.

Longer documents have higher odds of inclusion, because long contexts are scarcer and
teach more than fragments: the odds double where a document has four times the words.
Each source's odds are scaled so that the words expected from them are its target.

The cut is found in two rounds of sums over ranges of ratios, so no source is ever
sorted or gathered, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_few, stored

MOST_COPIES = 2.0
RANGES = 1 << 12
SEED = 8_191


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: shares of ``share`` times all words, in proportion to weights.

    ``sizes`` has one row per source. Sources in order of their names, null last,
    take the weights in turn. No target exceeds ``most`` times its source's size;
    the excess is shared out again by weight until none does.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    full = F.col("source_size") * most
    # The sources that fill up first come first; each is full if the level that
    # the words left for it and its successors would reach lies above its own.
    by_level = Window.orderBy(F.col("level"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = (sizes.withColumn("weight", weight).withColumn("full", full)
              .withColumn("level", F.col("full") / F.col("weight")).withColumn("reached", level)
              .withColumn("open", F.col("level") > F.col("reached")))
    common = F.max(F.when(F.col("open"), F.col("reached"))).over(Window.partitionBy())
    return ranked.withColumn("common", common).select(
        "source", "source_size",
        F.when(F.col("open"), F.col("common") * F.col("weight")).otherwise(F.col("full")).alias("target"))


def copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
           most: float = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``, and returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``copies`` and ``expected`` copies per row. Rows
    without source form a source of their own. Rows that repeat an id and size
    are taken alike, and so are rows without id that repeat a text. Wordless
    documents add nothing and are not taken. A rerun takes the same documents.
    """
    own = stored(measured(docs.select("doc_id", "source", "text"), seed).drop("text"), "mixing-sizes")
    odds = inclusion_odds(F.col("size"))
    expected = F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("rest") > 0, odds / (1 + odds)).otherwise(0.0))
    return with_copies(own, source_cuts(own, weights, share, most)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", F.coalesce(expected, F.lit(0.0)).alias("expected"))


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``size`` and ``uniform``, a random number between 0 and 1 that is the same in every run."""
    text_if_unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size", text_if_unnamed), F.lit(1 << 52))
    return docs.withColumn("size", word_count(F.col("text"))).withColumn("uniform", (drawn + 0.5) / float(1 << 52))


def with_source_values(docs: DataFrame, values: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Join a value per source to each document. The values are broadcast if they are few."""
    named = broadcast_if_few(values.withColumnRenamed("source", "value_source"), most_rows)
    return docs.join(named, F.col("source").eqNullSafe(F.col("value_source"))).drop("value_source")


def length_class(size: Column) -> Column:
    """The power of two that a document's words reach. Documents of a class have equal odds."""
    return F.floor(F.log2(F.greatest(size, F.lit(1))))


def inclusion_odds(size: Column) -> Column:
    return F.col("scale") * F.pow(F.lit(2.0), length_class(size) / 2)


def odds_scales(own: DataFrame, plan: DataFrame) -> DataFrame:
    """``source, scale``: what the odds of a source's documents are multiplied by, so that the words
    expected from its sample are the ``rest`` of its words that is still to be taken.

    Found by halving an interval of logarithms, over one number per class of lengths.
    """
    words = own.groupBy("source", length_class(F.col("size")).alias("length")).agg(F.sum("size").alias("words"))
    classes = words.groupBy("source").agg(F.collect_list(F.struct("length", "words")).alias("classes"))

    def expected(log_scale: Column) -> Column:
        odds = lambda c: F.exp(log_scale) * F.pow(F.lit(2.0), c["length"] / 2)
        return F.aggregate("classes", F.lit(0.0), lambda total, c: total + c["words"] * odds(c) / (1 + odds(c)))

    def halved(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        short = expected(middle) < F.col("rest") * F.col("source_size")
        return F.struct(F.when(short, middle).otherwise(ends["low"]).alias("low"),
                        F.when(short, ends["high"]).otherwise(middle).alias("high"))

    whole = F.struct(F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"))
    scale = F.aggregate(F.sequence(F.lit(1), F.lit(50)), whole, halved, lambda ends: F.exp(ends["low"]))
    return with_source_values(classes, plan).select("source", scale.alias("scale"))


def with_ranges(docs: DataFrame) -> DataFrame:
    """Add the ``coarse`` and the ``fine`` range into which a document's rank within its source falls."""
    # Random odds over inclusion odds, as the share of all ratios that lie below.
    ratio = F.col("uniform") / (1 - F.col("uniform")) / inclusion_odds(F.col("size"))
    coarse = F.least(F.floor(F.col("rank") * RANGES), F.lit(RANGES - 1))
    fine = F.least(F.floor((F.col("rank") * RANGES - F.col("coarse")) * RANGES), F.lit(RANGES - 1))
    return (docs.withColumn("rank", F.when(F.col("rest") > 0, ratio / (1 + ratio)).otherwise(1.0))
            .withColumn("coarse", coarse).withColumn("fine", fine))


def source_cuts(own: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size and target, how many ``whole`` times each document is taken, and the ranges
    at which the sample of the ``rest`` ends.

    The documents with the smallest ranks are taken until the source's remaining words
    are reached. Ranks fall into ``RANGES`` ranges, and the range in which the words are
    reached into as many again. A source's sample ends within the words of one such fine range.
    """
    sizes = own.groupBy("source").agg(F.sum("size").alias("source_size"))
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    shares = stored(targets(sizes, weights, share, most).withColumn("whole", F.floor(times))
                    .withColumn("rest", times - F.col("whole")), "mixing-targets")
    plan = stored(with_source_values(shares, odds_scales(own, shares)), "mixing-odds")
    ranged = with_ranges(with_source_values(own, plan))
    wanted = F.first(F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted")
    reached = stored(crossing(ranged.groupBy("source", "coarse").agg(F.sum("size").alias("words"), wanted), "coarse")
                     .select("source", F.col("coarse").alias("cut"), "left"), "mixing-ranges")
    inner = (with_source_values(ranged, reached).where(F.col("coarse") == F.col("cut")).groupBy("source", "fine")
             .agg(F.sum("size").alias("words"), F.first("left").alias("wanted")))
    ends = crossing(inner, "fine").select(
        "source", (F.col("fine") + (F.col("left") * 2 >= F.col("words")).cast("int")).alias("fine_cut"))
    return stored(with_source_values(with_source_values(plan, reached.drop("left")), ends), "mixing-cuts")


def with_copies(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``copies``, how often each of the measured documents is taken, and the values of its source."""
    taken = (F.col("coarse") < F.col("cut")) | ((F.col("coarse") == F.col("cut")) & (F.col("fine") < F.col("fine_cut")))
    copies = F.when(F.col("size") > 0, F.col("whole") + taken.cast("int")).otherwise(0).cast("int")
    return with_ranges(with_source_values(docs, cuts)).withColumn("copies", copies)


def crossing(sums: DataFrame, part: str) -> DataFrame:
    """Per source, the range in which its wanted words are reached (the last one if they never are),
    and the words left to take when it begins."""
    below = F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = sums.withColumn("left", F.col("wanted") - below)
    last = Window.partitionBy("source").orderBy(F.col(part).desc())
    first = F.col("left") >= 0
    return begun.where(first).withColumn("place", F.row_number().over(last)).where("place = 1").drop("place")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """The mixed documents with all their columns, each repeated as often as it is taken."""
    rows = measured(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row")), SEED)
    own = stored(rows.select("source", "size", "uniform"), "mixing-sizes")
    taken = with_copies(rows.drop("text"), source_cuts(own, weights, share, MOST_COPIES)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
