"""Mix sources to target weights, with a limit on how often a source is repeated.

Water-filling sets the targets: each source gets its weight's share of the budget; sources above
``max_epochs`` times their size are clamped there, and the excess goes to the others by weight, until
none is above. A source is then taken whole as often as its target allows, and the remaining fraction
from its documents in a seeded random order, up to the word: the last document may be taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
# Bits of the random order that each pass over the sizes settles.
PASS_BITS, PASSES = 10, 4


def count_words(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``size``, ``weight``): the words to take from each.

    The targets add up to ``budget``, or to ``max_epochs`` times all sizes if that is less. Only sums
    reach the driver, one pair for each round of clamping.
    """
    limit = F.col("size") * float(max_epochs)
    level = 0.0
    while True:
        free = F.col("weight") * level <= limit
        clamped, weight = sources.agg(F.coalesce(F.sum(F.when(~free, limit)), F.lit(0.0)),
                                      F.sum(F.when(free, F.col("weight")))).first()
        raised = (budget - clamped) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, limit))
        level = raised


def mix(docs: DataFrame, weights: DataFrame, text: str = "text", id: str = "doc_id",
        source: str = "source", share: float = 1.0, max_epochs: float = 3.0,
        seed: int = 0) -> DataFrame:
    """Decide how many words of every document the mix takes.

    ``weights`` has a row (``source``, ``weight`` above 0) for each source, null being a source of its
    own; documents of other sources are not taken. The budget is ``share`` of all words.

    Returns ``id``, ``version`` (hash of the text), ``source``, ``size``, ``source_size``, ``target``
    (both of the source) and ``taken``: words taken, repeats counted, at most ``max_epochs`` (rounded
    up to whole ones) times ``size``. The same rows and seed give the same mix. Rows repeated whole
    fall on the same place of the random order and are taken alike; texts without words take nothing.
    """
    sized = stored(docs.select(
        F.col(id).alias("id"), F.xxhash64(text).alias("version"), F.col(source).alias("source"),
        count_words(F.col(text)).alias("size"))
        .withColumn("place", F.xxhash64("id", "version", F.lit(seed)).bitwiseAND(
            F.lit((1 << PASS_BITS * PASSES) - 1))), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("size"))
    known = sizes.join(weights.select(F.col("source").alias("_source"), "weight"),
                       F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    known = stored(known.withColumn("weight", F.coalesce("weight", F.lit(0.0))), "sources")
    total = known.agg(F.sum("size")).first()[0] or 0
    planned = stored(
        targets(known, total * share, max_epochs)
        .withColumn("epochs", F.floor(F.col("target") / F.greatest("size", F.lit(1))))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("size")).cast("long"))
        .select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target", "epochs",
                "rest"), "targets")
    borders = _borders(sized, planned)
    place, border = F.col("place"), F.col("border")
    part = (F.when(place < border, F.col("size")).when(place == border, F.least("size", "left"))
            .otherwise(0))
    return (sized.join(borders, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id), "version", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + part).cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, weights: DataFrame, text: str = "text", id: str = "doc_id",
                **options: object) -> DataFrame:
    """The mix itself: each document as often as :func:`mix` takes it, numbered by ``copy`` from 1.

    Texts stay whole: the last copy of a document taken in part is there if that brings its source nearer
    to the target, that is from half of its words on. ``n_words`` counts the words of each copy. These two
    replace columns of their names; others stay as they are.
    """
    def key(version: Column) -> Column:
        return F.struct(F.col(id).alias("id"), version.alias("version")).alias("key")

    plan = (mix(docs, weights, text, id, **options).filter("taken > 0 and 2 * taken >= size")
            .select(key(F.col("version")), "size", "taken").dropDuplicates(["key"]))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("copy", "n_words")]
    rows = docs.select(key(F.xxhash64(text)), F.struct(*kept).alias("row"))
    copies = F.sequence(F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    return rows.join(plan, "key").select("row.*", F.explode(copies).alias("copy"),
                                         F.col("size").alias("n_words"))


def _borders(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """Add to each source the place in its random order where ``rest`` words are reached
    (``border``), and the words still to take from the document there (``left``).

    A search by digits of the place: each pass sums the sizes by the next digit, within the part that
    the passes before have settled on, so no source is ever sorted.
    """
    found = planned.withColumns({"border": F.lit(0).cast("long"), "left": F.col("rest")})
    for step in range(PASSES):
        width = 1 << PASS_BITS * (PASSES - 1 - step)
        inside = ((F.col("place") >= F.col("border"))
                  & (F.col("place") < F.col("border") + width * (1 << PASS_BITS)))
        digit = F.floor((F.col("place") - F.col("border")) / width)
        sums = (sized.join(found, F.col("source").eqNullSafe(F.col("of"))).filter(inside)
                .groupBy("of", digit.alias("digit")).agg(F.sum("size").alias("n")))
        # At most 2 ** PASS_BITS sums for each source.
        below = (sums.groupBy("of").agg(F.sort_array(F.collect_list(F.struct("digit", "n"))).alias("n"))
                 .withColumnRenamed("of", "_of"))
        start = F.struct(F.lit(0).cast("long").alias("digit"), F.col("left").alias("left"),
                         F.lit(False).alias("done"))
        search = F.aggregate("n", start, lambda at, x: F.when(
            at["done"] | (x["n"] > at["left"]),
            F.struct(F.when(at["done"], at["digit"]).otherwise(x["digit"]).alias("digit"),
                     at["left"].alias("left"), F.lit(True).alias("done")))
            .otherwise(F.struct((x["digit"] + 1).alias("digit"),
                                (at["left"] - x["n"]).alias("left"), F.lit(False).alias("done"))))
        found = (found.join(below, F.col("of").eqNullSafe(F.col("_of")), "left")
                 .withColumn("at", F.when(F.col("n").isNotNull(), search))
                 .withColumns({"border": F.col("border") + F.coalesce("at.digit", F.lit(0)) * width,
                               "left": F.coalesce("at.left", "left")})
                 .drop("n", "at", "_of"))
        found = stored(found, "borders")
    return found
