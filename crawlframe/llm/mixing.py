"""Mixes the sources of a corpus to target weights by Pareto order sampling.

Each source gets a target, a number of words. Every document of the source is taken as many whole
times as the target certainly holds. The rest is a sample of fixed size in words: each document draws a
uniform number, its odds are divided by its inclusion odds, and documents are taken in ascending
order of that quotient until the size is reached. Inclusion odds grow with a document's length, so long
documents are settled early and the last places fall to short ones. What the last
document in order would overshoot is filled from later documents that still fit.

Everything is column functions and aggregations. No source is ever sorted in one task: its cut is found
by adding up words in ranges of the quotient, then again within the range that holds the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm.tables import read_table
from crawlframe.session import stash

WORD = r"[^\x20\x09-\x0D]+"
# No source gives more than this many times its own words.
MOST_COPIES = 3
# Ranges in each search for a cut, and searches: 256 ** 4 places tell any two documents apart.
RANGES, SEARCHES = 256, 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: each source's share of all words by weight.

    Sources in code-point order, null last, take the weights in turn, repeating them. Targets stop at
    ``most`` times the source's size; the excess goes to the others by weight. With sources sorted by the level
    (cap divided by weight) at which they fill up, the full ones come first, so one pass finds the
    level of the rest. There is one row per source here, never one per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    listed = sizes.withColumns(
        {"_weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights)), "_cap": F.col("source_size") * float(most)}
    )
    fills = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    before, rest = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    levels = listed.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_cap"), level))
    # Levels after the first that holds count sources as full that are not, and come out lower.
    shared = F.coalesce(F.max("_level").over(everything), F.lit(0.0)) * F.col("_weight")
    return levels.withColumn("target", F.least("_cap", shared)).drop("_weight", "_cap", "_level")


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def _cuts(drawn: DataFrame, needs: DataFrame) -> DataFrame:
    """Per source, the largest place up to which documents are taken whole (``_cut``) and the words still open.

    ``drawn`` has source, _place (0 to 1) and size; ``needs`` has source and _open.
    """
    found = needs.select("source", "_open", F.lit(0.0).alias("_cut"))
    for search in range(1, SEARCHES + 1):
        width = float(RANGES) ** -search
        part = F.floor((F.col("_place") - F.col("_cut")) / width)
        inside = drawn.join(found.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).filter((part >= 0) & (part < RANGES))
        sums = inside.groupBy("source", "_cut", "_open", part.alias("_part")).agg(F.sum("size").alias("_words"))
        up_to = F.sum("_words").over(Window.partitionBy("source").orderBy("_part"))
        over = sums.withColumn("_up_to", up_to).withColumn("_fits", F.col("_up_to") <= F.col("_open"))
        step = over.groupBy("source").agg(
            F.min(F.when(~F.col("_fits"), F.col("_part"))).alias("_first_over"),
            F.coalesce(F.max(F.when(F.col("_fits"), F.col("_up_to"))), F.lit(0)).alias("_taken"),
        )
        old = found.withColumnRenamed("source", "_s")
        found = stash(
            old.join(step, F.col("source").eqNullSafe(F.col("_s")), "left").select(
                F.col("_s").alias("source"),
                (F.col("_open") - F.coalesce("_taken", F.lit(0))).alias("_open"),
                (F.col("_cut") + F.coalesce("_first_over", F.lit(RANGES)) * width).alias("_cut"),
            ),
            "mix-cuts",
        )
    return found


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) enters the mix.

    Returns doc_id, text_hash, source, size (words), source_size, target and copies (0 to 3). Null texts have no
    words; a document without words is taken as often as is certain. Draws depend on the seed, the id
    and the text alone, so reruns agree and rows that repeat in full are taken alike.
    """
    text = F.coalesce("text", F.lit(""))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), text), 11) + 0.5) / float(2**53)
    sized = stash(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), draw.alias("_draw")), "mix-sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    sources = stash(source_targets(sums, weights), "mix-targets")

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.least(F.floor(times + 1e-9), F.lit(MOST_COPIES))
    needs = sources.select("source", F.greatest(F.lit(0.0), F.col("target") - certain * F.col("source_size")).alias("_open"))
    share = F.least(F.greatest(times - certain, F.lit(1e-6)), F.lit(1 - 1e-6))
    known = sources.select(F.col("source").alias("_s"), "source_size", "target", certain.alias("_certain"), share.alias("_share"), (F.col("source_size") / F.col("_docs")).alias("_mean"))
    inclusion_odds = F.col("_share") / (1 - F.col("_share")) * F.sqrt(F.col("size") / F.col("_mean"))
    quotient = F.col("_draw") / (1 - F.col("_draw")) / inclusion_odds
    drawn = sized.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("_place", F.when(F.col("size") > 0, quotient / (1 + quotient)))

    cuts = _cuts(drawn.select("source", "_place", "size"), needs)
    cut = cuts.select(F.col("source").alias("_s"), "_cut", "_open")
    decided = drawn.join(cut, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    fits = (F.col("_place") >= F.col("_cut")) & (F.col("size") <= F.col("_open"))
    # One later document of each length class, from long to short, as long as it fits.
    offered = (
        decided.filter(fits)
        .groupBy("source", "_open", F.floor(F.log2("size") * 4).alias("_class"))
        .agg(F.min(F.struct("_place", "size")).alias("_doc"))
        .groupBy("source", "_open")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_doc.size").alias("size"), F.col("_doc._place").alias("_place"))), asc=False).alias("_offers"))
    )
    start = F.struct(F.col("_open").cast("double").alias("left"), F.array().cast("array<double>").alias("places"))
    filled = F.aggregate(
        "_offers",
        start,
        lambda have, doc: F.when(
            doc["size"] <= have["left"],
            F.struct((have["left"] - doc["size"]).alias("left"), F.concat(have["places"], F.array(doc["_place"])).alias("places")),
        ).otherwise(have),
    )
    extra = offered.select(F.col("source").alias("_s"), filled["places"].alias("_places"))
    taken = decided.join(extra, F.col("source").eqNullSafe(F.col("_s")), "left")
    sampled = F.coalesce((F.col("_place") < F.col("_cut")) | F.array_contains("_places", F.col("_place")), F.lit(False))
    copies = F.least(F.col("_certain") + sampled.cast("int"), F.lit(MOST_COPIES)).cast("int")
    return taken.select("doc_id", "text_hash", "source", "size", "source_size", "target", copies.alias("copies"))


def repeat_to_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """``docs`` as the mix holds them: each row as often as it is taken, untaken rows gone."""
    plan = mix_sources(docs, weights, seed).filter("copies > 0")
    plan = plan.select(F.col("doc_id").alias("plan_id"), "text_hash", F.col("source").alias("plan_source"), "copies")
    plan = plan.dropDuplicates(["plan_id", "text_hash", "plan_source"])
    # Rows are packed into one column, so that theirs may have any names.
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("plan_id")) & (F.col("hash") == F.col("text_hash")) & F.col("source").eqNullSafe(F.col("plan_source"))
    met = packed.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return met.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3, ... takes."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
