"""Mixing sources to target weights by pivotal dependent rounding.

Each source should fill a share of the mix, so each of its documents is wanted a
fractional number of times. The whole part is given at once. The fractions are
settled in pairs: words move at random from one document to the other until one
of the two is in or out, which leaves the expected copies of every document and
the words taken from the source unchanged. Documents meet in small groups, each
group passes on at most one open fraction, and a tree of such groups ends with a
single one per source, which is rounded to the nearer side. So a source misses its
target by half a document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxchain.llm.text import stored, word_count

GROUP = 100
_ADDED = ("size", "source_size", "target", "copies")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for sources in code-point order, null last.

    One row per source passes through one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def target_words(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Words that each source should give to a mix as large as all sources together.

    ``sizes`` has source, source_size; ``weights`` has source, weight. Shares follow
    the weights, but no source gives more than ``max_repeats`` times its size;
    what is cut there goes to the others by weight, until none is above. All
    sources fill up to a common level per unit of weight, and that level is the
    highest of those found by capping the first 0, 1, 2, ... sources in order of
    size per weight. One row per source passes through one task.
    """
    rows = (sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"))
            .select("s.source", "source_size", F.col("weight").cast("double").alias("weight"))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / others
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _settle(units: Column) -> Column:
    """Round the units of one group, in order; returns those taken and the one still open.

    A unit has key, words, share (its fraction) and draw (its random number).
    """
    kind = "struct<key:struct<id:bigint,mark:bigint>,words:double,share:double,draw:double>"

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        old_has, new_has = old["share"] * old["words"], new["share"] * new["words"]
        old_lacks, new_lacks = old["words"] - old_has, new["words"] - new_has
        to_old, to_new = F.least(old_lacks, new_has), F.least(old_has, new_lacks)
        grow_old = new["draw"] * (to_old + to_new) < to_new
        old_done = F.when(grow_old, old_lacks <= new_has).otherwise(old_has <= new_lacks)
        moved = F.when(grow_old, to_old).otherwise(-to_new)
        rest = F.when(old_done, new).otherwise(old)
        share = F.when(old_done, (new_has - moved) / new["words"]).otherwise((old_has + moved) / old["words"])
        still = F.struct(rest["key"].alias("key"), rest["words"].alias("words"),
                         F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)).alias("share"), rest["draw"].alias("draw"))
        # The settled unit is taken when words moved towards it.
        taken = F.when(old_done & grow_old, F.array(old["key"])).when(~old_done & ~grow_old, F.array(new["key"]))
        return F.struct(F.when(old.isNull(), new).otherwise(still).alias("open"),
                        F.when(old.isNull() | taken.isNull(), state["taken"])
                        .otherwise(F.concat(state["taken"], taken)).alias("taken"))

    start = F.struct(F.lit(None).cast(kind).alias("open"),
                     F.array().cast("array<struct<id:bigint,mark:bigint>>").alias("taken"))
    return F.aggregate(units, start, step)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each document.

    size is the number of words between ASCII whitespace (0 for null), target the
    words wanted from the document's source (:func:`target_words`), and copies is 0 to
    ``max_repeats`` rounded up. ``weights`` (source, weight) defaults to
    :func:`cyclic_weights`; a source without weight gives nothing. Documents without
    words add nothing to a mix and get no copy. Repeated rows (same id, text and
    source) are taken equally often. Input columns with one of the four names are
    replaced. The choice depends only on the rows and ``seed``, so reruns agree.
    """
    key = F.struct(F.col(f"`{id_col}`").cast("bigint").alias("id"),
                   F.xxhash64(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")),
                              F.col(f"`{source_col}`")).alias("mark"))
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in _ADDED]
    sized = docs.select(*own, F.col(f"`{source_col}`").cast("string").alias("_mix_source"), key.alias("_mix_key"),
                        word_count(F.col(f"`{text_col}`")).alias("size"))
    units = stored(sized.where("size > 0").groupBy(F.col("_mix_source").alias("source"), F.col("_mix_key").alias("key"),
                                                   "size").count(), "mix-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"),
                                        F.count("*").alias("n"))
    every_source = sized.select(F.col("_mix_source").alias("source")).distinct()
    sizes = stored(every_source.alias("e").join(sizes.alias("s"), F.expr("e.source <=> s.source"), "left")
                   .select("e.source", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                           F.coalesce("n", F.lit(0)).alias("n")), "mix-sizes")
    targets = stored(target_words(sizes, cyclic_weights(sizes) if weights is None else weights, max_repeats)
                     .alias("t").join(sizes.select("source", "n").alias("s"), F.expr("t.source <=> s.source"))
                     .select("t.source", "t.source_size", "target", "n",
                             F.coalesce(F.col("target") / F.nullif("t.source_size", F.lit(0)), F.lit(0.0)).alias("want")),
                     "mix-targets")

    share = F.col("want") - F.floor("want")
    level = (units.alias("u").join(targets.alias("t"), F.expr("u.source <=> t.source"))
             .select("u.source", F.pmod(F.xxhash64("key", F.lit(seed)), F.ceil(F.col("n") / GROUP)).alias("grp"), "key",
                     (F.col("size") * F.col("count")).cast("double").alias("words"), share.alias("share"))
             .where("share > 0"))
    groups = (targets.agg(F.max("n")).first()[0] or 0) // GROUP + 1
    depth, taken = 0, []
    while True:
        draw = _uniform(F.col("key"), F.lit(seed), F.lit(depth))
        unit = F.struct(F.xxhash64("key", F.lit(seed + 1)).alias("place"), "key", "words", "share", draw.alias("draw"))
        in_order = F.transform(F.array_sort(F.collect_list(unit)), lambda u: F.struct(
            u["key"].alias("key"), u["words"].alias("words"), u["share"].alias("share"), u["draw"].alias("draw")))
        settled = stored(level.groupBy("source", "grp").agg(in_order.alias("units"))
                         .select("source", "grp", _settle(F.col("units")).alias("out")), f"mix-level-{depth}")
        taken.append(settled.select(F.explode("out.taken").alias("key")))
        if groups <= 1:
            break
        level = settled.select("source", F.floor(F.col("grp") / GROUP).alias("grp"), "out.open.*").drop("draw")
        groups, depth = -(-groups // GROUP), depth + 1
    chosen = settled.select("out.open.*").where("share >= 0.5").select("key")  # one unit per source is left
    for keys in taken:
        chosen = chosen.unionByName(keys)
    chosen = chosen.withColumn("extra", F.lit(1))

    want = F.floor("want").cast("int") + F.coalesce("extra", F.lit(0))
    return (sized.join(chosen, sized["_mix_key"] == chosen["key"], "left")
            .join(targets.select(F.col("source").alias("_mix_to"), "source_size", "target", "want"),
                  F.expr("_mix_source <=> _mix_to"), "left")
            .select(*own, "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                    F.coalesce("target", F.lit(0.0)).alias("target"),
                    F.when(F.col("size") > 0, F.coalesce(want, F.lit(0))).otherwise(0).alias("copies")))


def copies_as_rows(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, with its number in column ``copy``."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
