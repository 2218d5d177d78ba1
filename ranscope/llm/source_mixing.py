"""Mixing sources by temperature: flattened token shares realised as whole blocks of documents.

The weight of a source is its share of all tokens raised to an exponent and
normalised: exponent 1 keeps the natural mix, 0 gives every source the same
weight. The smallest exponent that keeps every source's repetition within a
limit is found by halving, or the one whose weights reach a target entropy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranscope.llm.common import whole_text, written

# Sixteen equal parts of the search interval are judged by one aggregation,
# which settles four halvings.
PARTS = 16
ROUNDS = 6


def word_count(text: str) -> Column:
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_tokens(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Tokens and documents per source; a null source is a source of its own."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(word_count(text_col)).alias("tokens"), F.count(F.lit(1)).alias("documents"))


def mixing_exponent(sources: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] that meets the target.

    ``target_entropy`` is a share (0 to 1) of the largest possible entropy;
    without it, ``max_repeats`` bounds how often a source may be repeated when
    the least repeated source is read once. Both measures fall as the exponent
    rises, so the interval is halved until it is below 1e-7; its upper end
    meets the repetition limit. Sources without tokens have no weight.
    """
    total = sources.agg(F.sum("tokens").alias("all_tokens"), F.count_if(F.col("tokens") > 0).alias("n")).first()
    if not total["all_tokens"] or total["n"] < 2:
        return 1.0
    share = (F.col("tokens") / F.lit(float(total["all_tokens"]))).alias("share")
    shares = sources.filter("tokens > 0").select(share)
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / PARTS
        points = F.explode(F.array(*[F.lit(low + step * i) for i in range(1, PARTS)])).alias("exponent")
        weight = F.pow("share", F.col("exponent"))
        judged = (shares.select("share", points).groupBy("exponent").agg(
            F.sum(weight).alias("norm"), F.sum(weight * F.log(weight)).alias("plogp"),
            F.max(weight / F.col("share")).alias("most"), F.min(weight / F.col("share")).alias("least"))
            .select("exponent", (F.log("norm") - F.col("plogp") / F.col("norm")).alias("entropy"),
                    (F.col("most") / F.col("least")).alias("repeats")))
        if target_entropy is not None:
            too_flat = F.col("entropy") >= F.lit(target_entropy) * F.log(F.lit(float(total["n"])))
        else:
            too_flat = F.col("repeats") > F.lit(float(max_repeats))
        last = judged.filter(too_flat).agg(F.max("exponent")).first()[0]
        low = last if last is not None else low
        high = low + step
    return high


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                max_repeats: float | None = 2.0, target_entropy: float | None = None,
                blocks: int = 1024, seed: int = 17) -> DataFrame:
    """``docs`` repeated to the mixing weights, with ``mix_epoch``, ``mix_block`` and ``mix_order`` added.

    The token budget is the smallest one that reads every source at least
    once, so no document is lost. Each source is cut into ``blocks`` by a hash
    of its ids; every epoch reads the source's blocks in a permutation of its
    own, and the last epoch stops at the block that fills the source's budget,
    which is met to within one block. ``mix_order`` in [0, 1) interleaves the
    blocks of all sources: sorting by (``mix_order``, id) gives the training
    order. Documents without words are read once. Input columns with one of
    the three names are replaced.

    Only sums per source and block are joined back to the documents; no
    source is gathered in one task.
    """
    source = F.col(source_col)
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(blocks)).cast("int")
    per_block = written(docs.groupBy(source.alias("source"), block.alias("block")).agg(
        F.sum(word_count(text_col)).alias("tokens")), "source_blocks")
    sources = written(per_block.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source_tokens")
    exponent = mixing_exponent(sources, max_repeats, target_entropy)

    # Reads of a source in proportion to weight / share, scaled so the least read source is read once.
    all_tokens = sources.agg(F.sum("tokens")).first()[0] or 0
    repeats = F.pow(F.col("tokens") / F.lit(float(max(all_tokens, 1))), F.lit(exponent - 1.0))
    least = sources.filter("tokens > 0").agg(F.min(repeats)).first()[0] or 1.0
    reads = sources.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"),
                           F.when(F.col("tokens") > 0, repeats / F.lit(least)).otherwise(F.lit(1.0)).alias("reads"))

    whole = F.floor(F.col("reads") + 1e-9)
    last_epoch = Window.partitionBy("source").orderBy(F.xxhash64("block", whole, F.lit(seed)), "block")
    before = F.coalesce(F.sum("tokens").over(last_epoch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = written(per_block.join(reads, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("__mix_source"), F.col("block").alias("__mix_of_block"),
        (whole + F.when(before + F.col("tokens") / 2 <= (F.col("reads") - whole) * F.col("source_tokens"), 1)
         .otherwise(0)).cast("int").alias("__mix_epochs")), "mixing_plan")

    unit = F.pmod(F.xxhash64(source, "mix_block", "mix_epoch", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per source and block: broadcast while that is a few megabytes.
    small = plan.count() <= 200_000
    return (docs.withColumn("mix_block", block)
            .join(F.broadcast(plan) if small else plan,
                  source.eqNullSafe(F.col("__mix_source")) & (F.col("mix_block") == F.col("__mix_of_block")))
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("__mix_epochs"))))
            .withColumn("mix_order", (F.col("mix_epoch") - 1 + unit) / F.col("__mix_epochs"))
            .drop("__mix_source", "__mix_of_block", "__mix_epochs"))
