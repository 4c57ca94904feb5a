"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of a source are dealt into blocks by a hash and the blocks put in
a pseudo-random order. A source is taken in full as often as its target
allows, then once more up to the document where the target is reached. That one is
taken or left out, whichever ends nearer the target; texts are never cut. Every
(pass, block) pair that is taken is one unit.

Which units go to which output shard is decided without looking at documents.
The root of a binary tree holds the number of units of each source; at
each node half of the units move left, drawn without replacement, so the
counts per source on the left follow the multivariate hypergeometric law and
the quotas of all shards add up exactly. Each shard then takes the next units
of each source's random order: disjoint blocks, in the drawn numbers. Rows carry
a sort key that shuffles a shard locally.

There are at most ``MAX_BLOCKS`` blocks plus one per source, whatever the corpus
size, so the block tables stay small. Everything is built from SQL expressions,
and the draws are hashes of ``seed``, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import fresh_name, read_table, stored, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_DOCS = 250
MAX_BLOCKS = 65_536
SHARD_LEVELS = 4


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its size and the words the mix should take from it.

    Sources in code point order (null last) weigh ``weights``, repeating. They
    share the corpus's total size by weight; a source's target stops at
    ``max_repeats`` times its size and the excess is shared again by weight.
    Filling the sources with the smallest room per weight first gives that
    fixed point directly.
    """
    total = Window.partitionBy()
    per_source = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
                  .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                  .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
                  .withColumn("room", F.col("source_size") * max_repeats))
    order = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(total) - F.coalesce(F.sum("room").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    return (per_source.withColumn("level", level)
            .withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
            .withColumn("fill", F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "source_no", "level")))
                        .over(total)["level"])
            .select("source_no", "source", "docs", "source_size",
                    F.when(F.col("full"), F.col("room")).otherwise(F.col("fill") * F.col("weight"))
                    .cast("double").alias("target")))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def _draw_left(counts: Column, node: Column, seed: int) -> Column:
    """How many units of each source move to a node's left half, which takes half of all units.

    Units are visited one by one; each moves left with probability (places
    left) / (units left), which is exactly drawing without replacement.
    """
    n = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    start = F.struct(n.alias("units"), F.floor(n / 2).alias("places"), F.array().cast("array<bigint>").alias("drawn"))

    def one_source(acc: Column, count: Column) -> Column:
        inner = F.struct(acc["units"].alias("units"), acc["places"].alias("places"))

        def one_unit(state: Column, _: Column) -> Column:
            taken = _uniform(F.lit(seed), node, state["units"]) * state["units"] < state["places"]
            return F.struct((state["units"] - 1).alias("units"),
                            (state["places"] - taken.cast("long")).alias("places"))

        units = F.when(count > 0, F.sequence(F.lit(1).cast("long"), count)).otherwise(F.array().cast("array<bigint>"))
        end = F.aggregate(units, inner, one_unit)
        return F.struct(end["units"].alias("units"), end["places"].alias("places"),
                        F.concat(acc["drawn"], F.array(acc["places"] - end["places"])).alias("drawn"))

    return F.aggregate(counts, start, one_source)["drawn"]


def shard_quotas(units: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the units per source (``source_no``, ``units``) to ``2**levels`` shards: ``shard``, ``source_no``, ``quota``."""
    listed = F.array_sort(F.collect_list(F.struct("source_no", "units")))
    nodes = units.agg(listed.alias("all")).select(
        F.lit(1).alias("node"), F.col("all.source_no").alias("sources"), F.col("all.units").alias("counts"))
    for _ in range(levels):
        nodes = nodes.withColumn("left", _draw_left(F.col("counts"), F.col("node"), seed))
        right = F.zip_with("counts", "left", lambda a, b: a - b)
        nodes = (nodes.select("sources", F.explode(F.array(
                    F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("counts")),
                    F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("counts")))).alias("half"))
                 .select("half.node", "sources", "half.counts"))
    return (nodes.select((F.col("node") - (1 << levels)).alias("shard"),
                         F.explode(F.arrays_zip("sources", "counts")).alias("q"))
            .select("shard", F.col("q.sources").alias("source_no"), F.col("q.counts").alias("quota")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                shard_levels: int = SHARD_LEVELS, block_docs: int = BLOCK_DOCS, seed: int = 1) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``) with the copies the mix takes of it.

    Returns ``doc_id``, ``size`` (words in the text), ``source_size``,
    ``target`` (of its source) and ``copies``: an array of ``shard`` and
    ``sort_key`` (the order within the shard). A source's copies miss its target
    by half a document at most.

    A null text has size 0 and is never taken; null sources form one source of
    their own. Repeated rows are separate documents. An empty table gives no
    rows; other columns are ignored.
    """
    words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "document-sizes")
    n_docs = sized.count()
    per_block = max(block_docs, n_docs // MAX_BLOCKS + 1)
    targets = stored(
        source_targets(sized, weights, max_repeats)
        .withColumn("blocks", F.ceil(F.col("docs") / per_block))
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("goal") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("goal") - F.col("passes") * F.col("source_size")), "source-targets")

    s, t = sized.alias("s"), targets.alias("t")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = stored(
        s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "size", "source_no", "source_size", "target", "passes", "rest", key.alias("key"),
                F.pmod(F.xxhash64(key), F.col("blocks")).alias("block")), "placed-documents")

    # A block's place in its source's random order, and the words before it.
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = (placed.groupBy("source_no", "block")
              .agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("words").over(order) - F.col("words"))
              .withColumn("takes", F.col("passes") + (F.col("before") < F.col("rest")).cast("long"))
              .withColumn("units_before", F.sum("takes").over(order) - F.col("takes")))
    blocks = stored(blocks, "mix-blocks")

    quotas = shard_quotas(blocks.groupBy("source_no").agg(F.sum("takes").alias("units")), shard_levels, seed)
    by_shard = Window.partitionBy("source_no").orderBy("shard")
    places = (quotas.withColumn("end", F.sum("quota").over(by_shard)).where("quota > 0")
              .select("source_no", "shard",
                      F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("unit")))
    units = (blocks.where("takes > 0")
             .select("source_no", "block", "units_before",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("takes") - 1)).alias("pass"))
             .withColumn("unit", F.col("units_before") + F.col("pass"))
             .join(places, ["source_no", "unit"])
             .groupBy("source_no", "block")
             .agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("units")))
    plan = stored(blocks.select("source_no", "block", "before").join(units, ["source_no", "block"], "left"), "mix-plan")

    # At most MAX_BLOCKS rows and one per source, so every task can hold the plan.
    inside = Window.partitionBy("source_no", "block").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    # The document at which the target is reached is taken if at least half of it lies before the target.
    last = F.col("start") + F.col("size") / 2 <= F.col("rest")
    taken = F.filter("units", lambda u: (F.col("size") > 0) & ((u["pass"] < F.col("passes")) | last))
    copies = F.transform(taken, lambda u: F.struct(
        u["shard"].alias("shard"), F.xxhash64(F.lit(seed), F.col("key"), u["pass"]).alias("sort_key")))
    return (placed.join(F.broadcast(plan), ["source_no", "block"])
            .withColumn("start", start)
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(copies, F.array().cast("array<struct<shard:int,sort_key:bigint>>")).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, with the columns of ``docs``.

    A document is repeated as often as it is taken, always with its whole text.
    Options are those of :func:`mix_sources`; ``doc_id`` must be unique here.
    """
    doc = fresh_name(docs, "_mix_doc")
    taken = (mix_sources(docs, **options).select(F.col("doc_id").alias(doc), F.explode("copies").alias("_copy"))
             .select(doc))
    return docs.join(taken, docs["doc_id"] == taken[doc]).select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the production mix takes from each document of ``documents``."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"),
                      F.transform("copies", lambda c: c["shard"]).alias("shards"))
