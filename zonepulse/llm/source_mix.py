"""Training shards mixed from sources in given proportions.

Every source has a weight and gets its share of the mix, up to a number of
passes over its own text; what a small source cannot fill goes to the others by
weight.  A source's documents are dealt into blocks by hash.  Whole passes take
every block, the rest takes blocks in a random order, and documents of one last
block fill what remains.

Which blocks meet in a shard is decided by a splitting tree.  Its root holds how
many blocks of each source the mix takes.  A node hands half of its blocks to
each child, and how many of these come from each source is a multivariate
hypergeometric draw, so every shard has the mix's proportions up to chance and
all quotas add up exactly.  Each source's blocks, in random order, then fill the
shards' quotas, and every shard is shuffled by itself.

Only tables with a row per block or source are sorted or joined to documents;
documents themselves are never ranked, so a source with a third of all rows is
just one with more blocks.  All choices come from hashes and a seed: reruns
agree, however the data are partitioned.

Defined results: a null text has size 0 and a null source is a source, the last
one; rows that repeat one another are taken together; sources without words have
target 0; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.tables import saved, words_in

#: Size of a block at most, on average: words and documents.
BLOCK_WORDS = 500_000
BLOCK_DOCUMENTS = 1_000
#: Words in a shard.
SHARD_WORDS = 20_000_000


def sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """One row per document: doc, source, size in words, draw (the random number behind its choices)."""
    return docs.select(
        F.col(id_col).alias("doc"),
        F.col(source_col).alias("source"),
        words_in(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
    )


def targets(sized: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """One row per source: source, number, source_size, target, blocks.

    Sources in the order of their names, null last, have the weights in turn.
    The mix is ``share`` times all words, and no source gives more than
    ``passes`` times its own.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("number"), F.lit(len(weights))))
    sources = (
        sources.withColumn("number", F.row_number().over(named) - 1)
        .withColumn("weight", weight)
        .withColumn("most", passes * F.col("source_size"))
        .withColumn("mix", share * F.sum("source_size").over(everything))
    )
    # sources by how soon they run out; level is what a unit of weight gets if all before are used up
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("mix") - full_before) / weight_left
    sources = sources.withColumn("level", level)
    lasts = F.col("level") * F.col("weight") <= F.col("most")
    level = F.min_by(F.when(lasts, F.col("level")), F.when(lasts, F.struct(F.col("most") / F.col("weight"), "number")))
    blocks = F.greatest(
        F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS), F.ceil(F.col("documents") / BLOCK_DOCUMENTS)
    )
    target = F.least("most", F.coalesce(level.over(everything) * F.col("weight"), F.col("most")))
    return sources.select("source", "number", "source_size", target.alias("target"), blocks.alias("blocks"))


def in_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (with source, draw) with their source's number, sizes and their own block."""
    numbered = sources.withColumnRenamed("source", "named")
    return rows.join(numbered, rows["source"].eqNullSafe(numbered["named"])).drop("named").withColumn(
        "block", F.pmod("draw", "blocks")
    )


def block_draws(blocked: DataFrame, seed: int) -> DataFrame:
    """Every time the mix takes a block: number, block, pass, rest.

    ``rest`` is null where the whole block is taken, else how many of its words are.
    """
    blocks = blocked.groupBy("number", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    order = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    blocks = (
        blocks.withColumn("whole", whole.cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("before", F.sum("words").over(order) - F.col("words"))
        .withColumn("rest", F.col("rest") - F.col("before"))
    )
    passes = blocks.filter("whole > 0").select(
        "number", "block", F.explode(F.sequence(F.lit(1), "whole")).alias("pass"), F.lit(None).cast("double").alias("rest")
    )
    last = blocks.filter("rest > 0 AND words > 0").select(
        "number", "block", F.lit(0).alias("pass"), F.when(F.col("rest") < F.col("words"), F.col("rest")).alias("rest")
    )
    return passes.unionByName(last)


def fill(blocked: DataFrame, draws: DataFrame) -> DataFrame:
    """Documents that fill the blocks taken in part: number, block, draw.

    In random order, each document that still fits is taken, and at the end the
    smallest one left if the block is then closer to what it should give.
    """
    partial = draws.filter("rest IS NOT NULL").select("number", "block", "rest")
    rows = blocked.join(partial, ["number", "block"]).filter("size > 0")
    rows = rows.groupBy("number", "block", "draw").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    one = rows.groupBy("number", "block").agg(
        F.array_sort(F.collect_list(F.struct("draw", "size"))).alias("rows"), F.first("rest").alias("rest")
    )
    start = F.struct(
        F.col("rest").alias("rest"), F.array().cast("array<bigint>").alias("taken"),
        F.lit(None).cast("struct<size: bigint, draw: bigint>").alias("smallest"),
    )
    taken = F.aggregate(
        "rows",
        start,
        lambda so_far, row: F.when(
            row["size"] <= so_far["rest"],
            F.struct(
                (so_far["rest"] - row["size"]).alias("rest"), F.array_append(so_far["taken"], row["draw"]).alias("taken"),
                so_far["smallest"].alias("smallest"),
            ),
        ).otherwise(
            F.struct(
                so_far["rest"].alias("rest"), so_far["taken"].alias("taken"),
                F.least(
                    so_far["smallest"], F.struct(row["size"].alias("size"), row["draw"].alias("draw"))
                ).alias("smallest"),
            )
        ),
        # one more brings an excess of its size less the rest, in place of the rest itself
        lambda end: F.when(
            end["smallest"]["size"] < 2 * end["rest"], F.array_append(end["taken"], end["smallest"]["draw"])
        ).otherwise(end["taken"]),
    )
    return one.select("number", "block", F.explode(taken).alias("draw"))


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, ten factors further up, where it is exact to rounding."""
    z = n + F.lit(11.0)
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z)
    for i in range(1, 11):
        series = series - F.log(n + F.lit(float(i)))
    return series


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` balls are marked, out of ``total`` with ``marked``; ``chance`` is uniform in [0, 1).

    The smallest count whose cumulative probability exceeds ``chance``, over the
    counts within twelve deviations of the mean, which hold all but 1e-30.
    """
    size = F.greatest(total, F.lit(1))
    mean = drawn * marked / size
    reach = 12 * F.sqrt(mean * (1 - marked / size)) + 12
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - reach)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + reach)).cast("long")

    def choose(n: Column, k: Column) -> Column:
        return log_factorial(n) - log_factorial(k) - log_factorial(n - k)

    every = choose(total, drawn)
    odds = F.transform(F.sequence(low, high), lambda k: F.exp(choose(marked, k) + choose(total - marked, drawn - k) - every))
    start = F.struct(F.lit(0.0).alias("sum"), low.alias("count"))
    return F.aggregate(
        odds,
        start,
        lambda so_far, p: F.struct(
            (so_far["sum"] + p).alias("sum"),
            F.least(high, so_far["count"] + F.when(so_far["sum"] + p <= chance, 1).otherwise(0)).alias("count"),
        ),
        lambda end: end["count"],
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Blocks of each source in each shard: shard, number, quota.

    ``quotas`` has number and quota (blocks of the source in all).  A node of the
    tree is one row with an array of its sources' quotas.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("number", F.col("quota").cast("long").alias("quota")))).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("shard"), F.lit(shards).alias("shards"), "quotas")
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x["quota"])
    while shards > 1:
        shards = (shards + 1) // 2
        left = F.ceil(F.col("shards") / 2).cast("int")
        start = F.struct(
            F.col("total").alias("total"),
            F.floor(F.col("total") * left / F.col("shards")).cast("long").alias("drawn"),
            F.array().cast("array<bigint>").alias("counts"),
        )

        def draw(so_far: Column, x: Column) -> Column:
            hashed = F.xxhash64(F.lit(seed), F.col("shard"), F.col("shards"), x["number"])
            chance = F.pmod(hashed, F.lit(1 << 52)) / float(1 << 52)
            count = hypergeometric(so_far["total"], x["quota"], so_far["drawn"], chance)
            # through an array of one, so that the count is worked out once
            return F.transform(
                F.array(count),
                lambda n: F.struct(
                    (so_far["total"] - x["quota"]).alias("total"), (so_far["drawn"] - n).alias("drawn"),
                    F.array_append(so_far["counts"], n).alias("counts"),
                ),
            )[0]

        counted = nodes.withColumn("total", total).withColumn(
            "counts", F.when(F.col("shards") > 1, F.aggregate("quotas", start, draw, lambda end: end["counts"]))
        )
        one = F.zip_with("quotas", "counts", lambda x, n: F.struct(x["number"].alias("number"), n.alias("quota")))
        other = F.zip_with(
            "quotas", "counts", lambda x, n: F.struct(x["number"].alias("number"), (x["quota"] - n).alias("quota"))
        )
        halves = F.when(
            F.col("shards") > 1,
            F.array(
                F.struct(F.col("shard"), left.alias("shards"), one.alias("quotas")),
                F.struct(
                    (F.col("shard") + left).alias("shard"), (F.col("shards") - left).alias("shards"), other.alias("quotas")
                ),
            ),
        ).otherwise(F.array(F.struct("shard", "shards", "quotas")))
        nodes = saved(counted.select(F.inline(halves)), "shard-quotas")
    return nodes.select("shard", F.inline("quotas"))


def into_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """``draws`` with the shard of each."""
    quotas = split_quotas(draws.groupBy("number").agg(F.count("*").alias("quota")), shards, seed)
    until = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    places = (
        quotas.withColumn("until", until).filter("quota > 0")
        .select("number", "shard", F.explode(F.sequence(F.col("until") - F.col("quota") + 1, "until")).alias("place"))
    )
    order = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed + 1), "number", "block", "pass"), "block", "pass")
    return draws.withColumn("place", F.row_number().over(order).cast("long")).join(places, ["number", "place"]).drop("place")


def _plan(
    sized: DataFrame, weights: Sequence[float], share: float, passes: float, seed: int, shard_words: int
) -> tuple[DataFrame, int, DataFrame, DataFrame]:
    """Sources, number of shards, draws of blocks with their shards, and documents taken from blocks drawn in part."""
    sources = saved(targets(sized, weights, share, passes), "mix-sources")
    blocked = in_blocks(sized, sources)
    draws = saved(block_draws(blocked, seed), "mix-draws")
    words = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, -int(-words // shard_words))
    placed = saved(into_shards(draws, shards, seed), "mix-shards")
    return sources, shards, placed, saved(fill(blocked, draws), "mix-fill")


def taken(
    docs: DataFrame, weights: Sequence[float], share: float, passes: float,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    seed: int = 1, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """One row per document: doc, source, size, source_size, target, taken (its words in all shards, repeats counted)."""
    sized = saved(sizes(docs, id_col, text_col, source_col, seed), "mix-sizes")
    sources, _, placed, filled = _plan(sized, weights, share, passes, seed, shard_words)
    whole = placed.filter("rest IS NULL").groupBy("number", "block").agg(F.count("*").alias("times"))
    times = F.coalesce("times", F.lit(0)) + F.when(F.col("filled"), 1).otherwise(0)
    return (
        in_blocks(sized, sources)
        .join(whole, ["number", "block"], "left")
        .join(filled.withColumn("filled", F.lit(True)), ["number", "block", "draw"], "left")
        .select("doc", "source", "size", "source_size", "target", (F.col("size") * times).alias("taken"))
    )


def mix(
    docs: DataFrame, weights: Sequence[float], share: float, passes: float,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    seed: int = 1, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """The mix itself: the columns of ``docs``, once for each time a document is taken, shard by shard.

    Columns ``mix_shard`` and ``mix_place`` (random order within the shard) come
    last and replace columns of these names.  Each shard is one partition.
    """
    sized = saved(sizes(docs, id_col, text_col, source_col, seed), "mix-sizes")
    sources, shards, placed, filled = _plan(sized, weights, share, passes, seed, shard_words)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), id_col, text_col).alias("draw")
    )
    rows = in_blocks(rows, sources).join(placed, ["number", "block"]).join(
        filled.withColumn("filled", F.lit(True)), ["number", "block", "draw"], "left"
    )
    place = F.xxhash64(F.lit(seed), "draw", "pass")
    return (
        rows.filter("rest IS NULL OR filled")
        .select("row", F.col("shard").alias("mix_shard"), place.alias("mix_place"))
        .repartitionById(shards, F.col("mix_shard").cast("int"))
        .sortWithinPartitions("mix_shard", "mix_place")
        .select(*(f"row.`{c}`" for c in docs.columns if c not in ("mix_shard", "mix_place")), "mix_shard", "mix_place")
    )
