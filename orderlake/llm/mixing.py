"""Mixing the sources of a corpus to target weights, in shards of equal size.

The words of a source form one long run: its documents in a random but repeatable
order, and after the last one the first again. What the mix takes is the start of
that run, so a source meets its target to the word, documents are taken as a whole
but for one at the end, and none is used twice before all are used once.

The run is cut into blocks, and the blocks are dealt to the output shards without
moving any text. A tree splits the numbers of blocks: at each node, half of the
shards get a random draw from what is there (a multivariate hypergeometric draw,
as if all blocks had been shuffled and cut in the middle), and the rest goes to the
other half. At the leaves every shard knows which blocks of which source are its
own. They are shuffled inside the shard alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import saved

WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, and blocks of a shard.
BLOCK, SHARD = 512, 2048
#: Documents of a source whose places in its run are added up in one task.
BUCKET = 20_000


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words to take of each.

    The targets follow the weights, which repeat in the order of the source names
    (nulls last), and add up to ``share`` of all words. No target exceeds ``most``
    times its source; what is cut off there goes to the others by weight.
    """
    named = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (named % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("number", named).withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap by weight. Each is measured by
    # the words per weight that are left once those before it are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everyone)
    target = F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap")))
    return levels.select("number", "source", "source_size", target.alias("target"))


def drawn(chance: Column, total: Column, wanted: Column, draws: Column) -> Column:
    """How many of ``wanted`` among ``total`` items come up in ``draws`` draws
    without putting back: the value at ``chance`` (0 to 1) of that distribution.

    The chances are summed over ten standard deviations to either side of the mean;
    what lies beyond is smaller than a double can tell from zero."""
    mean = draws * wanted / total
    spread = 10 * F.sqrt(mean * (1 - wanted / total) * (total - draws) / F.greatest(total - 1, F.lit(1))) + 10
    low = F.greatest(F.lit(0), draws - total + wanted, F.floor(mean - spread)).cast("bigint")
    high = F.least(draws, wanted, F.ceil(mean + spread)).cast("bigint")

    def next_weight(weight: Column, k: Column) -> Column:
        return weight * (wanted - k) * (draws - k) / ((k + 1) * (total - wanted - draws + k + 1))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
    whole = F.aggregate(
        F.sequence(low, high), start, lambda s, k: F.struct(next_weight(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")), lambda s: s["sum"]
    )
    search = F.struct(F.lit(1.0).alias("weight"), (chance * whole).alias("left"), low.alias("at"))
    return F.aggregate(
        F.sequence(low, high),
        search,
        lambda s, k: F.struct(
            next_weight(s["weight"], k).alias("weight"),
            (s["left"] - s["weight"]).alias("left"),
            F.when(s["left"] > 0, k).otherwise(s["at"]).alias("at"),
        ),
        lambda s: s["at"],
    )


def _split(seed: int) -> Column:
    """Blocks of each source that the first half of a node's shards draws."""

    def draw(state: Column, x: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), "low", "high", F.size(state["taken"])), F.lit(1 << 53)) / F.lit(float(1 << 53))
        got = F.when((state["draws"] == 0) | (x == 0), F.lit(0)).otherwise(drawn(chance, state["total"], x, state["draws"])).cast("bigint")
        return F.struct(
            (state["total"] - x).alias("total"), (state["draws"] - got).alias("draws"), F.concat(state["taken"], F.array(got)).alias("taken")
        )

    total = F.aggregate("blocks", F.lit(0).cast("bigint"), lambda a, x: a + x)
    draws = _first_block(F.col("middle")) - _first_block(F.col("low"))
    start = F.struct(total.alias("total"), draws.alias("draws"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate("blocks", start, draw, lambda s: s["taken"])


def _first_block(shard: Column) -> Column:
    """Blocks that all shards before ``shard`` hold together."""
    return F.floor(shard * F.col("all") / F.col("shards")).cast("bigint")


def split_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """The blocks of every shard: (shard, number, first, blocks), for sources of
    ``quotas`` (number, blocks). ``first`` counts the source's blocks from 0.

    One row holds a node of the tree with an entry per source."""
    listed = F.array_sort(F.collect_list(F.struct("number", "blocks")))
    node = quotas.agg(listed.alias("x"), F.sum("blocks").alias("all")).select(
        F.lit(0).cast("bigint").alias("low"), F.lit(shards).cast("bigint").alias("high"), F.lit(shards).alias("shards"), "all",
        F.col("x.number").alias("numbers"), F.col("x.blocks").alias("blocks"), F.transform("x", lambda _: F.lit(0).cast("bigint")).alias("first"),
    )
    for _ in range((shards - 1).bit_length()):
        parted = node.withColumn("middle", F.floor((F.col("low") + F.col("high") + 1) / 2).cast("bigint")).withColumn("taken", _split(seed))
        left = F.struct("low", F.col("middle").alias("high"), F.col("taken").alias("blocks"), "first")
        right = F.struct(
            F.col("middle").alias("low"), "high",
            F.zip_with("blocks", "taken", lambda b, t: b - t).alias("blocks"), F.zip_with("first", "taken", lambda f, t: f + t).alias("first"),
        )
        halves = parted.select("shards", "all", "numbers", F.explode(F.array(left, right)).alias("half"))
        node = halves.select("shards", "all", "numbers", "half.*").where("low < high")
    part = F.explode(F.arrays_zip("numbers", "blocks", "first")).alias("part")
    return node.select(F.col("low").alias("shard"), part).select("shard", F.col("part.numbers").alias("number"), "part.first", "part.blocks").where("blocks > 0")


def mixed_parts(
    df: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: int = 2, seed: int = 17,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The documents of a mix, and the parts of them that each shard holds.

    The first table has a row per row of ``df``: ``row`` (its number in the second),
    ``id``, ``size`` in words, ``source``, ``source_size`` and ``target``. The second
    has ``shard``, ``place`` (sorting by it shuffles the shard), ``row``, ``first``
    (the part's first word in the document, from 0) and ``words``.

    Null and empty texts have no words and are never taken. A null source is a
    source like any other and comes last. Repeated rows are documents of their own.
    The same rows and seed give the same mix. An empty table gives an empty mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = df.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "mixed-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = saved(sources, "mixed-sources")
    biggest = sources.agg(F.max("rows")).first()[0] or 0
    targets = source_targets(sources.drop("rows"), weights, share, most).withColumn("words", F.round("target").cast("bigint"))
    targets = saved(targets.withColumn("blocks", F.ceil(F.col("words") / BLOCK).cast("bigint")), "mixed-targets")
    shards = max(1, -(-(targets.agg(F.sum("blocks")).first()[0] or 0) // SHARD))
    dealt = saved(split_blocks(targets.select("number", "blocks"), shards, seed), "mixed-shards")

    # Where each document starts in the run of its source: words before it in its
    # bucket, and words of the buckets before.
    buckets = -(-biggest // BUCKET) or 1
    order = F.xxhash64(F.lit(seed), "id", "size")
    held = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(rows["*"], "number", "source_size", "target", "words")
    put = held.where("size > 0").select("row", "size", "number", "source_size", "words", order.alias("order"), F.pmod(F.xxhash64("order"), F.lit(buckets)).alias("bucket"))
    inside = Window.partitionBy("number", "bucket").orderBy("order", "row")
    begun = put.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = put.groupBy("number", "bucket").agg(F.sum("size").alias("held")).select("number", "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    begun = begun.join(offsets, ["number", "bucket"]).withColumn("start", F.col("start") + F.col("offset"))

    # The run goes around up to ``most`` times. Documents and shards meet in cells
    # of about a shard's share of the source.
    again = F.explode(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda i: F.col("start") + i * F.col("source_size"))).alias("begin")
    taken = begun.select("number", "row", "size", "words", again).where("begin < words").withColumn("end", F.least(F.col("begin") + F.col("size"), "words"))
    cell = (F.ceil(F.col("words") / (BLOCK * shards)) * BLOCK).cast("bigint")
    taken = taken.withColumn("wide", cell).withColumn("cell", F.explode(_cells("begin", "end")))
    ranges = dealt.join(targets.select("number", "words"), "number").select(
        "number", "shard", (F.col("first") * BLOCK).alias("from"), F.least((F.col("first") + F.col("blocks")) * BLOCK, "words").alias("to"), cell.alias("wide")
    )
    ranges = ranges.select("number", "shard", "from", "to", F.explode(_cells("from", "to")).alias("cell"))
    met = taken.join(ranges, ["number", "cell"]).where("begin < to and from < end")
    left, right = F.greatest("begin", "from"), F.least("end", "to")
    met = met.where(F.floor(left / F.col("wide")) == F.col("cell"))
    parts = met.select("shard", F.xxhash64(F.lit(seed), "number", left).alias("place"), "row", (left - F.col("begin")).alias("first"), (right - left).alias("words"))
    return held.select("row", "id", "size", "source", "source_size", "target"), parts


def _cells(low: str, high: str) -> Column:
    """Cells that the words from ``low`` to ``high`` touch."""
    return F.sequence(F.floor(F.col(low) / F.col("wide")), F.floor((F.col(high) - 1) / F.col("wide")))


def taken_words(df: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``id_col``, ``size``, ``source_size``, ``target`` and ``taken`` (words the mix
    takes, repeats counted) of every row of ``df``."""
    documents, parts = mixed_parts(df, id_col=id_col, **options)
    none = documents.withColumn("words", F.lit(0).cast("bigint"))
    columns = ["id", "size", "source_size", "target"]
    both = none.select("row", *columns, "words").unionByName(parts.select("row", "words"), allowMissingColumns=True)
    summed = both.groupBy("row").agg(*[F.max(c).alias(c) for c in columns], F.sum("words").alias("taken"))
    return summed.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_texts(df: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: ``shard``, ``place``, ``id_col`` and ``text`` of every part, its
    words joined by one space. A shard lies in one partition, in shuffled order.

    Rows with the same id, source and number of words count as copies of one text."""
    documents, parts = mixed_parts(df, id_col=id_col, source_col=source_col, text_col=text_col, **options)
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0))
    texts = df.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), words.alias("all_words"))
    texts = texts.withColumn("size", F.size("all_words").cast("bigint")).dropDuplicates(["id", "source", "size"])
    placed = parts.join(documents.select("row", "id", "source", "size"), "row").alias("p")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("id", "source", "size")]
    text = F.array_join(F.slice("all_words", F.col("first").cast("int") + 1, F.col("words").cast("int")), " ")
    found = placed.join(texts.alias("t"), same).select("shard", "place", F.col("p.id").alias(id_col), "first", text.alias("text"))
    return found.repartition("shard").sortWithinPartitions("shard", "place", "first").drop("first")
