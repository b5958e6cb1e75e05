"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of equally
many words. The mix is a sequence of slots, one block each. Slot i belongs to the
source whose share of the unit interval holds the fractional part of i times the golden
ratio, so every stretch of the mix, however short, has nearly the right proportions.
The slots of a source are ranked, and rank r takes the source's block r, starting over
when all blocks were taken. The last slot of a source is cut where its target is met.

Running totals and ranks are summed over small ranges first and within each range
afterwards, so a source that holds a third of everything is still spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcell.llm.hashing import word_counts
from smogcell.session import cut_lineage, table_path

GOLDEN = 0.6180339887498949
#: Cells of the unit interval by which slots find their source.
CELLS = 1 << 12
#: A source's documents are shuffled into so many ranges at least, and more if a range would hold too many words.
RANGES, RANGE_WORDS = 1 << 10, 1 << 26
SLOT_RANGE = 1 << 16


def measured(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``doc``, ``source`` and ``size``, the number of words in each text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(word_counts(batch.column(2)))],
                                             ["doc", "source", "size"])

    return (docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{source}`").cast("string"), F.col(f"`{text}`"))
            .mapInArrow(count, "doc long, source string, size long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """How many words each source gives: columns ``place``, ``source``, ``source_size``, ``target``.

    Sources take the weights in turn, in code point order with null last, and share as
    many words as there are. None gives more than ``most_passes`` times what it has;
    what it cannot give goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("place", F.row_number().over(in_order))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("place") - 1, F.lit(len(weights)))))
    sources = sources.withColumn("most", most_passes * F.col("source_size"))
    # Sources that run dry first come first; the level that all others reach is the highest met on the way.
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, rest = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("place", "source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _slots(targets: DataFrame, words: int, block: int) -> DataFrame:
    """``place``, ``rank`` and ``position``: the schedule, each source as often as its target needs."""
    spark = targets.sparkSession
    so_far = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("target") / F.sum("target").over(Window.partitionBy(F.lit(0)))
    parts = (targets.withColumn("share", share).withColumn("high", F.sum("share").over(so_far))
             .withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("place"))).where("share > 0"))
    cells = parts.select("place", "low", "high", F.explode(F.expr(
        f"sequence(cast(low * {CELLS} as int), least(cast(high * {CELLS} as int), {CELLS - 1}))")).alias("cell"))
    points = spark.range(-(-words // block)).withColumn("x", F.expr(f"id * {GOLDEN}D - floor(id * {GOLDEN}D)"))
    drawn = (points.withColumn("cell", F.expr(f"cast(x * {CELLS} as int)")).join(cells, "cell").where("low <= x and x < high")
             .select("place", "id", F.expr(f"id div {SLOT_RANGE}").alias("part")))
    counts = drawn.groupBy("place", "part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("place").orderBy("part")) - F.col("n")
    ranked = (drawn.join(counts.select("place", "part", earlier.alias("earlier")), ["place", "part"])
              .select("place", (F.col("earlier") + F.row_number().over(Window.partitionBy("place", "part").orderBy("id")) - 1)
                      .alias("rank"), F.col("id").alias("position")))
    # A source may fall a few slots short of its target; these close the mix.
    drawn_slots = counts.groupBy("place").agg(F.sum("n").alias("drawn"))
    needed = f"""2 + round(target) div source_size * ((source_size + {block - 1}) div {block})
        + round(target) % source_size div {block}""".replace("round(target)", "cast(round(target) as long)")
    closing = (targets.where("source_size > 0").join(drawn_slots, "place", "left").select("place", F.coalesce("drawn", F.lit(0)).alias("drawn"), F.expr(needed).alias("needed"))
               .where("drawn < needed").select("place", F.explode(F.expr("sequence(drawn, needed - 1)")).alias("rank"), F.lit(-(-words // block)).cast("long").alias("position")))
    return ranked.union(closing)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_passes: int = 3, block_words: int = 256,
                seed: int = 1, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """What the mix takes of each document: one row per document.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (of the source, see
    `source_targets`), ``taken`` (words that the mix takes of the document, repeats
    counted) and ``first_slot`` (where in the mix it first appears; null if it does not).
    The same input, weights and seed give the same mix, however the rows are dealt.

    A null text has size 0, as has an empty one, and the mix takes nothing of it. A null
    source is a source of its own. Rows that repeat an id, or have none, count on their own.
    """
    sizes = cut_lineage(measured(docs, text, doc_id, source).withColumn("row", F.monotonically_increasing_id()))
    targets = cut_lineage(source_targets(sizes, weights, most_passes))
    words = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    rows = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
            .select("row", "doc", "size", "place", "source_size", "target", F.xxhash64(F.lit(seed), "doc", "size").alias("order"))
            .withColumn("range", F.pmod("order", F.lit(max(RANGES, words // RANGE_WORDS)))))
    ranges = rows.groupBy("place", "range").agg(F.sum("size").alias("n"))
    before = ranges.select("place", "range", (F.sum("n").over(Window.partitionBy("place").orderBy("range")) - F.col("n")).alias("before"))
    within = Window.partitionBy("place", "range").orderBy("order", "doc", "row")
    placed = (rows.join(before, ["place", "range"])
              .withColumn("start", F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    pieces = placed.withColumn("block", F.explode_outer(F.expr(
        f"if(size > 0, sequence(start div {block_words}, (start + size - 1) div {block_words}), null)")))
    # A slot ends with its block, with its source, or where the source's target is met.
    slots = (_slots(targets, words, block_words).join(targets.select("place", "source_size", "target"), "place")
             .withColumn("blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}"))
             .select("place", F.expr("rank % blocks").alias("block"), "position", F.expr(
                 f"cast(round(target) as long) - (rank div blocks) * source_size - (rank % blocks) * {block_words}").alias("left"))
             .where("left > 0").groupBy("place", "block")
             .agg(F.collect_list(F.least("left", F.lit(block_words).cast("long"))).alias("lengths"), F.min("position").alias("position")))
    taken = F.expr(f"""aggregate(lengths, 0L, (sum, length) -> sum + greatest(0L,
        least(start + size, block * {block_words} + length) - greatest(start, block * {block_words})))""")
    return (pieces.join(slots, ["place", "block"], "left").withColumn("taken", F.coalesce(taken, F.lit(0)))
            .groupBy("row", "doc", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"), F.min(F.when(F.col("taken") > 0, F.col("position"))).alias("first_slot"))
            .select(F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken", "first_slot"))


def repeat_to_mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, rounded to whole documents.

    Rows that share an id share what the mix takes of them; rows without an id stay once.
    """
    mix = (mix_sources(docs, text=text, doc_id=doc_id, source=source, **options).where("doc_id is not null").groupBy("doc_id")
           .agg(F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("times"))
           .select(F.col("doc_id").alias("mixed"), "times"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{doc_id}`").cast("long").alias("id"))
    return (rows.join(mix, F.col("id") == F.col("mixed"), "left")
            .select(F.explode(F.array_repeat("row", F.coalesce("times", F.lit(1)))).alias("row")).select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weights 1, 2 and 3 takes of each document."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents")))
