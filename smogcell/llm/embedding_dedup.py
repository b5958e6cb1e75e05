"""Near-duplicate vectors by cosine similarity, screened with 8-bit products.

Each vector is scaled to length 1 and rounded to whole multiples of its largest component
over 127. Rounding moves a vector by a distance that is measured and kept with it, so the
product of two rounded vectors bounds the true cosine from both sides. Only pairs whose bounds
leave open whether they reach the threshold are computed again from the original components,
in double precision.

Vectors are compared in tiles: those of one label are dealt into blocks and every pair of
blocks is one task. It gets the 8-bit codes; full vectors follow only where pairs are left
open. Equal vectors are one vector with a count. A tile returns for each of its vectors how
many it links with and one link that connects it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.llm.components import connected_components, local_components
from smogcell.llm.hashing import sorted_groups
from smogcell.session import cut_lineage, table_path

#: Vectors per block; a tile compares two blocks, some rows at a time.
BLOCK_VECTORS, ROWS_AT_ONCE = 2048, 256


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit integers, the step of each row, and a bound on how far rounding moved it."""
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1) + 1e-9


def _lengths_differ(vectors: pa.Array) -> bool:
    lengths = vectors.value_lengths()
    return len(lengths) > 0 and pc.min(lengths) != pc.max(lengths)


def cosine_range(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds on the cosines of all pairs of rows from two quantised tiles.

    With unit vectors x = p + d and y = q + e, where p and q are the rounded ones, x.y differs
    from p.q by at most |d| |q| + |e| |p| + |d| |e|, and |p| is at most 1 + |d|. The products are
    sums of integers below 2^24 for each 1,024 dimensions, so single precision is exact.
    """
    (codes, step, error), (others, other_step, other_error) = a, b
    product = np.zeros((len(codes), len(others)))
    for low in range(0, codes.shape[1], 1024):
        product += codes[:, low : low + 1024].astype(np.float32) @ others[:, low : low + 1024].astype(np.float32).T
    product *= np.outer(step, other_step)
    apart = np.outer(error, 1 + other_error) + np.outer(1 + error, other_error) + np.outer(error, other_error)
    return product - apart, product + apart


def _pairs(tile: pa.Table, threshold: float, settled: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of a tile that surely link, or else of those that their codes leave open; each in both directions."""
    codes = np.frombuffer(b"".join(tile.column("codes").to_pylist()), np.int8).reshape(tile.num_rows, -1)
    step, error, second, inner = (tile.column(c).to_numpy() for c in ("step", "error", "second", "inner"))
    left, right = (np.arange(len(codes)),) * 2 if inner[0] else (np.flatnonzero(~second), np.flatnonzero(second))
    found = [(left[:0], left[:0])]
    for low in range(0, len(left), ROWS_AT_ONCE):
        rows = left[low : low + ROWS_AT_ONCE]
        least, most = cosine_range((codes[rows], step[rows], error[rows]), (codes[right], step[right], error[right]))
        i, j = np.nonzero(least >= threshold if settled else (least < threshold) & (most >= threshold))
        found.append((rows[i], right[j]))
    i, j = (np.concatenate(x) for x in zip(*found, strict=True))
    return (i[i != j], j[i != j]) if inner[0] else (np.r_[i, j], np.r_[j, i])


def _linked(tile: pa.Table, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Per vector with links how many it has, and one that connects it with the first it reaches."""
    ids, copies = tile.column("first").to_numpy(), tile.column("copies").to_numpy()
    links, roots = np.bincount(i, copies[j], len(ids)).astype(np.int64), local_components(len(ids), i, j)
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, ids[roots])], ["first", "links", "root"])


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, vector: str = "embedding", vec_id: str = "vec_id",
                    label: str = "label") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link if their labels are equal and their cosine is at least ``threshold``,
    which lies above 0. ``n_links`` counts the other vectors that a vector links with,
    ``component_id`` is the smallest id that links reach, and ``kept`` says that it is the
    vector's own. Vectors that are null, empty, zero or hold a null, infinite or NaN
    component link with nothing, nor do those with a null label or of different lengths.
    Rows that repeat an id are vectors of their own; rows without an id are left out.
    """
    values = F.col(f"`{vector}`").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"),
                          F.when(F.coalesce(sound, F.lit(False)), values).alias("v")).where("id is not null")
    usable = rows.where("v is not null and label is not null")
    distinct = cut_lineage(usable.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                           .withColumns({"group": F.xxhash64("label", F.size("v")), "key": F.xxhash64("label", "v")}))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 1) for i in range(batch.num_rows)) if _lengths_differ(batch.column("v")) else (batch,):
                if rows.num_rows:
                    data = rows.column("v").flatten().to_numpy().reshape(rows.num_rows, -1)
                    codes, step, error = quantised(data / np.linalg.norm(data, axis=1)[:, None])
                    yield pa.RecordBatch.from_arrays([*rows.columns[:4], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(step), pa.array(error)],
                                                     ["group", "key", "first", "copies", "codes", "step", "error"])

    coded = cut_lineage(distinct.select("group", "key", "first", "copies", "v").mapInArrow(
        code, "group long, key long, first long, copies long, codes binary, step double, error double"))
    blocks = coded.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    dealt = (coded.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    tiles = dealt.select(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
                         (F.col("block") > F.col("other")).alias("second"), (F.col("block") == F.col("other")).alias("inner"),
                         "key", "first", "copies", "codes", "step", "error")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in sorted_groups(batches):
            sure = _linked(tile, *_pairs(tile, threshold, True))
            if sure.num_rows:
                yield pa.RecordBatch.from_arrays([*sure.columns, pa.nulls(sure.num_rows, kind)], [*sure.schema.names, "open"])
            left_open = np.unique(_pairs(tile, threshold, False)[0])
            if len(left_open):
                rows = pa.StructArray.from_arrays([c.combine_chunks() for c in tile.select(kind.names).take(pa.array(left_open)).columns], kind.names)
                nothing = pa.nulls(len(left_open), pa.int64())
                yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, rows], ["first", "links", "root", "open"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in sorted_groups(batches):
            i, j = _pairs(tile, threshold, False)
            data = np.concatenate([c.flatten().to_numpy() for c in tile.column("v").chunks]).reshape(tile.num_rows, -1)
            norms, links = np.linalg.norm(data, axis=1), np.empty(len(i), bool)
            for low in range(0, len(i), 1 << 16):
                s, t = i[low : low + (1 << 16)], j[low : low + (1 << 16)]
                links[low : low + (1 << 16)] = np.einsum("ij,ij->i", data[s], data[t]) / (norms[s] * norms[t]) >= threshold
            yield _linked(tile, i[links], j[links])

    kind = pa.struct([("tile", pa.int64()), ("second", pa.bool_()), ("inner", pa.bool_()), ("key", pa.int64())])
    link = "first long, links long, root long"
    screened = cut_lineage(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        screen, f"{link}, open struct<tile:long,second:boolean,inner:boolean,key:long>"))
    # Full vectors travel only to tiles in which the codes leave one of their pairs open.
    unsure = (screened.where("open is not null").select("open.*").join(coded.drop("group"), "key").join(distinct.select("key", "v"), "key")
              .select("tile", "second", "inner", "first", "copies", "codes", "step", "error", "v"))
    found = cut_lineage(screened.where("open is null").select("first", "links", "root").union(
        unsure.repartition("tile").sortWithinPartitions("tile").mapInArrow(settle, link)))
    totals = found.groupBy("first").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("first", "root")).withColumnRenamed("node", "first")
    groups = (distinct.select("label", "v", "first", "copies").join(totals, "first", "left").join(components, "first", "left"))
    component = F.coalesce("component", "first", "id")
    return rows.join(groups, ["label", "v"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all vectors of equal label with a cosine of 0.93 or more."""
    return similar_vectors(spark.read.parquet(table_path(folder, "embeddings")))
