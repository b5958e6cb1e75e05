"""Remove passages that an earlier document already holds.

A window is ``width`` consecutive words of one document. Every window gets a
Rabin-Karp hash; a window whose words also stand in a document with a smaller
``doc_id`` is repeated, and every word that a repeated window covers goes.
Overlapping and adjoining windows merge into maximal removal intervals.

Windows are counted without one shuffled row each. Neighbouring windows mostly
share their *minimiser*, the smallest hash of the short word runs inside them, and
equal windows always do. So a document ships one row per stretch of windows with
one minimiser, with 48 bits of each window's hash packed into it; rows are dealt by
minimiser, those whose minimiser is in one document only drop out, and the rest are
unpacked and compared. Two windows count as equal if the 64-bit minimiser and the
48 bits both agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql import types as T

from smogcell.llm.hashing import BASE, Words, mix, rolling, word_blocks
from smogcell.session import table_path

HASH_BYTES = 6
#: Words in the short runs from which a window's minimiser is taken, at most half a window.
RUN_WORDS = 20
#: Bytes of text that are compared with each other before anything is shuffled.
LOCAL_BYTES = 1 << 21
RESULT_COLUMNS = ("n_words", "n_removed", "removed", "kept_sha256")
ADDED = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("removed", pa.list_(pa.struct([("first", pa.int32()), ("count", pa.int32())]))),
                   ("kept_sha256", pa.string())])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if width > done else x


def _stretches(words: Words, ids: np.ndarray, versions: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per stretch of windows: repeats found right here, or hashes to compare elsewhere."""
    run = min(RUN_WORDS, max(1, width // 2))
    hashes = mix(rolling(words.hashes, width))
    keys = _sliding_min(mix(rolling(words.hashes, run)), width - run + 1)
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = words.bounds[:-1][row] + first
    hashes, keys, owner = hashes[at], keys[at], ids[row]
    order = np.argsort(hashes)
    new = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0]) if len(order) else order
    known = np.empty(len(order), bool)
    least = np.minimum.reduceat(owner[order], new) if len(order) else owner
    known[order] = owner[order] > np.repeat(least, np.diff(np.r_[new, len(order)]))
    starts = np.ones(len(row), bool)
    starts[1:] = (row[1:] != row[:-1]) | (known[1:] != known[:-1]) | (~known[1:] & (keys[1:] != keys[:-1]))
    starts = np.flatnonzero(starts)
    count = np.diff(np.r_[starts, len(row)]).astype(np.int32)
    known_start = known[starts]
    packed = hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES][~known]
    ends = np.r_[0, np.cumsum(np.where(known_start, 0, count) * HASH_BYTES)].astype(np.int32)
    # Repeats found here need no partner, so each gets a key of its own: a passage that many documents share stays spread out.
    alone = mix(owner[starts].astype(np.uint64) * BASE + first[starts].astype(np.uint64))
    key = np.where(known_start, alone, keys[starts]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(owner[starts]), pa.array(versions[row[starts]]),
         pa.array(first[starts].astype(np.int32)), pa.array(count), pa.array(known_start),
         pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(packed.tobytes())])],
        ["key", "id", "version", "first", "count", "known", "hashes"])


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Per document with repeated windows: ``id``, ``version`` and the stretches of such windows.

    ``docs`` has ``id``, ``version`` (tells rows of one id with different texts apart) and
    ``text``; rows with a null id or text take no part. Stretches come unmerged.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for words in word_blocks(batch.column(2), block_bytes=LOCAL_BYTES):
                if (np.diff(words.bounds) >= width).any():
                    yield _stretches(words, ids[words.first : words.last], versions[words.first : words.last], width)

    rows = (docs.where("id is not null and text is not null").select("id", "version", "text").mapInArrow(
        stretches, "key long, id long, version int, first int, count int, known boolean, hashes binary"))
    same_key = Window.partitionBy("key")
    shared = (rows.withColumns({"least": F.min("id").over(same_key), "most": F.max("id").over(same_key)})
              .where("known or least < most"))
    windows = shared.select("key", "id", "version", F.explode(F.expr(f"""
        if(known, array(struct(first, count, cast(null as binary) as hash)),
           transform(sequence(0, count - 1), i ->
             struct(first + i as first, 1 as count, substring(hashes, i * {HASH_BYTES} + 1, {HASH_BYTES}) as hash)))
        """)).alias("w")).select("key", "id", "version", "w.*")
    return (windows.withColumn("earliest", F.min("id").over(Window.partitionBy("key", "hash")))
            .where("hash is null or earliest < id")
            .groupBy("id", "version").agg(F.collect_list(F.struct("first", "count")).alias("repeats")))


def _runs(mask: np.ndarray) -> np.ndarray:
    """First item and end of each run of true values, as rows."""
    return np.flatnonzero(np.diff(np.r_[False, mask, False])).reshape(-1, 2)


def _removal(text: bytes, first: np.ndarray, count: np.ndarray, width: int) -> tuple[bytes, bytes, np.ndarray]:
    """What is left of a text, its kept words joined by one space, and the removal intervals."""
    words = next(word_blocks(pa.array([text], pa.binary()), block_bytes=len(text)))
    n = len(words.starts)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + count + width - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    left = b"\n".join(text[words.starts[i] : words.ends[j - 1]] for i, j in _runs(~gone))
    return left, b" ".join(left.split()), _runs(gone)


def remove_repeats(docs: DataFrame, width: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the passages of ``width`` words or more that a document of smaller id holds.

    All columns stay, ``text`` without its removed words; four columns are added, in
    place of any of the same name:

    * ``n_words`` and ``n_removed``: words (runs of anything but ASCII white space)
      before, and how many of them went;
    * ``removed``: the maximal removal intervals, as first word and number of words;
    * ``kept_sha256``: SHA-256 of the kept words joined by one space, in hex.

    A text that loses nothing stays as it is; otherwise its kept stretches keep their
    inner white space and are joined by line breaks. Windows are judged on the input,
    so what one document loses never saves a copy elsewhere. A null text stays null and
    counts no words. Rows with a null id neither lose nor claim anything; rows that
    share an id spare each other. An empty table gives an empty result.
    """
    if width < 2:
        raise ValueError("a window has two words at least")
    number, version = F.col(f"`{doc_id}`").cast("long"), F.hash(F.col(f"`{text}`"))
    repeats = repeated_windows(docs.select(number.alias("id"), version.alias("version"),
                                           F.col(f"`{text}`").alias("text")), width)
    kept = [c for c in docs.columns if c.lower() not in RESULT_COLUMNS]
    at = kept.index(text)
    # One column holds the row, so names in it cannot clash with those of the repeats.
    rows = docs.select(number.alias("id"), version.alias("version"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    unused = max(kept, key=len) + "_repeats"  # longer than any name in the row
    joined = rows.join(repeats, ["id", "version"], "left").select("row.*", F.col("repeats").alias(unused))
    schema = T.StructType([f for f in docs.schema if f.name in kept] + list(from_arrow_type(ADDED)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeats = batch.column(at).cast(pa.binary()).to_pylist(), batch.column(len(kept))
            bounds, flat = repeats.value_lengths().fill_null(0).to_numpy(), repeats.flatten()
            first, count = (flat.field(i).to_numpy() for i in (0, 1))
            ends = np.cumsum(bounds)
            out = []
            for i, t in enumerate(texts):
                if bounds[i]:
                    own = slice(ends[i] - bounds[i], ends[i])
                    n = len(t.split())
                    texts[i], plain, gone = _removal(t, first[own], count[own], width)
                    gone = [{"first": int(a), "count": int(b - a)} for a, b in gone]
                else:
                    words = (t or b"").split()
                    n, plain, gone = len(words), b" ".join(words), []
                out.append({"n_words": n, "n_removed": sum(g["count"] for g in gone), "removed": gone,
                            "kept_sha256": hashlib.sha256(plain).hexdigest()})
            columns = batch.columns[: len(kept)]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            added = pa.array(out, ADDED)
            yield pa.RecordBatch.from_arrays([*columns, *added.flatten()], schema.names)

    return joined.mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document stand in a passage of 50 words that an earlier document holds."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256", "removed")
