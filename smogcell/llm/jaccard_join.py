"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

Prefix filtering finds candidates: order every set's n-grams the same way, rarest
first; two sets that are similar enough then share an n-gram among the first few of
each. On top of that the join uses three relations between sets:

* **Index skipping.** The list of sets behind one n-gram is split into blocks, by the
  sets' size class and by the position at which the n-gram stands in each. Block pairs
  that cannot hold a similar pair are never looked at.
* **Bounds from prefixes.** What two prefixes share, and how much of each set lies beyond
  them, bounds what the sets can share. Whole sets are only sent where that is enough.
* **Derived answers.** Lists that describe the same bunch of similar sets are merged
  under one leading set. Inside a bunch only one set's answers, what it shares with each
  member, are counted in full. Those of any other set follow from them by the n-grams in
  which the two sets differ. Of the links found only enough to connect the members leave the task, so a group of
  ten thousand near copies yields ten thousand rows and not fifty million.

Equal sets are one set throughout. How rare an n-gram is comes from a table of counters
of fixed size over all documents; it only steers the order, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcell.llm.components import connected_components, local_components
from smogcell.llm.hashing import Words, mix, rolling, sorted_groups, word_blocks
from smogcell.session import cut_lineage, table_path

#: The counters: 2^22 of them, shipped between tasks in parts of 2^18. One task counts up to 255.
COUNTERS, PART = 1 << 22, 1 << 18
#: N-grams and sets that are compared at a time; larger bunches are split and their parts paired.
BUNCH_NGRAMS, BUNCH_SETS = 1 << 19, 1000


def ngram_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct n-grams as sorted hashes; a shorter text is one n-gram, an empty one has none."""
    grams = mix(rolling(words.hashes, size))
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if high - low >= size:
            yield np.unique(grams[low : high - size + 1])
        elif high > low:
            yield mix(rolling(words.hashes[low:high], high - low) + np.uint64(high - low))
        else:
            yield grams[:0]


def _set_key(grams: np.ndarray) -> int:
    """Equal for equal sets, and for others with a chance of 1 in 2^64."""
    return int(mix(np.array([np.sum(mix(grams + np.uint64(len(grams))))], np.uint64)).view(np.int64)[0])


def _ngram_commonness(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter, a logarithmic grade of how many documents hold an n-gram that falls to it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for words in word_blocks(batch.column(0), fold_case=True):
                held = np.concatenate([np.empty(0, np.uint64), *ngram_sets(words, size)])
                counts += np.bincount((held >> np.uint64(42)).view(np.int64), minlength=COUNTERS).astype(np.uint32)
        if counts.any():
            parts = [x.tobytes() for x in np.minimum(counts, 255).astype(np.uint8).reshape(-1, PART)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                more = np.frombuffer(counts.as_buffer(), np.uint8)
                totals[part] = totals.get(part, 0) + more.astype(np.float32)
        grades = [np.minimum(255, 6 * np.log2(1 + x)).astype(np.uint8).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(grades, pa.binary())], ["part", "grades"])

    parts = (docs.select("text").mapInArrow(count, "part int, counts binary")
             .repartition(COUNTERS // PART, "part").mapInArrow(add, "part int, grades binary"))
    grades = np.zeros((COUNTERS // PART, PART), np.uint8)
    for part, row in parts.collect():  # always the same size, whatever the input
        grades[part] = np.frombuffer(row, np.uint8)
    return grades.reshape(-1)


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its set's identity and size, and the n-grams among which a similar set must share one."""
    grades = _ngram_commonness(docs, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for words in word_blocks(batch.column(1), fold_case=True):
                keys, counts, prefixes = [], [], []
                for grams in ngram_sets(words, size):
                    n = len(grams)
                    key, prefix = _set_key(grams), None
                    if n and key not in seen:  # equal sets have equal prefixes: one is enough
                        seen.add(key)
                        ranked = grades[(grams >> np.uint64(42)).view(np.int64)].astype(np.uint64) << np.uint64(56) | grams >> np.uint64(8)
                        length = n + (-percent * n) // 100 + 1
                        prefix = np.sort(np.partition(ranked, length - 1)[:length]).view(np.int64)
                    keys.append(key)
                    counts.append(n)
                    prefixes.append(prefix)
                if len(seen) > 1_000_000:
                    seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.first : words.last], pa.array(keys, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(prefixes, pa.list_(pa.int64()))], ["doc", "key", "n", "prefix"])

    return docs.select("doc", "text").mapInArrow(sign, "doc long, key long, n long, prefix array<long>")


def _bunches(signatures: DataFrame, percent: int) -> DataFrame:
    """``leader``, ``key``, ``n``: sets that must be compared with each other stand under one leader at least."""
    lists = signatures.where("prefix is not null").select("key", "n", F.posexplode("prefix").alias("position", "gram"))
    of_gram = Window.partitionBy("gram")
    # Of a similar pair, the shorter set holds the first shared n-gram in the front part of its prefix.
    lists = lists.withColumn("front", F.expr(f"position <= n - ({2 * percent} * n + {99 + percent}) div {100 + percent}"))
    shared = (lists.withColumns({"least": F.min("key").over(of_gram), "most": F.max("key").over(of_gram),
                                 "fronts": F.max("front").over(of_gram)})
              .where("least < most and fronts").select("gram", "key", "n", "front"))
    # Similar sets are at most one size class apart, so they meet in the higher one's block. Equal sets have one size.
    step = "n" if percent == 100 else f"floor(ln(n) / ln({100 / percent}) + 1e-9)"
    blocks = shared.withColumn("block", F.explode(F.expr(f"array({step}, {step} + 1)")))
    of_block = Window.partitionBy("gram", "block")
    return (blocks.withColumns({"leader": F.min("key").over(of_block), "most": F.max("key").over(of_block),
                                "fronts": F.max("front").over(of_block)})
            .where("leader < most and fronts")
            .groupBy("leader", "key").agg(F.max("n").alias("n")))


def _possible(sizes: np.ndarray, lengths: np.ndarray, prefixes: np.ndarray, percent: int) -> np.ndarray:
    """Like `_connect`, for pairs that may be similar by what their prefixes say."""
    distinct, column = np.unique(prefixes, return_inverse=True)
    owner, last = np.repeat(np.arange(len(sizes)), lengths), column[np.cumsum(lengths) - 1]
    shared, within = (np.zeros((len(sizes), len(sizes)), np.float32) for _ in range(2))
    for low in range(0, len(distinct), 4096):
        here = (column >= low) & (column < low + 4096)
        held = np.zeros((len(sizes), min(4096, len(distinct) - low)), np.float32)
        held[owner[here], column[here] - low] = 1
        shared += held @ held.T
        # How much of each set stands up to the end of the other's prefix.
        upto = np.concatenate([np.zeros((len(sizes), 1), np.float32), np.cumsum(held, axis=1)], axis=1)
        within += upto[:, np.clip(last - low + 1, 0, held.shape[1])]
    rest = sizes[:, None] - within
    return local_components(len(sizes), *np.nonzero(
        (100 + percent) * (shared + np.minimum(rest, rest.T)) >= percent * np.add.outer(sizes, sizes)))


def _connect(sizes: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first member of its connected part of the bunch."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    distinct, column, held = np.unique(grams, return_inverse=True, return_counts=True)
    # The set with the most widely held n-grams is close to most others, so they differ from it in few.
    first = int(np.argmax(np.bincount(owner, held[column]) / sizes))
    in_first = np.zeros(len(distinct), bool)
    in_first[column[owner == first]] = True
    answers = np.bincount(owner, in_first[column]).astype(np.float32)
    shared = np.tile(answers, (len(sizes), 1))
    # Sets differ from the first only in n-grams that some but not all hold; one held once is shared with nobody.
    some = (held > 1) & (held < len(sizes))
    column, in_first = np.where(some, np.cumsum(some) - 1, -1)[column], in_first[some]
    for low in range(0, len(in_first), 4096):
        here = (column >= low) & (column < low + 4096)
        holds = np.zeros((len(sizes), min(4096, len(in_first) - low)), np.float32)
        holds[owner[here], column[here] - low] = 1
        shared += (holds - in_first[low : low + 4096]) @ holds.T
    shared[:, first] = answers
    similar = 100 * shared >= percent * (np.add.outer(sizes, sizes) - shared)
    return local_components(len(sizes), *np.nonzero(similar))


def _links(bunches: DataFrame, signatures: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets, enough to connect all that are connected."""
    parts = bunches.groupBy("leader").agg(
        F.ceil(F.greatest(F.sum("n") / BUNCH_NGRAMS, F.count("*") / BUNCH_SETS)).alias("parts"))
    # A member of a bunch in several parts meets all of them: its own part is paired with each.
    members = (bunches.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .select("key", F.xxhash64("leader", F.least("part", "other"), F.greatest("part", "other")).alias("bunch")))
    prefixes = signatures.where("prefix is not null").groupBy("key").agg(F.max("n").alias("n"), F.max("prefix").alias("prefix"))

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bunch, rows in sorted_groups(batches):
            prefix = rows.column(3).combine_chunks()
            roots = _possible(rows.column(2).to_numpy(), prefix.value_lengths().to_numpy(), prefix.flatten().to_numpy().view(np.uint64), percent)
            some = np.bincount(roots, minlength=len(roots))[roots] > 1
            if some.any():
                part = mix(np.uint64(int(bunch) % (1 << 64)) + roots[some].astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(rows.column(1).to_numpy()[some]), pa.array(part)], ["key", "bunch"])

    wanted = (members.join(prefixes, "key").select("bunch", "key", "n", "prefix").repartition("bunch").sortWithinPartitions("bunch")
              .mapInArrow(narrow, "key long, bunch long").groupBy("key").agg(F.collect_set("bunch").alias("bunches")))
    holders = signatures.groupBy("key").agg(F.min("doc").alias("doc")).join(wanted, "key")
    texts = docs.join(holders, "doc").select("key", "text", "bunches")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), fold_case=True):
                rows = batch.slice(words.first, words.last - words.first)
                grams = list(ngram_sets(words, size))
                own = pa.array([_set_key(x) == k for x, k in zip(grams, rows.column(0).to_pylist(), strict=True)], pa.bool_())
                packed = pa.array([x.tobytes() for x in grams], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), packed, rows.column(2)],
                                                 ["key", "grams", "bunches"]).filter(own)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches):
            if rows.num_rows > 1:
                packed = rows.column(2).to_pylist()
                roots = _connect(np.array([len(x) // 8 for x in packed]), np.frombuffer(b"".join(packed), np.uint64), percent)
                keys, linked = rows.column(1).to_numpy(), roots != np.arange(len(roots))
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[roots[linked]])], ["a", "b"])

    return (texts.mapInArrow(sets, "key long, grams binary, bunches array<long>")
            .select(F.explode("bunches").alias("bunch"), "key", "grams")
            .repartition("bunch").sortWithinPartitions("bunch").mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = 90, size: int = 3, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's set holds the distinct ``size``-word shingles of its whole text, A-Z
    taken as a-z; words are runs of anything but ASCII white space. Two documents link
    when their sets share at least ``percent`` hundredths of their union, and
    ``component_id`` is the smallest id that links reach, directly or over others.

    A text with fewer words is one shingle. A null text and one without words have an
    empty set and link with nothing, not even with each other. Rows that share an id
    are all returned. Rows with a null id are left out: no result could name them.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent lies above 0 and up to 100")
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")
    signatures = cut_lineage(_signatures(docs, size, percent))
    bunches = cut_lineage(_bunches(signatures, percent))
    joined = connected_components(_links(bunches, signatures, docs, size, percent)).toDF("key", "component")
    # The first document of each set, then of each group. Both are written, so that the joins with them are joins of
    # plain tables, which adaptive execution splits where one set or group has very many members.
    sets = signatures.where("n > 0").groupBy("key").agg(F.min("doc").alias("doc")).join(joined, "key", "left")
    sets = cut_lineage(sets.select("key", "doc", F.coalesce("component", "key").alias("component")))
    groups = cut_lineage(sets.groupBy("component").agg(F.min("doc").alias("first")))
    firsts = cut_lineage(sets.join(groups, "component").select("key", "first"))
    return signatures.select("doc", "key", "n").join(firsts, "key", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("first", "doc").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 80, size: int = 5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of similar ones.

    Rows come back unchanged, those with a null id or without words always.
    """
    groups = similar_documents(docs, percent, size, text, doc_id)
    others = groups.where("component_id < doc_id").select(F.col("doc_id").alias("other")).distinct()
    return docs.join(others, F.col(f"`{doc_id}`").cast("long") == others["other"], "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(table_path(folder, "documents")))
