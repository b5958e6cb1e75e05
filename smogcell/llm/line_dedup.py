"""Drop lines that many documents share, such as menus, notices and footers.

Documents arrive in batches. Each leaves a *run*: a table of line hashes, sorted, with the
number of documents that hold each. A line that one run alone shows to be common is settled,
so the next batch merges its sorted hashes with the runs, leaves settled ones out and adds
the rest as a run of its own. Whenever `FANOUT` neighbouring runs of one level stand side by
side they are merged into one of the next level; a hash is so rewritten once per level, and
few runs are open at any time.

A run is named after the batches it covers. One that a longer run covers no longer counts,
so a compaction that is stopped, or done twice, never counts a line twice.

All of it is DataFrame expressions; no text passes through Python.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.session import fresh_folder, table_path

#: Runs of one level that are merged into one of the next.
FANOUT = 4
#: Documents that must hold a line for it to go.
LEAST_DOCUMENTS = 10
WHITE_SPACE = " \t\n\v\f\r"
RUN_SCHEMA = "line long, documents long"
RESULT_COLUMNS = ("n_lines", "n_dropped")


def line_hashes(text: Column) -> Column:
    """A 64-bit hash of every line, without white space at its ends and with A-Z taken as a-z.

    ``lower`` would fold other letters too. Read byte by byte as Latin-1, those still differ
    afterwards: a lead byte may change, but the bytes that follow it tell what it was.
    """
    folded = F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))
    return F.transform(F.split(folded, "\n"), lambda line: F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))))


def _is_blank(line: Column) -> Column:
    return line == F.xxhash64(F.lit(""))


def _runs(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """First and last batch of every run that counts, in order."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/run-*/_SUCCESS")) or []
    spans = [tuple(map(int, s.getPath().getParent().getName().split("-")[1:])) for s in found]
    return sorted(s for s in spans if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans))


def _read(spark: SparkSession, folder: str, runs: list[tuple[int, int]]) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(*(f"{folder}/run-{first}-{last}" for first, last in runs))


def _write(counts: DataFrame, folder: str, first: int, last: int) -> None:
    counts.select("line", "documents").sortWithinPartitions("line").write.mode("overwrite").parquet(f"{folder}/run-{first}-{last}")


def add_batch(docs: DataFrame, folder: str, batch: int, least: int = LEAST_DOCUMENTS, text: str = "text") -> None:
    """Count the lines of one batch of documents into the runs under ``folder``.

    Batches are numbered from 0, in order; one that was added before changes nothing. Each
    row counts as a document. Blank lines and null texts hold no line to count.
    """
    spark, runs = docs.sparkSession, _runs(docs.sparkSession, folder)
    if any(first <= batch <= last for first, last in runs):
        return
    lines = docs.select(F.explode(F.array_distinct(line_hashes(F.col(f"`{text}`")))).alias("line")).where(~_is_blank(F.col("line")))
    counts = lines.groupBy("line").agg(F.count("*").alias("documents"))
    if runs:
        settled = _read(spark, folder, runs).where(F.col("documents") >= least).select("line")
        counts = counts.join(settled.hint("merge"), "line", "left_anti")
    _write(counts, folder, batch, batch)
    runs, size = [*runs, (batch, batch)], 1
    while len(runs) >= FANOUT and all(last - first + 1 == size for first, last in runs[-FANOUT:]):
        merged, runs, size = runs[-FANOUT:], runs[:-FANOUT], size * FANOUT
        runs.append((merged[0][0], merged[-1][1]))
        _write(_read(spark, folder, merged).groupBy("line").agg(F.sum("documents").alias("documents")), folder, *runs[-1])


def common_lines(spark: SparkSession, folder: str, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Hashes of the lines that at least ``least`` documents of all batches hold, as a written table."""
    runs, path = _runs(spark, folder), f"{folder}/common-{least}"
    counts = _read(spark, folder, runs) if runs else spark.createDataFrame([], RUN_SCHEMA)
    counts.groupBy("line").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("line").write.mode(
        "overwrite").parquet(path)
    return spark.read.schema("line long").parquet(path)


def drop_lines(docs: DataFrame, common: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines whose hash is in ``common``.

    All columns stay, ``text`` with its other lines, unchanged and in order; ``n_lines``
    (before) and ``n_dropped`` are added, in place of columns of these names. Every copy of
    a line goes. A null text stays null and counts as one empty line. Repeated rows and
    rows that share an id, a null one too, all stay and are judged by their own text.

    Lines meet ``common`` by their hash. A line in very many documents makes that join
    skewed; as ``common`` is a plain table with one row per line, adaptive execution can
    split the join. Only places of lines travel, and texts are shuffled once, by document.
    """
    kept = [c for c in docs.columns if c.lower() not in RESULT_COLUMNS]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key = F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(whole).alias("version")).alias("key")
    gone = (docs.select(key, F.posexplode(line_hashes(whole)).alias("place", "line")).where(~_is_blank(F.col("line")))
            .join(common, "line", "left_semi").groupBy("key").agg(F.collect_set("place").alias("gone")))
    # One column holds the row, so names in it cannot clash with those used here.
    rows = docs.select(key, F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")).join(gone, "key", "left")
    lines = F.split(F.col("row")[text], "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    left = F.get(F.transform(F.array(lines), lambda x: F.array_join(F.transform(places, lambda i: F.get(x, i)), "\n")), F.lit(0))
    new_text = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(left)
    return rows.select(*(new_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept),
                       F.coalesce(F.size(lines), F.lit(1)).cast("long").alias("n_lines"),
                       F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def batches_of(docs: DataFrame, count: int) -> list[DataFrame]:
    """A table read from files as up to ``count`` tables of whole files, each read once."""
    files = sorted(unquote(f) for f in docs.inputFiles())
    size = -(-len(files) // count) or 1
    return [docs.sparkSession.read.schema(docs.schema).parquet(*files[i : i + size]) for i in range(0, len(files), size)]


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document stand in ten documents or more, and what is left without them."""
    docs, runs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"), fresh_folder(spark, "line-runs")
    for number, batch in enumerate(batches_of(docs, FANOUT)):
        add_batch(batch, runs, number)
    return drop_lines(docs, common_lines(spark, runs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
