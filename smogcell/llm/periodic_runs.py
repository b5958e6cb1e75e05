"""Find stretches in which a text repeats itself, and keep one round of each.

A run is a stretch of words with a period ``q``: words ``q`` apart are equal, and no
neighbouring word continues it. Runs of at least `LEAST_REPEATS` rounds are found through a
dictionary of basic factors: for every power of two, the names of all factors (word
sequences) of that length, where equal factors have equal names. A factor of length L and its
next occurrences inside a run stand in arithmetic progression, and for a period above L/2 and
up to L the step is the period. So every place whose factor recurs at such a distance
proposes that period; neighbouring places that propose the same one belong to one run,
whose ends follow from the first and the last of them. A place takes part in the next
length only if its factor recurs at all, which leaves few places after two or three lengths.

The work for a text of n words is sorting, at most once for each of log n lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from smogcell.llm.hashing import BASE, Words, mix, word_blocks
from smogcell.llm.quality_ledger import words as split_words

LEAST_REPEATS, LEAST_WORDS = 4, 6
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(words: Words, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``text, start, period, length`` of every run in a block of texts, in this order.

    ``start`` counts words within the text. A run has its smallest period, at least ``least``
    words and at least ``repeats`` (four or more) rounds. Each is found at one length only.
    """
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    end = words.bounds[1:][text]
    names = mix(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))  # texts share no factor
    places, width, found = np.arange(len(text)), 1, []
    while len(places):
        order = places[np.argsort(names[places], kind="stable")]
        same = names[order[1:]] == names[order[:-1]]
        here, there = order[:-1][same], order[1:][same]
        near = (there - here <= width) & (2 * (there - here) > width)
        found.append(_progressions(here[near], (there - here)[near], width))
        recurs = np.zeros(len(text), bool)
        recurs[here] = recurs[there] = True
        places = np.flatnonzero(recurs)
        places = places[places + 2 * width <= end[places]]
        places = places[recurs[places + width]]
        longer = np.zeros_like(names)
        longer[places] = mix(names[places] * BASE + names[places + width])
        names, width = longer, 2 * width
    start, period, length = np.concatenate([np.empty((0, 3), np.int64), *found]).T
    long = (length >= least) & (length >= repeats * period)
    start, period, length = start[long], period[long], length[long]
    order = np.lexsort((period, start))
    start, period, length = start[order], period[order], length[order]
    return np.stack([text[start], start - words.bounds[:-1][text[start]], period, length], axis=1) if len(start) else np.empty((0, 4), np.int64)


def _progressions(here: np.ndarray, step: np.ndarray, width: int) -> np.ndarray:
    """Start, period and length of the stretches that neighbouring places with one step describe."""
    order = np.argsort(here)
    here, step = here[order], step[order]
    first = np.flatnonzero(np.r_[True, (np.diff(here) != 1) | (np.diff(step) != 0)]) if len(here) else here
    last = np.r_[first[1:], len(here)] - 1 if len(here) else here
    return np.stack([here[first], step[first], here[last] - here[first] + width + step[first]], axis=1)


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts of a block, with the words after each run's first round left out and the rest joined by one space."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    start = words.bounds[:-1][runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 2], 1)
    np.add.at(change, start + runs[:, 3], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = np.searchsorted(words.bounds, kept, side="right") - 1
    inner = np.r_[text[1:] == text[:-1], False] if len(kept) else np.empty(0, bool)  # a white space follows in the text
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    data = np.append(words.data, np.uint8(32))
    ends = words.ends[kept]
    data[ends[inner]] = 32
    np.add.at(edge, ends + inner, -1)
    taken = np.cumsum(edge[:-1], dtype=np.int8) > 0
    offsets = np.r_[0, np.cumsum(taken)][words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[:-1][taken]))


def collapse_runs(docs: DataFrame, text: str = "text", repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with one round left of each run, and ``runs``, what was found.

    All columns stay. A text with runs becomes its remaining words (runs of anything but
    ASCII white space), joined by one space; the others stay as they are. ``runs``, in place
    of a column of that name, lists start, length and period in words, by start, then period.
    A word goes if any run holds it after that run's first round. A null text stays null and
    has no runs. An empty table gives an empty result.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four rounds are not all found")
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "runs"))
    at = rows.columns.index(text)
    schema = T.StructType([*rows.schema.fields, T.StructField("runs", from_arrow_type(RUN_TYPE))])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(at)):
                rows, found = batch.slice(words.first, words.last - words.first), find_runs(words, repeats, least)
                counts = np.bincount(found[:, 0], minlength=rows.num_rows)
                runs = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(found[:, i]) for i in (1, 3, 2)], ["start", "length", "period"]))
                columns = rows.columns
                if len(found):
                    columns[at] = pc.if_else(pa.array(counts > 0), _collapsed(words, found), columns[at])
                yield pa.RecordBatch.from_arrays([*columns, runs], schema.names)

    return rows.mapInArrow(collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most rounds, and digests of all runs and of the collapsed text.

    Of runs with equally many rounds the earliest counts, then the one with the shortest period.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(split_words(F.coalesce("text", F.lit(""))), " "), 256).alias("collapsed_sha256"))
