"""Rearrange texts so that a model learns to fill in what is missing in the middle.

A text is cut at two places into prefix, middle and suffix. The output names the parts and
puts the middle last: ``<P>prefix<S>suffix<M>middle``, or ``<S>suffix<P>prefix<M>middle``.
Where to cut, and which form a text takes, follows from a hash of its id, so reruns agree.

The cutting works on whole Arrow batches. Texts are split into lists of characters, these
are flattened with the number of their text, and each character's place in its text says to
which part it belongs. Each part's characters are then filtered, put back into lists and
joined. Texts longer than a block are taken block by block, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.llm.hashing import text_buffers
from smogcell.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT_COLUMNS = ("n", "form", "prefix_chars", "middle_chars")
#: Bytes of text whose characters are laid out at a time.
BLOCK_BYTES = 1 << 19


def _joined(lists_of: np.ndarray, rows: int, items: pa.Array) -> pa.Array:
    """The texts that ``items`` give when joined by row; ``lists_of`` has each item's row, ascending."""
    ends = np.r_[0, np.cumsum(np.bincount(lists_of, minlength=rows))].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), items), "")


def cut_characters(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """The characters of each text before place ``first``, from there up to ``second``, and from there on."""
    at, data = text_buffers(texts)
    data = data[at[0] : at[-1]]
    starts = np.flatnonzero((data & 0xC0) != 0x80)  # all but the bytes that continue a character
    characters = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int32)), pa.py_buffer(data))
    units = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, at - at[0]).astype(np.int32)), characters)
    text, flat = pc.list_parent_indices(units).to_numpy(), pc.list_flatten(units)
    place = np.arange(len(text)) - units.offsets.to_numpy()[text]
    role = (place >= first[text]).astype(np.int8) + (place >= second[text])
    return [_joined(text[role == part], len(texts), flat.filter(pa.array(role == part))) for part in range(3)]


def _long_text(text: pa.Array, first: int, second: int) -> list[pa.Array]:
    """`cut_characters` of one text longer than a block."""
    at, data = text_buffers(text)
    data, parts, low, before = data[at[0] : at[-1]], [[], [], []], 0, 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        while high < len(data) and data[high] & 0xC0 == 0x80:
            high += 1
        piece = pa.StringArray.from_buffers(1, pa.py_buffer(np.array([0, high - low], np.int32)), pa.py_buffer(data[low:high]))
        for part, found in zip(parts, cut_characters(piece, np.array([first - before]), np.array([second - before])), strict=True):
            part.append(found[0].as_py())
        low, before = high, before + int(np.count_nonzero((data[low:high] & 0xC0) != 0x80))
    return [pa.array(["".join(part)]) for part in parts]


def _cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """`cut_characters`, block by block."""
    at, i, found = text_buffers(texts)[0], 0, []
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + BLOCK_BYTES, side="right")) - 1)
        long = at[j] - at[i] > BLOCK_BYTES
        found.append(_long_text(texts[i:j], int(first[i]), int(second[i])) if long else cut_characters(texts[i:j], first[i:j], second[i:j]))
        i = j
    return [pa.concat_arrays(part) for part in zip(*found, strict=True)]


def _number(digits: Column, group: int) -> Column:
    """Group ``group`` of eight hex digits, as an unsigned number."""
    return F.conv(F.substring(digits, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", plain_percent: int = 10,
                   suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with rearranged texts, and how each was made.

    All columns stay; four are added, in place of any of the same name: ``n``, the text's
    characters (code points); ``form``; and ``prefix_chars`` and ``middle_chars``, null for
    plain texts. Of the texts, ``plain_percent`` stay as they are (form ``plain``), and of
    the others ``suffix_first_percent`` have their suffix before their prefix (``spm``, else
    ``psm``). Texts that are empty or hold a marker always stay plain, so `restored` is exact.

    A null text stays null and counts as an empty one. Rows that share an id, and rows with
    a null id, are cut at places from the same hash. An empty table gives an empty result.
    """
    whole, digits = F.coalesce(F.col(f"`{text}`"), F.lit("")), F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit(""))), 256)
    kept = [c for c in docs.columns if c.lower() not in RESULT_COLUMNS]
    at, n = kept.index(text), F.length(whole).cast("long")
    ends = [_number(digits, i) % (n + 1) for i in (0, 1)]
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = (n == 0) | marked | (_number(digits, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_number(digits, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    planned = docs.select(*(F.col(f"`{c}`") for c in kept), n.alias("n"), form.alias("form"),
                          F.when(~plain, F.least(*ends)).alias("prefix_chars"),
                          F.when(~plain, F.greatest(*ends) - F.least(*ends)).alias("middle_chars"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            form, first, length = batch.columns[-3:]
            first, length = (x.fill_null(0).to_numpy() for x in (first, length))
            prefix, middle, suffix = _cut(batch.column(at), first, first + length)
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            columns = batch.columns
            columns[at] = pc.if_else(pc.equal(form, "plain"), batch.column(at), pc.if_else(pc.equal(form, "psm"), psm, spm))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return planned.mapInArrow(rearrange, planned.schema)


def restored(text: Column, form: Column) -> Column:
    """The original of a text that `fill_in_middle` rearranged."""
    parts = F.transform(F.array(F.split(text, "<[PSM]>")), lambda p: F.when(form == "psm", F.concat(p[1], p[3], p[2])).otherwise(
        F.concat(p[2], p[3], p[1])))
    return F.when(form == "plain", text).otherwise(parts[0])


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the form in which a model learns to fill in its middle, as digests, with the text restored from it."""
    docs = fill_in_middle(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(text, 256).alias("output_sha256"),
                       F.sha2(restored(text, F.col("form")), 256).alias("restored_sha256"))
