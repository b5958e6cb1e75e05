"""Bring chat records of many layouts into one, and write them as training text.

A record's *fingerprint* is a hash of its nested field paths. Records of one fingerprint share
a declarative `Layout` that says where the turns are: the one that asks for most of the fields
they have. It is looked for once per fingerprint; other fields do no harm, and a new data
source needs a new entry and no code.
The text marks each turn and can be read back exactly: control strings inside a turn get a
backslash, which reading removes again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


class Layout(NamedTuple):
    """Either a list of messages, or one field for each turn, as (role, field) in order."""

    messages: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        return {f".{self.messages}[].{k}" for k in (self.role, self.text)} if self.messages else {f".{f}" for _, f in self.fields}


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)
#: Other names for the three roles.
ROLES = {"human": "user", "gpt": "assistant"}


def field_paths(value, path: str = "") -> set[str]:
    """The paths of a parsed record's leaves; list items share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"))


#: Layouts found so far in this process.
BY_FINGERPRINT: dict[int, Layout | None] = {}
MOST_FINGERPRINTS = 100_000


def layout_of(paths: set[str]) -> Layout | None:
    """The layout that asks for most of the given fields, of those that find all they ask for."""
    mark = fingerprint(paths)
    if mark not in BY_FINGERPRINT:
        if len(BY_FINGERPRINT) >= MOST_FINGERPRINTS:
            BY_FINGERPRINT.clear()
        BY_FINGERPRINT[mark] = max((layout for layout in LAYOUTS if layout.paths() <= paths), key=lambda x: len(x.paths()), default=None)
    return BY_FINGERPRINT[mark]


def _text(value) -> str:
    """A JSON value as text: nothing for null, numbers and the like as JSON writes them. Halves of surrogate pairs become U+FFFD."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """Role and text of each turn; None if the record is no JSON object of a known layout."""
    try:
        value = json.loads(record or "")
        layout = layout_of(field_paths(value))
    except (ValueError, RecursionError):
        return None
    if layout is None:
        return None
    if layout.messages:
        messages = value[layout.messages]
        if not isinstance(messages, list) or not all(isinstance(m, dict) for m in messages):
            return None
        turns = [(m.get(layout.role), m.get(layout.text)) for m in messages]
    else:
        turns = [(role, value[field]) for role, field in layout.fields]
    return [(ROLES.get(role, role), text) for role, text in ((_text(r), _text(t)) for r, t in turns)]


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and where in it the loss counts: first character and end of each assistant text."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        role, text = (re.sub(r"<(\\*)\|", r"<\1\\|", x) for x in (role.replace("\n", " "), text))
        head = f"{START}{role}\n"
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(text)))
        parts.append(f"{head}{text}{END}\n")
        at += len(parts[-1])
    return "".join(parts), mask


def plain(text: str) -> str:
    """Undo the escapes of `write_turns`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a training text."""
    turns = (t.partition("\n") for t in re.findall(re.escape(START) + r"(.*?)" + re.escape(END) + "\n", text, re.S))
    return [(plain(role), plain(said)) for role, _, said in turns]


def format_chats(records: DataFrame, record: str = "record", chat_id: str = "conv_id") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_mask`` for each chat record, a JSON text.

    ``loss_mask`` has the first character and the end of every assistant text in ``formatted``.
    Null texts and roles are empty. Records that are null, no JSON or of no known layout have a
    null in both columns, so that nothing is lost unseen. Rows that repeat an id all stay.
    """
    mask = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [canonical_turns(r) for r in batch.column(1).to_pylist()]
            out = [(None, None) if t is None else write_turns(t) for t in turns]
            masks = [None if m is None else [{"first": a, "end": b} for a, b in m] for _, m in out]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in out], pa.string()), pa.array(masks, mask)],
                                             ["conv_id", "formatted", "loss_mask"])

    return records.select(F.col(f"`{chat_id}`").cast("long"), F.col(f"`{record}`")).mapInArrow(
        write, "conv_id long, formatted string, loss_mask array<struct<first:long,end:long>>")


def read_chats(chats: DataFrame) -> DataFrame:
    """What `format_chats` wrote, read back: ``turns``, and ``loss_text``, all text under the loss mask."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [None if t is None else [{"role": r, "text": x} for r, x in read_turns(t)] for t in texts]
            loss = [None if t is None else "".join(plain(t[m["first"] : m["end"]]) for m in ms) for t, ms in zip(texts, masks, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(loss, pa.string())], ["conv_id", "formatted", "turns", "loss_text"])

    return chats.select("conv_id", "formatted", "loss_mask").mapInArrow(
        read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss_text string")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, read the result back and digest what was read."""
    return read_chats(format_chats(records)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
