"""SentencePiece encoding that knows where in the original text every piece came from.

A model first rewrites a text: its compiled character map replaces the longest prefix it
knows, again and again, and white space may shrink. `Normaliser` does this and records, for
every byte it writes, the byte of the original it stands for; pieces found in the rewritten
text are then projected back through that record. The pieces themselves come from the
sentencepiece library, which gets the rewritten text and a model without rewriting rules.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import sentencepiece_model_pb2

from smogcell.session import table_path

SPACE = "▁"  #: how pieces write a space
BYTE, USER_DEFINED = 6, 4  #: kinds of pieces


class Normaliser:
    """A model's text rewriting rules: compiled character map and handling of white space."""

    def __init__(self, spec):
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        blob = spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little")
        self.trie, self.strings = np.frombuffer(blob[4 : 4 + size], "<u4").tolist(), blob[4 + size :]

    def _longest(self, text: bytes, at: int) -> tuple[int, int]:
        """Length of the longest mapped prefix at a place (0: none) and where its replacement stands.

        The map is a double-array trie: a unit holds its label, the offset of its children
        and whether a value stands first among them.
        """
        units, length, value = self.trie, 0, 0
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            unit = units[node]
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                length, value = i + 1 - at, units[node] & 0x7FFFFFFF
        return length, value

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and for each of its bytes and its end the place in the original."""
        out, source = text, np.arange(len(text) + 1)
        if self.trie:
            parts, places, i = [], [], 0
            while i < len(text):
                length, value = self._longest(text, i)
                if length:
                    part = self.strings[value : self.strings.index(0, value)]
                    places += [i] * len(part)
                else:
                    length = 1 if text[i] < 128 else 2 if text[i] < 224 else 3 if text[i] < 240 else 4
                    part = text[i : i + length]
                    places += range(i, i + len(part))
                parts.append(part)
                i += length
            out, source = b"".join(parts), np.array([*places, len(text)])
        if self.squeeze:
            data = np.frombuffer(out, np.uint8)
            kept = data != 32
            kept[1:] |= kept[:-1].copy()  # a space stays after another character
            kept[len(out.rstrip(b" ")) :] = False
            out, source = data[kept].tobytes(), np.r_[source[:-1][kept], source[-1]]
        if self.prefix and out:
            out, source = b" " + out, np.r_[source[0], source]
        return out, source


class PieceEncoder:
    """One model, ready to encode; equal to the library's own ``encode`` and ``decode``."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces or spaces at the end of words are not supported")
        self.normalise = Normaliser(proto.normalizer_spec)
        self.plain = not (self.normalise.trie or self.normalise.squeeze)
        self.lengths = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.decimals = [str(i) for i in range(len(proto.pieces))]
        proto.normalizer_spec.ClearField("precompiled_charsmap")
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self.bare = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def encode(self, text: str) -> list[int]:
        if self.plain:
            return self.library.encode(text)
        return self.bare.encode(self.normalise(text.encode())[0].decode())

    def encode_with_spans(self, text: str) -> tuple[list[int], np.ndarray]:
        """Ids, and for each the first byte and end in the UTF-8 form of the text, as rows."""
        out, source = self.normalise(text.encode())
        ids = self.bare.encode(out.decode())
        widths = np.where(np.frombuffer(out, np.uint8) == 32, len(SPACE.encode()), 1)
        places = np.r_[np.repeat(source[:-1], widths), source[-1]]
        if not ids:
            return ids, np.empty((0, 2), np.int64)
        lengths, unknown = self.lengths[ids], self.bare.unk_id()
        if unknown in ids:  # such a piece stands for whatever characters it covers
            pieces = self.bare.encode(out.decode(), out_type=str)
            lengths = np.array([len(p.encode()) if i == unknown else n for i, p, n in zip(ids, pieces, lengths.tolist(), strict=True)])
        ends = np.cumsum(lengths)
        return ids, np.stack([places[ends - lengths], places[ends]], axis=1)


def _add(docs: DataFrame, model_file: str, text: str, kind: pa.StructType, describe) -> DataFrame:
    """``docs`` with the fields that ``describe`` gives for an encoder and a list of texts."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary's size does not follow the data
    names = {field.name for field in kind}
    kept = [c for c in docs.columns if c.lower() not in names]
    schema = T.StructType([f for f in docs.schema if f.name in kept] + list(from_arrow_type(kind)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            for low in range(0, len(batch), 256):  # ids take more room than their text
                rows = batch.slice(low, 256)
                found = describe(encoder, [t or "" for t in rows.column(len(kept)).to_pylist()])
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *found], schema.names)

    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("encoded text")).mapInArrow(encode, schema)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", spans: bool = True) -> DataFrame:
    """``docs`` with ``ids`` and, if wanted, ``spans``, in place of columns of the same names.

    ``ids`` are those of the library's ``encode``, without begin or end ids. ``spans`` give for
    each id the ``start`` and ``end`` byte of its source in the UTF-8 text; ids that share a
    replaced character share its bytes. Null and empty texts give empty lists.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def describe(encoder: PieceEncoder, texts: list[str]) -> list[pa.Array]:
        found = [encoder.encode_with_spans(t) if spans else (encoder.encode(t), None) for t in texts]
        ends = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
        out = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.array(ids, np.int32) for ids, _ in found])))]
        if spans:
            places = np.concatenate([s for _, s in found]).astype(np.int32)
            out.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(places[:, i].copy()) for i in (0, 1)], fields=list(span))))
        return out

    return _add(docs, model_file, text, pa.struct([("ids", pa.list_(pa.int32())), ("spans", pa.list_(span))][: 1 + spans]), describe)


def encoding_digests(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``spans_sha256``, to compare encodings without storing them.

    The digests, in lowercase hex, are of the decimal ids joined by commas and of what the
    library's ``decode`` makes of them, and of the ids' source spans: start and end byte of each
    in turn, as little-endian 32-bit numbers. Null and empty texts have no ids.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("spans_sha256", pa.string())])

    def describe(encoder: PieceEncoder, texts: list[str]) -> list[pa.Array]:
        out = []
        for text in texts:
            ids, spans = encoder.encode_with_spans(text)
            written, decoded = ",".join(map(encoder.decimals.__getitem__, ids)), encoder.library.decode(ids)
            out.append({"n_tokens": len(ids), "ids_sha256": hashlib.sha256(written.encode()).hexdigest(),
                        "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
                        "spans_sha256": hashlib.sha256(spans.astype("<i4").tobytes()).hexdigest()})
        return pa.array(out, kind).flatten()

    return _add(docs, model_file, text, kind, describe)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's encoding by the 32k vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return encoding_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
