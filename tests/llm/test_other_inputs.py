"""Vectors, addresses, archives, chats and token pieces, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from smogcell.llm import arc_to_warc, chat_format, embedding_dedup, url_templates
from smogcell.llm.components import connected_components
from smogcell.llm.piece_encoding import PieceEncoder, encode_pieces, encoding_digests


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_vectors_link_within_labels(spark):
    nan, nothing = float("nan"), []
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.3], 1), (3, [1.0, 0.75], 1), (4, [2.0, 0.0], 1), (5, [1.0, 0.0], 2), (6, [1.0, 0.0], 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, None, 1), (10, [1.0, None], 1), (11, [1.0, 0.0], None), (12, nothing, 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).collect()}
    alone = {i: (0, i) for i in (5, 7, 8, 9, 10, 11, 12)}
    assert found == {1: (3, 1), 2: (4, 1), 3: (1, 1), 4: (3, 1), 6: (3, 1)} | alone


def test_longest_rule_decides_else_the_template(spark):
    pages = [(i, f"https://Some.org/bad/{i}") for i in range(30)] + [(i, f"https://some.org/good/{i}?x") for i in range(30, 60)] + [
        (60, "http://www.example.com/en/1"), (61, "http://a.example.com/en/1"), (62, "no address"), (63, None), (64, "x://notexample.com/en/")]
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "page_id long, bad int")
    found = {r.page_id: r for r in url_templates.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), labels).collect()}
    assert [found[i].verdict for i in (0, 29, 30, 60, 61, 64)] == ["block", "block", "allow", "allow", "block", "allow"]
    assert found[61].rule == "example.com/en/" and found[64].rule == "com/" and found[62].host == found[63].path == ""


def test_arc_becomes_warc(spark, scratch):
    def arc(version, names, more, pages):
        about = f"{version} 0 test\n{names}\n".encode()
        parts = [b"filedesc://t.arc 0.0.0.0 20000101000000 text/plain " + more + str(len(about)).encode() + b"\n", about, b"\n"]
        for url, date, body in pages:
            body = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body
            parts += [f"{url} 1.2.3.4 {date} text/html ".encode() + more + str(len(body)).encode() + b"\n", body, b"\n"]
        return b"".join(parts)

    long, tricky = b"x" * 1200, b"WARC/1.0\r\n\r\n\r\n\xff\x00"
    files = [arc(1, "URL IP-address Archive-date Content-type Archive-length", b"", [("http://a/ b", "20010101000000", long), ("http://c", "20010102", tricky)]),
             arc(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", b"200 - - 0 f ",
                 [("http://d", "20010103000000", long), ("http://e", "20010104000000", tricky), ("http://f", "20010105000000", b"")]), b"", None]
    found = {r.url: r for r in arc_to_warc.convert(spark.createDataFrame([(f,) for f in files], "content binary"), f"{scratch}/warc").collect()}
    assert {u: (r.record_type, r.payload_bytes, bytes(r.payload)) for u, r in found.items()} == {
        "http://a/ b": ("revisit", 1200, b""), "http://d": ("response", 1200, long), "http://c": ("response", len(tricky), tricky),
        "http://e": ("response", len(tricky), tricky), "http://f": ("response", 0, b"")}
    assert found["http://a/ b"].refers_to == found["http://d"].record_id and found["http://c"].captured == "2001-01-02T00:00:00Z"


def test_other_captures_and_foreign_archives(spark, scratch):
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    found = b"a\r\n\r\nb"  # no HTTP head, though it looks like one
    data = (b"filedesc://t.arc 0.0.0.0 20000101000000 text/plain " + str(len(about)).encode() + b"\n" + about
            + b"\ndns:a.org 1.2.3.4 20010101000000 text/dns " + str(len(found)).encode() + b"\n" + found + b"\n")
    row = arc_to_warc.convert(spark.createDataFrame([(data,)], "content binary"), f"{scratch}/dns").first()
    assert (row.record_type, bytes(row["head"]), bytes(row.payload), row.payload_bytes) == ("resource", b"", found, len(found))
    os.mkdir(f"{scratch}/foreign")
    with open(f"{scratch}/foreign/a.warc", "wb") as f:
        f.write(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
                b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 20\r\n\r\nHTTP/1.1 200\r\n\r\nbody\r\n\r\n")
    assert [(r.record_type, bytes(r.payload), r.payload_bytes) for r in arc_to_warc.read_warc(spark, f"{scratch}/foreign").collect()] == [("response", b"body", 4)]


def test_damaged_payloads_do_not_pass_as_whole(spark, scratch):
    os.mkdir(f"{scratch}/damaged")
    noted = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'whole body').hexdigest()}\r\nX-Payload-Length: 10\r\n".encode()
    with open(f"{scratch}/damaged/a.warc", "wb") as f:  # a made-up archive: the first body is shortened on purpose, the revisit stores none
        for kind, body in ((b"response", b"whole"), (b"resource", b"whole body"), (b"revisit", b"")):
            block = (b"" if kind == b"resource" else b"HTTP/1.1 200\r\n\r\n") + body
            f.write(b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\n" + noted + b"Content-Length: " + str(len(block)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    digest = lambda body: f"sha1:{hashlib.sha1(body).hexdigest()}"
    assert {r.record_type: (r.payload_bytes, r.payload_digest) for r in arc_to_warc.read_warc(spark, f"{scratch}/damaged").collect()} == {
        "response": (5, digest(b"whole")), "resource": (10, digest(b"whole body")), "revisit": (10, digest(b"whole body"))}


def test_varying_segments_become_wildcards(spark):
    """Names under /u/ are many and rare, so what is known of some holds for the others."""
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    pages = [(i, f"http://a.org/u/{word(i)}/x") for i in range(60)] + [(100 + i, "http://a.org/about") for i in range(40)]
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(100 + i, 0) for i in range(40)], "page_id long, bad int")
    found = url_templates.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, rules=()).collect()
    assert {(r.template, r.verdict) for r in found} == {("a.org/u/*/x", "block"), ("a.org/about", "allow")} and len(found) == 100


def test_deep_branches_have_templates_of_their_own(spark):
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    pages = [(i, f"http://a.org/a/b/c/d/{'casino' if i < 30 else 'news'}/{word(i)}/{i}") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60) if i % 2], "page_id long, bad int")
    found = url_templates.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, rules=()).collect()
    assert {(r.template, r.verdict) for r in found} == {("a.org/a/b/c/d/casino/*/*", "block"), ("a.org/a/b/c/d/news/*/*", "allow")}


def test_branches_without_labels_follow_similar_siblings_only(spark):
    places = {"spam": 1, "about": None, "x/a": 1, "x/b": 1, "x/c": None, "x/good": 0, "y/a": 1, "y/b": None}
    pages = [(100 * k + i, f"http://a.org/{place}/{i}", bad) for k, (place, bad) in enumerate(places.items()) for i in range(60)]
    rows = spark.createDataFrame(pages, "page_id long, url string, bad int")
    found = {(r.template, r.verdict) for r in url_templates.filter_urls(rows, rows.where("bad is not null"), rules=()).collect()}
    assert found == {(f"a.org/{place}/*", "block" if bad else "allow") for place, bad in places.items()}
    pages = [(i, f"http://a.org/x/{'abc'[i % 3]}") for i in range(60)]  # what two branches share holds for the third
    labels = spark.createDataFrame([(i, 1) for i in range(60) if i % 3], "page_id long, bad int")
    found = url_templates.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, rules=()).collect()
    assert {r.verdict for r in found} == {"block"}


def test_empty_tables_and_clashing_columns(spark, scratch):
    """Extra columns named like those that the operators make or use change nothing; repeated rows all stay."""
    url = spark.createDataFrame([(1, "http://a.org/x", "h", "p", 5), (1, "http://a.org/x", "h", "p", 5), (None, None, None, None, None)],
                                "page_id long, url string, host string, path string, bad int")
    labels = url.select("page_id", "bad")
    assert sorted((r.page_id or 0, r.host) for r in url_templates.filter_urls(url, labels).collect()) == [(0, ""), (1, "a.org"), (1, "a.org")]
    vectors = spark.createDataFrame([(1, [1.0], 1, 9), (1, [1.0], 1, 9), (2, [2.0], 1, None)], "vec_id long, embedding array<float>, label int, id int")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_dedup.similar_vectors(vectors).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    chats = spark.createDataFrame([(1, '{"prompt": null, "response": "b"}', "x")] * 2 + [(None, None, None)], "conv_id long, record string, formatted string")
    assert sorted((r.conv_id or 0, r.n_turns) for r in chat_format.chat_digests(chats).collect() if r.n_turns) == [(1, 2), (1, 2)]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = spark.createDataFrame([(1, "a b", 3), (1, "a b", 3), (None, None, None), (2, "", 0)], "doc_id long, text string, Spans int")
    encoded = encode_pieces(texts, model)
    assert encoded.columns == ["doc_id", "text", "ids", "spans"] and sorted(len(r.ids) for r in encoded.collect())[:2] == [0, 0]
    for result in (url_templates.filter_urls(url.limit(0), labels.limit(0)), embedding_dedup.similar_vectors(vectors.limit(0)),
                   chat_format.chat_digests(chats.limit(0)), encode_pieces(texts.limit(0), model),
                   arc_to_warc.convert(spark.createDataFrame([], "content binary"), f"{scratch}/none")):
        assert result.count() == 0


def test_chat_layouts_and_control_strings():
    said = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\|"
    turns = [("user", said), ("assistant", said), ("assistant", "")]
    records = [{"messages": [{"role": r, "content": t} for r, t in turns]},
               {"conversations": [{"from": {"user": "human"}.get(r, "gpt"), "value": t} for r, t in turns]}]
    for record in records:
        assert chat_format.canonical_turns(json.dumps(record)) == turns
    text, mask = chat_format.write_turns(turns)
    assert chat_format.read_turns(text) == turns and [chat_format.plain(text[a:b]) for a, b in mask] == [said, ""]
    assert chat_format.canonical_turns('{"unknown": 1}') is chat_format.canonical_turns(None) is chat_format.canonical_turns("{") is None


@pytest.mark.parametrize("rule, squeeze", [(None, False), ("nmt_nfkc", False), ("nmt_nfkc", True)])
def test_pieces_equal_the_library_and_cover_the_text(rule, squeeze):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    if rule:
        rules = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
        model.normalizer_spec.remove_extra_whitespaces, model.normalizer_spec.add_dummy_prefix = squeeze, True
    model = model.SerializeToString()
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for text in ["", " ", "  two  words ", "\n", "▁ literal", "ＡＢ ① ﬁ", "日本\x00", "a\r\nb" * 400]:
        ids, spans = encoder.encode_with_spans(text)
        assert ids == encoder.encode(text) == library.encode(text) and len(spans) == len(ids)
        if ids and not rule:
            assert spans[0, 0] == 0 and spans[-1, 1] == len(text.encode()) and (spans[1:, 0] == spans[:-1, 1]).all()


def test_encoded_documents_say_where_their_pieces_come_from(spark):
    model, text = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "one two  threefold"
    pieces = sentencepiece.SentencePieceProcessor(model_file=model).encode(text, return_type="proto").pieces
    places = [(p.begin, p.end) for p in pieces]
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    assert [tuple(s) for s in corpus_pipeline.encoding(spark, docs, "").first().spans] == places
    assert encoding_digests(docs, model).first().spans_sha256 == hashlib.sha256(np.array(places, "<i4").tobytes()).hexdigest()


def test_spans_of_unknown_characters():
    """A model without byte pieces has one piece for all it does not know."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.byte_fallback = False
    for piece in model.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.UNUSED
    encoder, text = PieceEncoder(model.SerializeToString()), "one \U00013000\U00013001 two"
    ids, spans = encoder.encode_with_spans(text)
    assert encoder.library.unk_id() in ids and spans[-1, 1] == len(text.encode()) and (spans[1:, 0] == spans[:-1, 1]).all()
