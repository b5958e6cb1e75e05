"""Inputs that once stopped a job or were judged by half of the rules. All of them are made up for the tests."""

from __future__ import annotations

import gzip
import json
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from smogcell.llm import arc_to_warc, chat_format, embedding_dedup, jaccard_join, license_templates, license_texts, quality_ledger, substring_dedup


def test_columns_may_have_any_name(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "a", 1), (2, text, "b", 2)], "doc_id long, text string, repeats string, id int")
    assert {r.doc_id: (r.n_removed, r.repeats) for r in substring_dedup.remove_repeats(docs).collect()} == {1: (0, "a"), 2: (60, "b")}


def test_only_equal_sets_link_at_a_hundred_percent(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "A B C D"), (3, "a b c d e"), (4, "a b c d a b c")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs, percent=100, size=3).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


@pytest.mark.parametrize("percent", [60, 90])
def test_answers_derived_from_one_set_are_those_of_all_pairs(percent):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 60, 60, dtype=np.uint64)
    sets = [np.unique(np.r_[base[rng.random(60) < rng.choice([0.5, 0.97])], rng.integers(0, 1 << 60, rng.integers(1, 6), dtype=np.uint64)]) for _ in range(90)]
    root = jaccard_join._connect(np.array([len(s) for s in sets]), np.concatenate(sets), percent)
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
    expected = list(range(len(sets)))
    for _ in sets:
        for i, j in links:
            expected[i] = expected[j] = min(expected[i], expected[j])
    assert root.tolist() == expected and len(set(expected)) > 1


@pytest.mark.parametrize("record, turns", [
    ({"prompt": 5, "response": None}, [("user", "5"), ("assistant", "")]),
    ({"prompt": "\ud800x", "response": "y"}, [("user", "�x"), ("assistant", "y")]),
    ({"id": 7, "meta": {"\ud800": 1}, "messages": [{"role": "user", "content": "a", "at": 1}, {"role": "assistant"}]}, [("user", "a"), ("assistant", "")]),
    ({"instruction": "a", "input": "b", "output": "c", "id": 1}, [("system", "a"), ("user", "b"), ("assistant", "c")]),
    ({"messages": ["a", {"role": "user", "content": "b"}]}, None),
    ({"messages": []}, None),
    ([{"prompt": "a", "response": "b"}], None),
])
def test_chat_records_with_odd_values_and_further_fields(record, turns):
    assert chat_format.canonical_turns(json.dumps(record)) == turns


def test_deeply_nested_records_have_no_layout():
    assert chat_format.canonical_turns('{"prompt": ' + "[" * 200_000) is None


def test_archives_of_many_members_are_read_in_one_go():
    record = lambda i: f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1000\r\n\r\n{i:01000}\r\n\r\n".encode()
    data, start = b"".join(gzip.compress(record(i), 0) for i in range(20_000)), time.monotonic()
    found = [int(block) for _, block in arc_to_warc.warc_records(data)]
    assert found == list(range(20_000)) and time.monotonic() - start < 20


def _filled(markup):
    return re.sub(r"\{\{\d+\}\}", "X", markup).replace("[[", "").replace("]]", "")


def test_a_license_with_one_changed_condition_is_another_license(spark):
    whole = {label: _filled(markup) for label, markup in license_texts.TEXTS}
    changed = [("mit", "shall be included in all copies", "may be left out of all copies"), ("bsd-3-clause", "without specific", "with general"),
               ("isc", "with or without fee", "without fee"), ("zlib", "must not be misrepresented as", "may be misrepresented as")]
    texts = [*whole.items(), *((f"not {label}", re.sub(r"\s+", " ", whole[label]).replace(old, new)) for label, old, new in changed)]
    docs = spark.createDataFrame([(i, f"Copyright 2020 A. Writer\n\n{t.lower()}") for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: {m.label for m in r.matches} for r in license_templates.scan_licenses(docs).collect()}
    assert all(found[i] == ({label} if label in whole else set()) for i, (label, _) in enumerate(texts))


def test_vectors_in_several_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 24))
    data = np.concatenate([centres[rng.integers(0, 8, 300)] + rng.normal(0, 0.27, (300, 24)), centres[:1].repeat(5, 0)])
    rows = [(i, [float(x) for x in v], "a") for i, v in enumerate(data)] + [(900, [1.0, 0.0], "a"), (901, [2.0, 0.1], "a")]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & ~np.eye(len(data), dtype=bool)
    root = np.arange(len(data))
    for _ in root:
        root = np.minimum(root, np.where(links, root, len(root)).min(axis=1))
    assert 1 < len(set(root)) < len(root) and (found.pop(900), found.pop(901)) == ((1, 900), (1, 900))
    assert found == {i: (int(links[i].sum()), int(root[i])) for i in range(len(data))}


def test_quality_columns_and_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(80))
    texts = [good, "few words", good + " #" * 30, "\n".join(["same line here"] * 30), "\n".join([good, "a b", "a b", "a b", "a b"]), None]
    found = {r.doc_id: r for r in quality_ledger.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select(
        "*", (~quality_ledger.passes("base-1")).alias("base_failed"), quality_ledger.passes("web-1").alias("kept")).collect()}
    assert [found[i].n_symbols for i in range(6)] == [0, 0, 30, 0, 0, 0] and [found[i].n_dup_lines for i in range(6)] == [0, 0, 0, 29, 3, 0]
    assert [found[i].base_failed for i in range(6)] == [False, True, False, True, False, True]
    assert [found[i].kept for i in range(6)] == [True, False, False, False, False, False]


@pytest.mark.parametrize("empty", [False, True])
def test_the_whole_pipeline(spark, scratch, empty):
    """Each stage takes effect; an empty table passes through all of them."""
    text = lambda k: " ".join(f"{k}word{i}" for i in range(120))
    shared = " ".join(f"shared{i}" for i in range(60))
    texts = ["too short", text("a"), text("a") + " more", text("b") + " " + shared, text("c") + " " + shared, text("d")]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    (docs.limit(0) if empty else docs).write.parquet(f"{scratch}/pipeline-{empty}/documents.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/pipeline-{empty}").collect()
    sizes = {r.doc_id: r.n_tokens for r in found}
    if empty:
        assert not found
    else:
        assert sizes and set(sizes) <= {1, 3, 4, 5} and (4 not in sizes or 3 not in sizes or sizes[4] < sizes[3])
