"""Shared lines, missing middles and repeating stretches, against brute-force versions on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from smogcell.llm import fill_in_middle, line_dedup, periodic_runs
from smogcell.llm.hashing import word_blocks

SCHEMA = "doc_id long, text string, n string, Runs string, n_lines int"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", "\n", " \t\n\v", "one", "é ß 日本\nÉ ß 日本", "a\r\nb", "<P> a marker", "x" * 3000]


def _frame(spark, texts):
    """The texts with columns whose names the operators use themselves; one row has no id and one comes twice."""
    rows = [(i, t, "kept?", "kept?", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[-1], "kept?", "kept?", 7)], SCHEMA).repartition(3)


def _line_texts():
    rng = random.Random(5)
    common = ["Home | News", "  home | news\t", "ÉCOLE", "école", "École", "All rights reserved"]
    return ODD + ["\n".join(rng.choice(common + [f"line {rng.randrange(400)}"] * 5) for _ in range(rng.randrange(9))) for _ in range(150)]


def _without_common_lines(texts, least):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(A_TO_Z)
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    return [None if t is None else "\n".join(line for line in t.split("\n") if held[key(line)] < least) for t in texts]


def test_common_lines_go_however_the_batches_fall(spark, scratch):
    texts = _line_texts()
    docs, counted = _frame(spark, texts), [*texts, texts[-1], texts[-1]]
    for count in (1, 6):
        runs = f"{scratch}/lines-{count}"
        for batch in range(count):
            part = docs.where(f"pmod(hash(text), {count}) = {batch}")
            for _ in range(2):  # adding a batch again changes nothing
                line_dedup.add_batch(part, runs, batch)
        found = line_dedup.drop_lines(docs, line_dedup.common_lines(spark, runs)).collect()
        expected = _without_common_lines(counted, 10)
        assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in found) == sorted(
            (i > len(texts), 0 if i > len(texts) else min(i, len(texts) - 1), t or "") for i, t in enumerate(expected))
        assert all(r.n_lines == len((texts[r.doc_id] or "").split("\n")) for r in found if r.doc_id is not None)
        assert sum(r.n_dropped for r in found) > 50 and {r.n for r in found} == {"kept?"}


def test_line_runs_are_merged_level_by_level(spark, scratch):
    docs = spark.createDataFrame([("same",)], "text string")
    for batch in range(9):
        line_dedup.add_batch(docs, f"{scratch}/levels", batch)
    assert line_dedup._runs(spark, f"{scratch}/levels") == [(0, 3), (4, 7), (8, 8)]
    assert line_dedup.common_lines(spark, f"{scratch}/levels", 9).count() == 1
    assert line_dedup.common_lines(spark, f"{scratch}/levels", 10).count() == 0


def test_middles_are_moved_and_can_be_put_back(spark):
    texts = ODD + ["".join(random.Random(i).choices("ab é日\n\U0001f600", k=i)) for i in range(200)]
    docs = fill_in_middle.fill_in_middle(_frame(spark, texts))
    forms = Counter()
    for row in docs.select("*", fill_in_middle.restored(docs["text"], docs["form"]).alias("back")).collect():
        text = texts[-1 if row.doc_id is None else row.doc_id]
        forms[row.form] += 1
        assert row.back == text and row.n == len(text or "") and row.Runs == "kept?"
        if row.form != "plain":
            a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
            parts = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
            assert row.text == parts[row.form]
    assert forms["psm"] > forms["spm"] > 10 and forms["plain"] > 10


def test_long_texts_are_cut_block_by_block(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 10)
    texts = ["日本é" * 9, "ab", "", "0123456789", "é" * 40]
    for first, second in [(0, 0), (3, 20), (100, 100), (5, 6)]:
        found = fill_in_middle._cut(pa.array(texts), np.full(5, first), np.full(5, second))
        assert [p.to_pylist() for p in found] == [[t[a:b] for t in texts] for a, b in [(0, first), (first, second), (second, None)]]


def _all_runs(words):
    """Every stretch of 6 words or more that holds four rounds of its smallest period, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q) and i > start:
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def _looping_texts():
    rng, texts = random.Random(6), []
    for i in range(400):
        text = []
        while len(text) < i:
            part = [rng.choice("ab" if i % 2 else "abcdefgh") for _ in range(rng.randrange(1, 12))]
            text += part * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(" ".join(text))
    return texts


def test_all_runs_are_found():
    texts = _looping_texts()
    words = next(word_blocks(pa.array(texts)))
    assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == [(i, *run) for i, t in enumerate(texts) for run in _all_runs(t.split())]


def test_one_round_of_each_run_stays(spark):
    texts = ODD + ["a  b\n" * 5, "x y " * 2] + _looping_texts()[::9]
    for row in periodic_runs.collapse_runs(_frame(spark, texts)).collect():
        text = texts[-1 if row.doc_id is None else row.doc_id]
        words, runs = (text or "").split(), _all_runs((text or "").split())
        gone = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert [(r.start, r.period, r.length) for r in row.runs] == runs
        assert row.text == (" ".join(w for i, w in enumerate(words) if i not in gone) if runs else text)


def test_the_run_with_most_rounds_is_named(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 6 + "d e " * 6), (2, "a b c"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(found[1])[1:6] == (3, 8, 6, 1, 6000) and tuple(found[2])[1:6] == tuple(found[3])[1:6] == (0, None, None, None, None)
    assert found[1].runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n14,12,2\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"a b c d e").hexdigest()


@pytest.mark.parametrize("texts", [[], [None]])
def test_nothing_to_do(spark, scratch, texts):
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    runs = f"{scratch}/nothing-{len(texts)}"
    assert line_dedup.common_lines(spark, runs).count() == 0
    line_dedup.add_batch(docs, runs, 0)
    for found in (line_dedup.drop_lines(docs, line_dedup.common_lines(spark, runs)), fill_in_middle.fill_in_middle(docs), periodic_runs.collapse_runs(docs)):
        assert [r.text for r in found.collect()] == texts
