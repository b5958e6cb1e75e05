"""Document operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from smogcell.llm import jaccard_join, license_templates, quality_ledger, source_mixing, substring_dedup

SCHEMA = "doc_id long, text string, source string, n_words string"


def _texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base, odd = make(70), make(200).split(), [None, "", " \n\t ", "one", "two words", "é ß 日本"]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 90, 150)]
    copies = [make(80)] * 4
    return odd + [make(60) + " " + shared + "\n" + make(30), shared + " " + make(5), *near, *copies, "same " * 300, "same " * 120]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "kept?") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_passages_go(docs):
    texts, width = dict(enumerate(_texts())), 50
    first = {}
    for i, t in texts.items():
        w = (t or "").split()
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k : k + width]), i)
    for row in substring_dedup.remove_repeats(docs).collect():
        w = (texts[row.doc_id] or "").split()
        gone = {j for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < row.doc_id for j in range(k, k + width)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert " ".join((row.text or "").split()) == kept and (gone or row.text == texts[row.doc_id])


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5), (50, 1)])
def test_similar_documents_are_grouped(docs, percent, size):
    texts = dict(enumerate(_texts()))
    def grams(t):
        w = (t or "").lower().split()
        return {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    sets, root = {i: grams(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, percent, size).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in texts}


def test_quality_measurements(docs):
    texts = dict(enumerate(_texts()))
    for row in quality_ledger.ledger(docs).collect():
        w = (texts[row.doc_id] or "").split()
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        seen = Counter(runs)
        assert row.n_words == len(w) and row.word_chars == sum(map(len, w))
        assert row.n_repeat_words == len({j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 3)})
        assert row.failures & 1 == (len(w) < 50)


def test_ablations_count_what_one_rule_decides(docs):
    entries = quality_ledger.ledger(docs)
    kept = entries.where(quality_ledger.passes("base-1")).count()
    found = {r.rule: r for r in quality_ledger.ablations(entries, "base-1").collect()}
    assert all(r.kept_without == kept + r.failed_alone for r in found.values())


def test_mix_meets_its_targets(docs):
    rows = source_mixing.mix_sources(docs, block_words=16).collect()
    total = sum(r.size for r in rows)
    assert len(rows) == len(_texts()) and abs(sum(r.taken for r in rows) - total) <= 4
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    sources = {r.doc_id: r.source for r in docs.collect()}
    for source in set(sources.values()):
        own = [r for r in rows if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_license_templates(spark):
    texts = ["Released under the MIT License.", "Licensed under the terms of the MIT license", "under the GNU General Public License, version 3",
             "under the GNU Lesser General Public License, version 3", "Copyright 2020 A. Writer. All rights reserved", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r.doc_id: sorted({m.label for m in r.matches}) for r in license_templates.scan_licenses(rows).collect()}
    assert labels == {0: ["mit"], 1: ["mit"], 2: ["gpl-3"], 3: ["lgpl-3"], 4: ["all-rights-reserved"], 5: [], 6: []}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (substring_dedup.remove_repeats(none), jaccard_join.similar_documents(none), quality_ledger.ledger(none),
                   source_mixing.mix_sources(none), license_templates.scan_licenses(none)):
        assert result.count() == 0
