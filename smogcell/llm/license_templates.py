"""License texts and notices by templates with optional and replaceable wording.

A template is plain wording with markup: ``[[...]]`` may be missing, ``{{n}}`` stands for up
to n words of any kind. Each compiles into an automaton over words, which accepts a stretch
of text only if all other wording is there, in order and without gaps: a license with one
condition changed is not accepted. Words are compared by hash; an automaton starts only where one of its possible first words stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.llm.hashing import Words, word_blocks
from smogcell.llm.license_texts import NOTICES, PHRASES, TEXTS
from smogcell.session import table_path

#: ASCII characters other than letters and digits stand between words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Template:
    """The automaton of one template: for each state the words that lead on, and where to."""

    def __init__(self, markup: str):
        self.steps, self.skips, open_at = [], {}, []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", markup.lower()):
            if token == "[[":
                open_at.append(len(self.steps))
            elif token == "]]":
                self.skips.setdefault(open_at.pop(), []).append(len(self.steps))
            elif token[0] == "{":
                for _ in range(int(token[2:-2])):
                    self.skips.setdefault(len(self.steps), []).append(len(self.steps) + 1)
                    self.steps.append(None)
            else:
                self.steps += map(int, next(word_blocks(pa.array([token]), True, SEPARATORS)).hashes)
        self.first = np.array([self.steps[s] for s in self._reach({0})], np.uint64)

    def _reach(self, states: set[int]) -> set[int]:
        """The states and those that skipping optional wording leads to."""
        todo, found = list(states), set(states)
        while todo:
            new = [s for s in self.skips.get(todo.pop(), ()) if s not in found]
            todo += new
            found.update(new)
        return found

    def match(self, words: np.ndarray) -> int:
        """Number of words in the longest accepted stretch from the first word on; 0 if there is none."""
        states, longest = self._reach({0}), 0
        for n, word in enumerate(words[: len(self.steps)].tolist(), 1):
            states = self._reach({s + 1 for s in states if s < len(self.steps) and self.steps[s] in (None, word)})
            if not states:
                break
            if len(self.steps) in states:
                longest = n
        return longest


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = PHRASES + TEXTS + NOTICES, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``matches``.

    ``matches`` lists every place where a template is accepted: ``template`` (its number in
    ``templates``), ``label``, ``first`` word, ``count`` of words and ``score``, the matched share
    of the template's full wording. Words are runs of letters A-Z (taken as a-z), digits and all
    characters beyond ASCII. Null and empty texts have no words; every row is returned, whatever
    its id.
    """
    kind = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("first", pa.int64()),
                               ("count", pa.int64()), ("score", pa.float64())]))

    def places(words: Words, automata: list[Template]) -> list[list[dict]]:
        found = [[] for _ in range(words.last - words.first)]
        for number, automaton in enumerate(automata):
            for at in np.flatnonzero(np.logical_or.reduce([words.hashes == w for w in automaton.first])).tolist():
                row = int(np.searchsorted(words.bounds, at, side="right")) - 1
                if count := automaton.match(words.hashes[at : words.bounds[row + 1]]):
                    found[row].append({"template": number, "label": templates[number][0], "first": at - int(words.bounds[row]),
                                       "count": count, "score": count / len(automaton.steps)})
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [Template(markup) for _, markup in templates]
        for batch in batches:
            for words in word_blocks(batch.column(1), True, SEPARATORS):
                yield pa.RecordBatch.from_arrays([batch.column(0)[words.first : words.last], pa.array(np.diff(words.bounds)),
                                                  pa.array(places(words, automata), kind)], ["doc_id", "n_words", "matches"])

    return docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")).mapInArrow(
        scan, "doc_id long, n_words long, matches array<struct<template:int,label:string,first:long,count:long,score:double>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document holds or names, by short phrases, notices and whole texts."""
    found = scan_licenses(spark.read.parquet(table_path(folder, "documents")))
    joined = "array_join(array_sort(array_distinct(transform({}, m -> m.label))), ',')"
    return (found.withColumn("base", F.expr(f"filter(matches, m -> m.template < {len(PHRASES)})"))
            .selectExpr("doc_id", "n_words", "cast(size(base) as long) as n_base",
                        "array_min(transform(base, m -> m.first)) as first_word", "array_max(transform(base, m -> m.first)) as last_word",
                        joined.format("base") + " as base_labels", joined.format("matches") + " as labels",
                        "coalesce(array_max(transform(matches, m -> m.score)), 0D) as score"))
