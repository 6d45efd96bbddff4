"""License notices in texts, found by an exact set-similarity join with notice templates.

A template matches a block of as many words when the block holds at least ``min_containment`` of the
template's different words. Words are ordered by how rare they are in the whole corpus: a matching
block must hold one of the template's rarest few, so only their places are looked at. Fixed phrases
are located word for word from the same places. Templates that share most of their words are rivals: a
block must hold the words that set a template apart from its rivals, and the best fitting one is reported.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.llm.words import NOT_ALPHANUMERIC, Runs, chunks, runs

#: Phrases that name a license wherever their words stand one after another.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

GNU = "this work is licensed under the gnu {}general public license{}"
CREATIVE_COMMONS = "this work is licensed under a creative commons attribution {} license"
NC = ["noncommercial", "non commercial"]
SA = ["sharealike", "share alike"]
ND = ["noderivatives", "noderivs", "no derivatives", "no derivative works"]

#: Opening words of public license notices, in each spelling.
TEMPLATES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "apache-2": ["licensed under the apache license version 2 0 you may not use this file except in compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "gpl": [GNU.format("", "")],
    "gpl-2": [GNU.format("", " version 2")],
    "gpl-3": [GNU.format("", " version 3")],
    "lgpl": [GNU.format("lesser ", "")],
    "lgpl-2.1": [GNU.format("lesser ", " version 2 1")],
    "lgpl-3": [GNU.format("lesser ", " version 3")],
    "agpl-3": [GNU.format("affero ", " version 3")],
    "cc-by": ["this work is licensed under a creative commons attribution license"],
    "cc-by-nc": [CREATIVE_COMMONS.format(nc) for nc in NC],
    "cc-by-sa": [CREATIVE_COMMONS.format(sa) for sa in SA],
    "cc-by-nd": [CREATIVE_COMMONS.format(nd) for nd in ND],
    "cc-by-nc-sa": [CREATIVE_COMMONS.format(f"{nc} {sa}") for nc in NC for sa in SA],
    "cc-by-nc-nd": [CREATIVE_COMMONS.format(f"{nc} {nd}") for nc in NC for nd in ND],
}


def corpus_words(text: pa.Array) -> Iterator[Runs]:
    for chunk in chunks(text):
        yield runs(chunk.lowered(), NOT_ALPHANUMERIC)


def word_frequencies(documents: DataFrame, vocabulary: list[str], text_column: str = "text") -> dict[str, int]:
    """How often each word of a given vocabulary stands in all texts."""
    wanted = pa.array([w.encode() for w in vocabulary], pa.large_binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for words in corpus_words(batch.column(0)):
                known = pc.fill_null(pc.index_in(words.distinct, wanted), len(wanted)).to_numpy()
                total += np.bincount(known[words.codes], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary), pa.array(total[:-1])], ["word", "n"])

    counted = documents.select(text_column).mapInArrow(count, "word string, n bigint")
    return {word: n for word, n in counted.groupBy("word").agg(F.sum("n")).collect()}


class Template:
    """A template's words as numbers that grow with their frequency in the corpus."""

    def __init__(self, label: str, words: list[int], min_containment: float):
        self.label, self.words = label, np.array(words)
        self.different = np.unique(self.words)
        self.needed = math.ceil(min_containment * len(self.different) - 1e-9)
        self.prefix = self.different[: len(self.different) - self.needed + 1]
        self.rivals: set[str] = set()
        self.marks = self.different[:0]

    def set_apart(self, others: list[Template], min_containment: float) -> None:
        """Note the labels of templates that share most words, and the words that some of them lack."""
        for other in others:
            shared = len(np.intersect1d(self.different, other.different))
            if other.label != self.label and shared >= min_containment * min(len(self.different), len(other.different)):
                self.rivals.add(other.label)
                self.marks = np.union1d(self.marks, np.setdiff1d(self.different, other.different))

    def phrase_starts(self, words: np.ndarray, at: int, low: int, high: int) -> list[int]:
        """Where the template stands word for word, with the word at ``at`` in it, within [low, high)."""
        starts = at - np.flatnonzero(self.words == words[at])
        n = len(self.words)
        return [int(s) for s in starts if s >= low and s + n <= high and np.array_equal(words[s : s + n], self.words)]

    def best_block(self, words: np.ndarray, at: int, low: int, high: int) -> tuple[float, int] | None:
        """Containment and start of the best block around ``at``, if any holds enough words."""
        n = len(self.words)
        low, high = max(low, at - n + 1), min(high, at + n)
        present = np.isin(words[low:high], self.different)
        if present.sum() < self.needed or not np.isin(self.marks, words[low:high]).all():
            return None
        blocks = ((s, words[s : min(s + n, high)]) for s in range(low, at + 1))
        held = ((len(np.unique(w[np.isin(w, self.different)])), -s) for s, w in blocks if np.isin(self.marks, w).all())
        most, start = max(held, default=(0, 0))
        return (most / len(self.different), -start) if most >= self.needed else None


def best_fitting(places: list[tuple[tuple, Template]]) -> list[tuple]:
    """The places without those where a rival template holds more words of mostly the same block."""
    kept, by_text = [], defaultdict(list)
    for place, template in places:
        by_text[place[0]].append((place, template, round(place[3] * len(template.different))))
    for found in by_text.values():
        for place, template, held in found:
            n = len(template.words)
            if not any(
                more > held and other.label in template.rivals
                and 2 * (min(p[1] + len(other.words), place[1] + n) - max(p[1], place[1])) > min(n, len(other.words))
                for p, other, more in found
            ):
                kept.append(place)
    return kept


PLACES_TYPE = "struct<n_words:bigint,places:array<struct<label:string,start:bigint,containment:double,phrase:boolean>>>"


def scan_licenses(
    documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
    min_containment: float = 0.8, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each document's id, number of words and the places of license notices in its whole text.

    A place has the license's label, its first word counted from 0, the share of the template's
    words found there, and whether it is a phrase standing word for word. Overlapping blocks of one
    template are reported once, as the best of them. One row per input row; a null or empty text has
    no words and no places.
    """
    spellings = [(label, t) for label, texts in templates.items() for t in texts]
    texts = [*[t for _, t in spellings], *phrases.values()]
    frequencies = word_frequencies(documents, sorted({w for t in texts for w in t.split()}), text_column)
    order = sorted(frequencies, key=lambda w: (frequencies[w], w))
    numbers = {w: i for i, w in enumerate(order)}
    known = pa.array([w.encode() for w in order], pa.large_binary())
    blocks = [Template(label, [numbers[w] for w in t.split()], min_containment) for label, t in spellings if numbers]
    for template in blocks:
        template.set_apart(blocks, min_containment)
    exact = [Template(label, [numbers[w] for w in t.split()], 1.0) for label, t in phrases.items() if numbers]

    def places_in(words: np.ndarray, text_of: np.ndarray, first: np.ndarray) -> list[tuple[int, int, str, float, bool]]:
        found = set()
        for template in exact:
            for at in np.flatnonzero(np.isin(words, template.prefix)):
                text = text_of[at]
                for start in template.phrase_starts(words, at, first[text], first[text + 1]):
                    found.add((int(text), start, template.label, 1.0, True))
        near = np.flatnonzero(np.isin(words, np.concatenate([t.prefix for t in blocks]))) if blocks else []
        fitting = []
        for template in blocks:
            last, own = None, set()
            for at in near[np.isin(words[near], template.prefix)]:
                text = text_of[at]
                best = template.best_block(words, at, first[text], first[text + 1])
                if best is None:
                    continue
                place = (int(text), best[1], template.label, best[0], False)
                if last and last[0] == text and best[1] < last[1] + len(template.words):
                    if best[0] <= last[3]:
                        continue
                    own.discard(last)
                own.add(place)
                last = place
            fitting += [(place, template) for place in own]
        return sorted(found.union(best_fitting(fitting)))

    def scan(text: pa.Array) -> pa.Array:
        n_words, ends, places, row = [], [0], [], 0
        for words in corpus_words(text):
            token = pc.fill_null(pc.index_in(words.distinct, known), -1).to_numpy()[words.codes]
            found = places_in(token, words.text_of, words.first)
            n_words.append(words.per_text)
            per_text = np.bincount([p[0] for p in found], minlength=len(words.texts)) if found else np.zeros(len(words.texts), int)
            ends.extend(len(places) + np.cumsum(per_text))
            places += [(label, int(start - words.first[t]), share, phrase) for t, start, label, share, phrase in found]
        columns = list(zip(*places)) or [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.float64(), pa.bool_()]
        rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["label", "start", "containment", "phrase"])
        counts = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
        return pa.StructArray.from_arrays([counts, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)], ["n_words", "places"])

    found = documents.select(F.col(id_column).alias("doc_id"), arrow_udf(scan, PLACES_TYPE)(F.col(text_column)).alias("found"))
    return found.select("doc_id", "found.*")
