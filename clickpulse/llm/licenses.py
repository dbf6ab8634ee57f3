"""Licence scans: the rarest licence words of a file point to the templates it may hold.

Document frequencies of all licence words are counted over the whole corpus.
Each template is looked up by its rarest words.  Every place of such a word
proposes a start; only starts on which the words agree are looked at, exactly
for phrases and with room for added or missing words for long texts.  The
template counts when all its words stand there, or, for long texts, when most do
in the same order and the mandatory key phrases are present word for word.

Words are in lower case without punctuation.  Null and empty texts hold no licence.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import annotate
from clickpulse.llm.words import words_of


@dataclass(frozen=True)
class Template:
    """A licence phrase; ``exact`` ones need every word, others ``LEAST_SHARE`` and the ``key`` phrases."""

    label: str
    text: str
    exact: bool = True
    key: tuple[str, ...] = ()

    @property
    def words(self) -> tuple[bytes, ...]:
        return tuple(words_of(self.text.encode()))


# Phrases whose places are counted.
PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)
# Sentences of well-known licences that name or stand for them.
SENTENCES = (
    Template("gpl", "GNU General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl-2", "Mozilla Public License, version 2.0"),
    Template(
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the software without restriction",
        exact=False,
        key=("permission is hereby granted free of charge",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        exact=False,
        key=("redistribution and use", "source and binary forms"),
    ),
)
LEAST_SHARE = 0.8
ANCHORS = 4  # rarest words of a template by which it is looked up
LEAST_AGREEING = 0.5  # of the rarest words of a long template
LEAST_ROOM, ROOM_SHARE = 3, 0.1  # words that a long text may have more or fewer, and their share of the template


def licence_words(templates: tuple[Template, ...]) -> list[bytes]:
    return sorted({w for t in templates for w in t.words})


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each licence word stands, over all of ``docs``."""
    wanted = frozenset(licence_words(templates))

    def make():
        return lambda texts: {"word": [sorted(w.decode() for w in wanted.intersection(words_of(t))) for t in texts]}

    found = annotate(docs, text_col, make, "word array<string>", [])
    counts = found.select(F.explode("word").alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in wanted} | {r["word"].encode(): r["count"] for r in counts}


def in_order(wanted: tuple[bytes, ...], words: list[bytes]) -> int:
    """How many of the wanted words stand among ``words`` in the same order, at most."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(wanted):
        places[w] = places.get(w, 0) | 1 << i
    every = left = (1 << len(wanted)) - 1
    for w in words:
        hit = left & places.get(w, 0)
        left = ((left + hit) | (left - hit)) & every
    return len(wanted) - left.bit_count()


class LicenseIndex:
    """Postings (template, position) of the rarest words of each template."""

    def __init__(self, templates: tuple[Template, ...], frequencies: dict[bytes, int]):
        self.templates = [(t, t.words, tuple(b" %b " % b" ".join(words_of(k.encode())) for k in t.key)) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.anchors: list[int] = []
        for n, (_, words, _) in enumerate(self.templates):
            rare = sorted(range(len(words)), key=lambda i: (frequencies.get(words[i], 0), -len(words[i]), i))[:ANCHORS]
            self.anchors.append(len(rare))
            for i in rare:
                self.postings.setdefault(words[i], []).append((n, i))

    def _starts(self, joined: bytes) -> dict[int, list[tuple[int, int]]]:
        """For each template, the (start, position) that each place of its rarest words proposes."""
        starts: dict[int, list[tuple[int, int]]] = {}
        for rare, postings in self.postings.items():
            sought, place, seen = b" %b " % rare, 0, 0
            at = joined.find(sought)
            while at >= 0:
                place += joined.count(b" ", seen, at)
                seen = at
                for n, i in postings:
                    starts.setdefault(n, []).append((place - i, i))
                at = joined.find(sought, at + len(sought) - 1)
        return starts

    def _agreed(self, n: int, starts: list[tuple[int, int]]) -> list[int]:
        """Starts that the template's rarest words share, the first of those close together."""
        if self.templates[n][0].exact:
            return [s for s, votes in Counter(s for s, _ in starts).items() if votes == self.anchors[n]]
        room = self.room(n)
        least = max(1, math.ceil(LEAST_AGREEING * self.anchors[n]))
        starts.sort()
        votes: Counter[int] = Counter()
        agreed, oldest = [], 0
        for start, i in starts:
            votes[i] += 1
            while starts[oldest][0] < start - room:
                gone = starts[oldest][1]
                votes[gone] -= 1
                if not votes[gone]:
                    del votes[gone]
                oldest += 1
            if len(votes) >= least and (not agreed or start > agreed[-1] + 2 * room):
                agreed.append(starts[oldest][0])
        return agreed

    def room(self, n: int) -> int:
        return LEAST_ROOM + int(ROOM_SHARE * len(self.templates[n][1]))

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[str, int, int, float]]]:
        """How many words the text has, and (label, first word, end, share of words in place) of each licence."""
        words = words_of(text)
        found = []
        for n, starts in self._starts(b" %b " % b" ".join(words)).items():
            template, wanted, keys = self.templates[n]
            for start in self._agreed(n, starts):
                if template.exact:
                    share = float(start >= 0 and tuple(words[start : start + len(wanted)]) == wanted)
                else:
                    here = words[max(0, start - self.room(n)) : max(0, start + len(wanted) + self.room(n))]
                    near = b" %b " % b" ".join(here)
                    share = in_order(wanted, here) / len(wanted) * all(k in near for k in keys)
                if share >= (1.0 if template.exact else LEAST_SHARE):
                    found.append((template.label, max(0, start), min(len(words), start + len(wanted)), share))
        return len(words), sorted(found, key=lambda f: (f[1], f[0]))


def read_templates(table: DataFrame) -> tuple[Template, ...]:
    """Templates from a table with ``label``, ``text``, ``exact`` and ``key`` (an array of phrases).

    Every task holds all of them, so the table should have some thousands of rows at most.
    """
    rows = table.where("label is not null and text is not null").select("label", "text", "exact", "key").distinct()
    found = (Template(r["label"], r["text"], r["exact"] is not False, tuple(k for k in r["key"] or () if k)) for r in rows.collect())
    return tuple(t for t in found if t.words)


def scan_licenses(
    docs: DataFrame, keep: list[str], text_col: str = "text", templates: tuple[Template, ...] = PHRASES + SENTENCES
) -> DataFrame:
    """The ``keep`` columns, ``n_words`` and ``licenses``: (label, first word, end, share) of each place found."""
    shared = docs.sparkSession.sparkContext.broadcast(document_frequencies(docs, templates, text_col))
    names = ("label", "first_word", "end_word", "share")

    def make():
        index = LicenseIndex(templates, shared.value)

        def work(texts):
            scanned = [index.scan(t) for t in texts]
            return {"n_words": [n for n, _ in scanned], "licenses": [[dict(zip(names, f)) for f in fs] for _, fs in scanned]}

        return work

    fields = "n_words bigint, licenses array<struct<label:string,first_word:bigint,end_word:bigint,share:double>>"
    return annotate(docs, text_col, make, fields, keep)
