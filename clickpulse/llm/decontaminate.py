"""Documents that hold benchmark passages, found by greedy string tiling.

Runs of ``tile_words`` words that a document shares with a benchmark item are
seeds; a running Karp-Rabin hash over word numbers finds them.  Neighbouring
seeds grow into matches, the longest match not yet covered is marked again and
again, and the share of the item's words so covered decides.  Reordered
passages keep their tiles, so they are caught too.

Words are compared in lower case without punctuation.  Items and documents
shorter than a tile (null and empty texts among them) match nothing.  Repeated
items count once for each id, and repeated documents are each judged.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import annotate, quoted
from clickpulse.llm.words import words_of

TILE_WORDS = 5
LEAST_COVERAGE = 0.8
BLOCK_WORDS = 2_000_000  # benchmark words looked up in one pass over the documents
_BASE = np.uint64(0x9E3779B97F4A7C15)


def running_hash(numbers: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2**64, of each run of ``size`` word numbers."""
    out = np.zeros(max(0, len(numbers) - size + 1), np.uint64)
    for i in range(size):
        out = out * _BASE + numbers[i : i + len(out)]
    return out


def _outside(matches: np.ndarray, start: np.ndarray, taken: int, size: int) -> np.ndarray:
    """What is left of matches (item word, document word, length) when ``taken`` words from offset ``start`` go."""
    length = matches[:, 2]
    before = np.column_stack([matches[:, :2], np.minimum(length, start)])
    skipped = np.maximum(0, start + taken)
    after = np.column_stack([matches[:, 0] + skipped, matches[:, 1] + skipped, length - skipped])
    parts = np.concatenate([before, after])
    return parts[parts[:, 2] >= size]


def tiles(matches: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """The longest matches that do not overlap, chosen one after the other; the first in the document among equals."""
    done: list[tuple[int, int, int]] = []
    while len(matches):
        longest = matches[matches[:, 2] == matches[:, 2].max()]
        i, j, n = longest[np.lexsort((longest[:, 0], longest[:, 1]))[0]].tolist()
        done.append((i, j, n))
        matches = _outside(matches, i - matches[:, 0], n, size)
        matches = _outside(matches, j - matches[:, 1], n, size)
    return done


class Benchmark:
    """The seeds of benchmark items, to be looked up in documents."""

    def __init__(self, items: list[tuple[int, str]], size: int = TILE_WORDS, least: float = LEAST_COVERAGE):
        self.size, self.least = size, least
        texts = [(i, w) for i, t in items if len(w := words_of((t or "").encode("utf-8", "replace"))) >= size]
        self.ids, self.lengths = [i for i, _ in texts], [len(w) for _, w in texts]
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, ws in texts for w in ws}), 1)}
        hashes = [running_hash(np.array([self.numbers[w] for w in ws], np.uint64), size) for _, ws in texts]
        self.words = [np.array([self.numbers[w] for w in ws], np.uint64) for _, ws in texts]
        self.hashes = hashes
        seeds = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])[order]
        self.at = np.concatenate([*map(np.arange, map(len, hashes)), np.zeros(0, np.int64)])[order].astype(int)

    def _likely(self, hashes: np.ndarray) -> list[int]:
        """Items that could be covered far enough if every shared seed were marked."""
        low, high = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
        low, n = low[high > low], (high - low)[high > low]
        shared = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = shared[np.argsort(self.item[shared], kind="stable")]
        items, firsts = np.unique(self.item[shared], return_index=True)
        parts = np.split(self.at[shared], firsts[1:])
        run = np.arange(self.size)
        return [i for i, at in zip(items.tolist(), parts) if len(np.unique(at[:, None] + run)) >= self.least * self.lengths[i]]

    def _matches(self, item: int, numbers: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Longest runs (item word, document word, length) shared with an item; ``hashes`` are sorted.

        Only the places where a run begins and ends are kept, so that a word that
        the document repeats without end takes one entry for each repetition.
        """
        words, size = self.words[item], self.size
        begins, ends = [], []
        low, high = (np.searchsorted(hashes, self.hashes[item], side) for side in ("left", "right"))
        for i in np.flatnonzero(high > low).tolist():
            here = places[low[i] : high[i]]
            first, last = here == 0, here + size == len(numbers)
            begin = here if i == 0 else here[first | (numbers[here - 1] != words[i - 1])]
            end = here if i + size == len(words) else here[last | (numbers[np.minimum(here + size, len(numbers) - 1)] != words[i + size])]
            begins.append(np.column_stack([np.full(len(begin), i), begin]))
            ends.append(np.column_stack([np.full(len(end), i), end]))
        begins, ends = np.concatenate(begins), np.concatenate(ends)
        begins, ends = (x[np.lexsort((x[:, 0], x[:, 1] - x[:, 0]))] for x in (begins, ends))
        return np.column_stack([begins, ends[:, 0] - begins[:, 0] + size])

    def covered(self, text: bytes | None) -> list[tuple[int, float, int, int, int]]:
        """(item id, coverage, tiles, first word, end) of each item that ``text`` covers far enough."""
        words = words_of(text)
        if len(words) < self.size or not len(self.seeds):
            return []
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        places = np.flatnonzero(unknown[self.size :] == unknown[: -self.size])
        if not len(places):
            return []
        hashes = running_hash(numbers, self.size)[places]
        shared = self.seeds[np.searchsorted(self.seeds[:-1], hashes)] == hashes
        if not shared.any():
            return []
        places, hashes = places[shared], hashes[shared]
        likely = self._likely(np.unique(hashes))
        order = np.argsort(hashes, kind="stable") if likely else []
        found = []
        for item in likely:
            marked = tiles(self._matches(item, numbers, hashes[order], places[order]), self.size)
            coverage = sum(n for *_, n in marked) / self.lengths[item]
            if coverage >= self.least:
                ends = (min(j for _, j, _ in marked), max(j + n for _, j, n in marked))
                found.append((self.ids[item], coverage, len(marked), *ends))
        return sorted(found, key=lambda x: (x[0] is None, x[0]))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, most: int):
    """The items in blocks of about ``most`` words, each small enough for every task to hold."""
    items = benchmark.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text")).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(total / 6 / most) or 1
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).collect()]


_FIELDS = "item_id bigint, coverage double, n_tiles int, first_word int, end_word int"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text_col: str = "text",
    tile_words: int = TILE_WORDS,
    least_coverage: float = LEAST_COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """All documents with the benchmark items each one covers, as the array ``items``.

    A benchmark beyond ``block_words`` words is looked up block by block, each
    in a pass of its own whose rows follow those of the pass before; then a
    document has one row for each block.
    """
    spark = docs.sparkSession
    names = [f.split()[0] for f in _FIELDS.split(", ")]
    out = None
    for items in _blocks(benchmark, "item_id", "text", block_words):
        shared = spark.sparkContext.broadcast(items)

        def make(shared=shared):
            tests = Benchmark(shared.value, tile_words, least_coverage)
            return lambda texts: {"items": [[dict(zip(names, x)) for x in tests.covered(t)] for t in texts]}

        fields = ",".join(f.replace(" ", ":") for f in _FIELDS.split(", "))
        part = annotate(docs, text_col, make, f"items array<struct<{fields}>>", keep)
        out = part if out is None else out.unionByName(part)
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with all columns, without the documents that cover a benchmark item."""
    left = docs
    for block in _blocks(benchmark, "item_id", "text", options.get("block_words", BLOCK_WORDS)):
        left = _without(left, block, text_col, options)
    return left


def _without(docs: DataFrame, items: list, text_col: str, options: dict) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    size, least = options.get("tile_words", TILE_WORDS), options.get("least_coverage", LEAST_COVERAGE)

    def make():
        tests = Benchmark(shared.value, size, least)
        return lambda texts: {"__covers": [bool(tests.covered(t)) for t in texts]}

    judged = annotate(docs, text_col, make, "__covers boolean", docs.columns)
    return judged.where(~F.col("__covers")).drop("__covers")
