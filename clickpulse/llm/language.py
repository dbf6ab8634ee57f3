"""Language of texts, and of the parts of mixed-language texts.

The script of a word's letters narrows the languages it can be in.  Each word
then scores every language by its letter triples, and a Viterbi pass over the
words, which pays a penalty for each switch, labels the spans.  The language
with most letters is the text's.

Texts that are null or have no letter are ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import annotate, quoted

UNKNOWN = "und"
BUCKETS = 1 << 17  # of hashed letter triples
SWITCH_PENALTY = 12.0
SLICE_BYTES = 2 << 20  # of text at once; each character takes some forty bytes while it is scored
STRETCH_WORDS = 1_024  # of a long text that are labelled one after the other
SAMPLE_ROWS = 2_000  # for each language
LEAST_SCRIPT_SHARE = 0.001
_NEVER = -1e4

# First and last code points of common scripts; other letters count as one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPTS) + 2  # 0: no letter, last: other scripts


@lru_cache(maxsize=1)
def _script_table() -> np.ndarray:
    """The script number of every code point."""
    table = np.full(0x110000, N_SCRIPTS - 1, np.uint8)
    for n, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = n
    table[np.array([not chr(c).isalpha() for c in range(0x110000)])] = 0
    return table


@dataclass
class Letters:
    """The letters of some texts in a row: hashed triples, and where words and texts begin."""

    triples: np.ndarray
    scripts: np.ndarray
    words: np.ndarray  # first letter of each word
    texts: np.ndarray  # first word of each text, and the number of words
    places: np.ndarray  # position of each letter among all characters
    starts: np.ndarray  # position of each text among all characters


def _lower(text: str) -> str:
    """Lower case with every character in its place; a few would become two."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[0] for c in text)


def letters_of(texts: list[bytes | None]) -> Letters:
    decoded = [_lower((t or b"").decode("utf-8", "replace")) for t in texts]
    points = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *(len(t) + 1 for t in decoded)])
    scripts = _script_table()[points]
    shown = np.zeros(len(points) + 2, np.uint32)  # letters, with zero for all else and at both ends
    np.copyto(shown[1:-1], points, where=scripts > 0)
    places = np.flatnonzero(scripts)
    before, letter, after = shown[places], shown[places + 1], shown[places + 2]
    mixed = (before * np.uint32(0x9E3779B1) + letter) * np.uint32(0x85EBCA77) + after
    triples = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(33 - BUCKETS.bit_length())
    words = np.flatnonzero(before == 0)
    return Letters(triples, scripts[places], words, np.searchsorted(places[words], starts), places, starts)


def _forward(scores: np.ndarray, begin: np.ndarray, sizes: np.ndarray, best: np.ndarray, came: np.ndarray, penalty: float) -> None:
    """Score all stretches side by side, the longest first.  ``best`` goes from what is known before to what is after."""
    stay = np.arange(scores.shape[1], dtype=came.dtype)
    for t, n in enumerate(_going(sizes)):
        here, now = begin[:n] + t, best[:n]
        top = now.argmax(axis=1).astype(came.dtype)
        switched = now[np.arange(n), top][:, None] - penalty
        came[here] = np.where(now >= switched, stay, top[:, None])
        best[:n] = np.maximum(now, switched) + scores[here]


def _going(sizes: np.ndarray) -> np.ndarray:
    """How many of the stretches, longest first, have a word at each step."""
    steps = int(sizes[0]) if len(sizes) else 0
    return np.searchsorted(-sizes, -np.arange(steps), "left")


def _back(came: np.ndarray, begin: np.ndarray, sizes: np.ndarray, state: np.ndarray, path: np.ndarray | None = None) -> np.ndarray:
    """The languages before each stretch, given those of its last word; fills ``path`` on the way."""
    state = state.copy()
    going = _going(sizes)
    for t in range(len(going) - 1, -1, -1):
        here = begin[: going[t]] + t
        if path is not None:
            path[here] = state[: going[t], 0]
        state[: going[t]] = np.take_along_axis(came[here], state[: going[t]], axis=1)
    return state


def best_path(scores: np.ndarray, texts: np.ndarray, penalty: float, stretch: int = STRETCH_WORDS) -> np.ndarray:
    """The language number of each word (rows of ``scores``) on the best path through each text.

    Texts are cut into stretches that take their n-th words in one step.  What a
    stretch must know of those before it is how far each language lies behind
    the best, if by no more than ``penalty``.  Stretches begin without that knowledge and are
    scored again where it makes a difference; clear text soon makes none.
    """
    k = scores.shape[1]
    kind = np.min_scalar_type(max(0, k - 1))
    sizes = np.diff(texts)
    text = np.repeat(np.arange(len(sizes)), -(-sizes // stretch))
    n = len(text)
    first = np.searchsorted(text, text)
    begin = texts[text] + (np.arange(n) - first) * stretch
    sizes = np.minimum(stretch, texts[text + 1] - begin)
    came = np.zeros(scores.shape, kind)
    before, after = np.zeros((2, n, k), np.float64)
    again = np.arange(n)
    while len(again):
        order = again[np.argsort(-sizes[again], kind="stable")]
        best = before[order]
        _forward(scores, begin[order], sizes[order], best, came, penalty)
        behind = best - best.max(axis=1, keepdims=True)
        after[order] = np.where(behind < -penalty, -penalty - 1, behind)
        follows = again[again + 1 < n] + 1
        follows = follows[first[follows] < follows]
        again = follows[np.abs(before[follows] - after[follows - 1]).max(axis=1, initial=0) > 1e-6]
        before[again] = after[again - 1]
    order = np.argsort(-sizes, kind="stable")
    entered = np.empty((n, k), kind)
    entered[order] = _back(came, begin[order], sizes[order], np.tile(np.arange(k, dtype=kind), (n, 1)))
    last = after.argmax(axis=1).astype(kind)
    for i in range(n - 2, -1, -1):
        if text[i] == text[i + 1]:
            last[i] = entered[i + 1, last[i + 1]]
    path = np.zeros(len(scores), kind)
    _back(came, begin[order], sizes[order], last[order][:, None], path)
    return path


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of letter triples, and the scripts, of each language."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, letters: Letters) -> np.ndarray:
        """How well each word fits each language; languages not written in its script are out."""
        out = np.empty((len(letters.words), len(self.languages)), np.float32)
        first = letters.scripts[letters.words]
        for k in range(len(self.languages)):
            out[:, k] = np.add.reduceat(self.triples[k][letters.triples], letters.words)
            out[~self.scripts[k][first], k] = _NEVER
        out[~self.scripts[:, first].any(axis=0)] = 0  # a script of no language tells nothing
        return out

    def label(self, texts: list[bytes | None], penalty: float = SWITCH_PENALTY) -> dict[str, list]:
        letters = letters_of(texts)
        if not self.languages or not len(letters.words):
            return {"language": [UNKNOWN] * len(texts), "score": [0.0] * len(texts), "spans": [[] for _ in texts]}
        path = best_path(self.word_scores(letters), letters.texts, penalty)
        ends = np.append(letters.words[1:], len(letters.places))
        sizes = ends - letters.words
        text = np.repeat(np.arange(len(texts)), np.diff(letters.texts))
        share = np.zeros((len(texts), len(self.languages)))
        np.add.at(share, (text, path), sizes)
        total = share.sum(axis=1)
        changed = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))
        last = np.append(changed[1:], len(path)) - 1
        spans: list[list] = [[] for _ in texts]
        for i, a, b, k in zip(
            text[changed].tolist(), letters.places[letters.words[changed]].tolist(),
            (letters.places[ends[last] - 1] + 1).tolist(), path[changed].tolist(),
        ):
            at = int(letters.starts[i])
            spans[i].append({"start": a - at, "end": b - at, "language": self.languages[k]})
        return {
            "language": [self.languages[k] if n else UNKNOWN for k, n in zip(share.argmax(axis=1), total)],
            "score": (share.max(axis=1) / np.maximum(total, 1)).tolist(),
            "spans": spans,
        }


def fit_languages(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> LanguageModel:
    """Learn letter triples and scripts from about ``sample_rows`` different texts of each language, chosen by a hash.

    Copies of a text count once, in the sample and in its share.  Rows without language (null or ``und``) or text are left out.  Tasks send counts, at most
    one for each triple and language.
    """
    rows = labelled.select(F.col(quoted(lang_col)).alias("lang"), F.col(quoted(text_col)).alias("text")).dropna()
    rows = rows.where(F.col("lang") != UNKNOWN)
    different = F.approx_count_distinct("text", 0.02).alias("n")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(different).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, N_SCRIPTS), bool))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_rows / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).distinct()

    def make():
        def count(texts):
            letters = letters_of(texts)
            cuts = np.searchsorted(letters.places, letters.starts)
            parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
            counted = [np.unique(letters.triples[p], return_counts=True) for p in parts]
            scripts = [np.bincount(letters.scripts[p], minlength=N_SCRIPTS) for p in parts]
            return {
                "bucket": [[*ids.tolist(), *range(BUCKETS, BUCKETS + N_SCRIPTS)] for ids, _ in counted],
                "n": [[*n.tolist(), *s.tolist()] for (_, n), s in zip(counted, scripts)],
            }

        return count

    counts = (
        annotate(chosen, "text", make, "bucket array<bigint>, n array<bigint>", ["lang"], SLICE_BYTES)
        .select("lang", F.explode(F.arrays_zip("bucket", "n")).alias("x"))
        .groupBy("lang", "x.bucket")
        .agg(F.sum("x.n").alias("n"))
        .toPandas()
    )
    languages = sorted(sizes)
    table = np.zeros((len(languages), BUCKETS + N_SCRIPTS))
    table[counts["lang"].map(languages.index).to_numpy(int), counts["bucket"].to_numpy(int)] = counts["n"]
    triples, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    logs = np.log(triples / triples.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages,
        (logs - logs.mean(axis=0)).astype(np.float32),
        scripts > LEAST_SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True),
    )


def _slice_bytes(model: LanguageModel) -> int:
    """Less text at once where each word has more languages to score."""
    return SLICE_BYTES * 8 // max(8, len(model.languages))


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns, ``language``, ``score`` (its share of the letters) and ``spans`` of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = "language string, score double, spans array<struct<start:bigint,end:bigint,language:string>>"
    return annotate(docs, text_col, lambda: lambda texts: shared.value.label(texts), fields, keep, _slice_bytes(model))


def keep_identified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang",
    languages: tuple[str, ...] | None = None, least_score: float = 0.0,
) -> DataFrame:
    """``docs`` with all columns, a missing language filled in, without the texts that are not wanted.

    Those whose language is unknown go, and so do those not in ``languages``
    (all by default) or with a lower share of their letters than ``least_score``.
    The text decides, not what ``lang_col`` says.  A model without languages tells
    no text from another, so all that have a letter stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(texts: list[bytes | None]) -> dict[str, list]:
        if not shared.value.languages:
            some = (np.diff(letters_of(texts).texts) > 0).tolist()
            return {"__found": [None] * len(texts), "__kept": some}
        labels = shared.value.label(texts)
        wanted = set(languages or shared.value.languages)
        kept = [x in wanted and score >= least_score for x, score in zip(labels["language"], labels["score"])]
        return {"__found": labels["language"], "__kept": kept}

    kept = annotate(docs, text_col, lambda: found, "__found string, __kept boolean", docs.columns, _slice_bytes(model)).where("__kept")
    if lang_col in docs.columns:
        lang = F.col(quoted(lang_col))
        kept = kept.withColumn(lang_col, F.coalesce(F.when(lang != UNKNOWN, lang), "__found", lang))
    return kept.drop("__found", "__kept")
