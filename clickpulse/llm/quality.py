"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; unlabelled web text holds good and bad
alike.  A linear model minimises the non-negative unbiased risk, which needs
only these two sets and the share of good text among the unlabelled (the class
prior).  Features say how often one kind of character follows another and how
often a word repeats the one before, so they work for any language and length.

Null and empty texts have no such pairs and get the score of the bias alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.batches import annotate

# Kinds of bytes, each a feature when followed by another kind.
_KINDS = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!", "?",
    "'\"`", "()[]{}<>", "|/\\", "#$%&*@^~", "+-=_",
]
N_KINDS = len(_KINDS) + 2
_KIND = np.full(256, N_KINDS - 1, np.uint8)  # control characters
_KIND[128:] = N_KINDS - 2
for _n, _chars in enumerate(_KINDS):
    _KIND[np.frombuffer(_chars.encode(), np.uint8)] = _n

N_FEATURES = N_KINDS * N_KINDS + 1

SAMPLE_ROWS = 10_000  # different ones, of the positives and of the unlabelled texts each
STEPS = 400
DRAW = "__draw"


def features(texts: list[bytes | None]) -> np.ndarray:
    """For each text the square roots of the shares of neighbouring kinds, and of words said twice in a row."""
    sizes = np.array([len(t or b"") for t in texts])
    kinds = _KIND[np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)]
    pairs = kinds[:-1].astype(np.int32) * N_KINDS + kinds[1:]
    out = np.zeros((len(texts), N_FEATURES))
    for i, (start, n) in enumerate(zip(np.cumsum(sizes) - sizes, sizes)):
        if n > 1:
            out[i, :-1] = np.bincount(pairs[start : start + n - 1], minlength=N_FEATURES - 1) / (n - 1)
            words = texts[i].split()
            out[i, -1] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(out)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def non_negative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, rate: float = 0.1, decay: float = 1e-4
) -> QualityModel:
    """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)) for the logistic loss.

    When the second part is negative, the model has begun to fit the unlabelled
    sample itself; the step then goes the other way for that part alone.
    """
    w = np.zeros(positive.shape[1] + 1)
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp, fu = p @ w, u @ w
        sp, su = (1 / (1 + np.exp(-np.clip(f, -30, 30))) for f in (fp, fu))
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        slope = su @ u / len(u) - prior * (sp @ p) / len(p)
        gain = prior * ((sp - 1) @ p) / len(p)
        grad = (gain + slope if negative >= 0 else -slope) + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w[:-1], float(w[-1]), prior)


def with_draw(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` and the hash by which samples are chosen; a join after this can count texts without moving them."""
    return docs.withColumn(DRAW, F.xxhash64(F.col(text_col), F.lit("sample")))


def _sample(rows: DataFrame, text_col: str, most: int) -> np.ndarray:
    """Features of at most about ``most`` different texts, chosen by a hash so that reruns agree.

    Copies of a text count once, in the sample and in its share.
    """
    rows = rows if DRAW in rows.columns else with_draw(rows, text_col)
    n = rows.agg(F.approx_count_distinct(DRAW, 0.02)).first()[0]
    share = min(1.0, most / n) if n else 0.0
    chosen = rows.where(F.pmod(DRAW, F.lit(1_000_000)) < share * 1_000_000).select(text_col).distinct()

    def make():
        return lambda texts: {"x": [x.astype("<f4").tobytes() for x in features(texts)]}

    packed = [bytes(r["x"]) for r in annotate(chosen, text_col, make, "x binary", []).collect()]
    return np.frombuffer(b"".join(packed), "<f4").reshape(-1, N_FEATURES).astype(float)


def fit_quality(
    positives: DataFrame, unlabelled: DataFrame, prior: float, text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Learn from trusted ``positives`` and ``unlabelled`` texts of which a share of ``prior`` is good.

    At most about ``sample_rows`` different texts of each are used.  Without positives or
    unlabelled texts every text scores the prior.
    """
    p, u = (_sample(rows, text_col, sample_rows) for rows in (positives, unlabelled))
    if len(p) and len(u) and 0 < prior < 1:
        return non_negative_pu(p, u, prior)
    odds = np.clip(prior, 1e-6, 1 - 1e-6)
    return QualityModel(np.zeros(N_FEATURES), float(np.log(odds / (1 - odds))), prior)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and the ``score`` (0 to 1, higher is better) of each whole text."""

    def make():
        return lambda texts: {"score": model.scores(features(texts)).tolist()}

    return annotate(docs, text_col, make, "score double", keep)
