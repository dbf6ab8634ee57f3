"""Byte-level BPE: whole texts to token ids with character offsets, and ids back to bytes.

The vocabulary is a file of base64 tokens and ranks.  Its merges are spelled
out for the ``tokenizers`` library, which works on characters: each byte stands
for one printable character in the vocabulary, and decoding turns that table
around.  A text is first cut by the split pattern; each distinct piece is
encoded once and then looked up.

Null texts count as empty and have no tokens.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.batches import annotate

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for texts whose characters all lie below U+02C2, in the
# standard library's syntax, which is three times as fast.
_LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ˁ"
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_SPACES = "\t-\r \x85\xa0"
_LATIN = re.compile(
    f" ?[{_LETTERS}]++| ?[{_NUMBERS}]++|'(?:s|t|re|ve|m|ll|d)"
    f"| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]++|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_BEYOND_LATIN = re.compile("[˂-\U0010ffff]")

KEPT_PIECES = 150_000
SLICE_BYTES = 1 << 20  # of text at once; its pieces take far more room than the text


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(moved)}


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as the bytes of its rank file."""

    def __init__(self, rank_file: bytes):
        from tokenizers import Tokenizer, models, pre_tokenizers

        import regex

        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        shown = byte_characters()

        def spell(token: bytes) -> str:
            return "".join(map(shown.__getitem__, token))

        merges = [
            (spell(token[:k]), spell(token[k:]))
            for token in sorted(ranks, key=ranks.__getitem__)
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self.bpe = Tokenizer(models.BPE({spell(t): r for t, r in ranks.items()}, merges, cache_capacity=0))
        self.bpe.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        back = {c: b for b, c in shown.items()}
        self.token_bytes = {
            i: bytes(map(back.__getitem__, text)) for text, i in self.bpe.get_vocab(with_added_tokens=False).items()
        }
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        return self.split(text) if _BEYOND_LATIN.search(text) else _LATIN.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        new = list({p for pieces in cut for p in pieces} - self.known.keys())
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
            new = list({p for pieces in cut for p in pieces})
        for piece, out in zip(new, self.bpe.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = np.array(out.ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for; a run of tokens may start or end inside a character."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def offsets(self, packed: bytes) -> list[list[int]]:
        """The first character and the end of each token; a character split over tokens belongs to all of them."""
        ids = np.frombuffer(packed, "<u4").tolist()
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]) if ids else ends
        data = np.frombuffer(self.decode(packed), np.uint8)
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        inside = np.concatenate([(data & 0xC0) == 0x80, [False]])
        return np.stack([begun[starts] - inside[starts], begun[ends]], axis=1).tolist() if ids else []


@lru_cache(maxsize=2)
def _loaded(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's bytes (under a megabyte or so for usual vocabularies), from any store Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(
    docs: DataFrame,
    rank_file: bytes,
    keep: list[str],
    text_col: str = "text",
    offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Token ids of every whole text, beside the ``keep`` columns.

    Adds ``n_tokens`` and ``ids`` (packed as little-endian unsigned 32-bit
    integers, ready for a token file); with ``offsets`` each token's first
    character and end, and with ``decoded`` the bytes read back from the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    fields = "n_tokens bigint, ids binary"
    fields += ", offsets array<array<bigint>>" * offsets + ", decoded binary" * decoded

    def make():
        bpe = _loaded(shared.value)

        def work(texts):
            ids = bpe.encode([(t or b"").decode("utf-8", "replace") for t in texts])
            out = {"n_tokens": [len(i) // 4 for i in ids], "ids": ids}
            if offsets:
                out["offsets"] = [bpe.offsets(i) for i in ids]
            if decoded:
                out["decoded"] = [bpe.decode(i) for i in ids]
            return out

        return work

    return annotate(docs, text_col, make, fields, keep, SLICE_BYTES)


def decode_ids(tokens: DataFrame, rank_file: bytes, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The ``text`` that packed ids stand for; bytes of characters cut at either end show as U+FFFD."""
    shared = tokens.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("string")
    def text(packed):
        bpe = _loaded(shared.value)
        return packed.map(lambda x: None if x is None else bpe.decode(bytes(x)).decode("utf-8", "replace"))

    return tokens.select(*keep, text(ids_col).alias("text"))
