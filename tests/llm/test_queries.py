"""Jobs over whole stored tables, against plain versions of what they return."""

import base64
import hashlib
import os
import re
import zlib

import pytest
import tiktoken

from clickpulse.llm import bpe, queries
from tests.llm.test_tables import plain_fingerprint, smallest_reachable
from tests.llm.test_texts import ODD, PRIVATE, plain_spans

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Made-up texts in two languages, notices, and personal data behind characters of several bytes.
ENGLISH = "the weather in the harbour was fine and the boats went out with the morning tide number {}"
SPANISH = "el tiempo en el puerto era bueno y los barcos salieron con la marea de la mañana número {}"
NOTICES = [
    "Released under the MIT License, or under the\nApache License, Version 2.0; under the mit licenses", "CC-BY-NC cc by nc-cc by nc", "cc bync",
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and reviews, and the texts by id."""
    # Several megabytes, with an address at the very end.
    long = ENGLISH * 30_000 + " write to someone@mail.example.com"
    texts = [*ODD, *NOTICES, PRIVATE, "🙂é " + PRIVATE, PRIVATE, long]
    rows = [(t, None, "web") for t in texts]
    rows += [(line.format(i), lang, None) for i in range(40) for line, lang in ((ENGLISH, "en"), (SPANISH, "es"))]
    root = str(tmp_path_factory.mktemp("corpus"))
    table = [(i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(rows)]
    spark.createDataFrame(table, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    reviews = [(i, int(lang == "en"), None) for i, _, lang, _, _ in table if lang] + [(0, None, 1), (10**6, 1, 0)]
    spark.createDataFrame(reviews, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, {i: t for i, t, *_ in table}, {i: lang for i, _, lang, *_ in table}


def by_id(df):
    found = {r["doc_id"]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def checksum(doc_id):
    return zlib.crc32(str(doc_id).encode())


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_personal_data(spark, corpus):
    root, texts, _ = corpus
    found = by_id(queries.personal_data(spark, root))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = plain_spans(text or "")
        listed = [f"{kind}:{a}:{b}" for kind, a, b in spans]
        assert found[i]["base_sha256"] == sha256(",".join(listed).encode())
        assert set(listed) <= set(found[i]["spans"].split(",")) and (listed or text != PRIVATE)
        for kind in ("email", "ip", "card", "phone"):
            assert found[i][f"n_{kind}"] == sum(s[0] == kind for s in spans)


def test_token_digests(spark, corpus):
    root, texts, _ = corpus
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = plain.encode_ordinary(text or "")
        want[i] = (i, len(ids), sha256(b"".join(n.to_bytes(4, "little") for n in ids)), sha256((text or "").encode()))
    assert {i: tuple(r) for i, r in by_id(queries.token_digests(spark, root)).items()} == want


def test_near_duplicate_documents(spark, corpus):
    root, texts, _ = corpus
    prints = [plain_fingerprint(texts[i]) for i in range(len(texts))]
    links = [(a, b) for b in range(len(prints)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = smallest_reachable(len(prints), links)
    found = by_id(queries.near_duplicate_documents(spark, root))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, f"{p:016x}", groups[i]) for i, p in enumerate(prints)}


def test_document_licenses(spark, corpus):
    root, texts, _ = corpus
    found = by_id(queries.document_licenses(spark, root))
    notices = 0
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        places = [
            (at, label) for phrase, label in PHRASES.items() for first in [phrase.split()]
            for at in range(len(words)) if words[at] == first[0] and words[at : at + len(first)] == first
        ]
        starts = [at for at, _ in places]
        labels = sorted({label for _, label in places})
        r = found[i]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(places), ",".join(labels))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert set(labels) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
        notices += len(places)
    assert notices == 5


def test_document_languages(spark, corpus):
    root, texts, langs = corpus
    found = by_id(queries.document_languages(spark, root))
    for i, text in texts.items():
        r = found[i]
        assert r["held_out"] == (checksum(i) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert langs[i] in (None, r["lang_pred"])
    assert {r["lang_pred"] for r in found.values()} == {"en", "es", "und"}


def test_document_quality(spark, corpus):
    root, texts, langs = corpus
    found = by_id(queries.document_quality(spark, root))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r["held_out"] == (checksum(i) % 3 == 1) and 0 <= r["score"] <= 1
        assert r["predicted"] == int(r["score"] >= 0.5)
    held_out = {lang: [r["score"] for i, r in found.items() if r["held_out"] and langs[i] == lang] for lang in ("en", "es")}
    assert min(held_out["en"]) > max(held_out["es"])
