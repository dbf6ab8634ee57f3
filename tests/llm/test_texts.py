"""Operators on single texts, against plain versions of the same rules."""

import os
import re
import time
import zlib

import numpy as np
import pytest

from clickpulse.llm import bpe, decontaminate, language, licenses, pii, quality
from clickpulse.llm.words import words_of

DOCS = "doc_id bigint, text string, lang string, source string, score string, spans string"

# Made-up texts: odd spaces, contractions, letters beyond Latin, emoji and no text at all.
ODD = [
    None, "", " ", "a", "It's we'll   tab\tand\r\n\r\n  lines ", "naïve café ½ x² µ ª", "Привет, мир! 你好 こんにちは 12३", "👩‍💻🇧🇷 e\u0301",
    "x" * 5000, "<|endoftext|> a\u0085b\u00a0c\u2003d", "1" * 3000, "!?" * 100 + "\x00\x1c\x1f",
]


def rows(texts):
    return [(i, t, "en", "s", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def ranks():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as f:
        return f.read()


def test_tokens_equal_tiktoken_and_decode_back(spark, data_dir, ranks):
    import base64

    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    plain = tiktoken.Encoding(
        "plain", pat_str=bpe.PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )
    stored = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts = ODD + stored
    out = bpe.encode_texts(spark.createDataFrame(rows(texts), DOCS), ranks, ["doc_id", "score"], offsets=True, decoded=True)
    for r in out.collect():
        text = texts[r["doc_id"]] or ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == plain.encode_ordinary(text)
        assert r["n_tokens"] == len(ids) and bytes(r["decoded"]) == text.encode()
        _, starts = plain.decode_with_offsets(ids)
        assert [a for a, _ in r["offsets"]] == starts
        assert all(plain.decode([i]) == text[a:b] for i, (a, b) in zip(ids, r["offsets"]) if "\ufffd" not in plain.decode([i]))
    back = {r["doc_id"]: r["text"] for r in bpe.decode_ids(out, ranks, ["doc_id"]).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_tokens_of_half_a_character_decode_to_its_bytes(ranks):
    model = bpe.ByteBpe(ranks)
    packed = model.encode(["🫠"])[0]
    assert len(packed) > 4 and b"".join(model.decode(packed[i : i + 4]) for i in range(0, len(packed), 4)) == "🫠".encode()


# Personal data made up for these tests; none of it belongs to anyone.
PRIVATE = (
    "mail a.b+c@mail.example.com, x@y, @@q@r.s.t! from 10.0.0.1 not 300.1.1.1 or 1.2.3.4.5.6.7.8 card 4111 1111 1111 1111 "
    "and 4111111111111112 call +1 (555) 010-9999 or +44 20 7946 0958 iban GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32; "
    "ssn 123-45-6789"
)


def plain_spans(text):
    """The base kinds, straight from their patterns."""
    out = []
    for kind, pattern, good in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(re.sub("[ -]", "", s)) <= 19 and pii.luhn_valid(re.sub("[ -]", "", s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15),
    ):
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(out, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_personal_data_equals_the_plain_patterns():
    random = np.random.default_rng(5)
    parts = ["@", ".", "a", "b.c", "+", "1", "23", " ", "-", "(", ")", "4111 1111 1111 1111", "1.2.3.4", "x@y.zz", "+1 555 010 99 99", "é"]
    texts = [PRIVATE, *("".join(random.choice(parts, random.integers(1, 30))) for _ in range(3000))]
    for text in texts:
        assert [s[:3] for s in pii.find_spans(text) if s[0] in pii.KINDS[:4]] == plain_spans(text)


def test_addresses_with_thousands_of_leading_zeros():
    text = "0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".2.3.4"
    assert [s[:3] for s in pii.find_spans(text)] == [("ip", 0, 5007)]


def test_checksums_and_context_decide_added_kinds():
    found = {(k, PRIVATE[a:b]) for k, a, b, _ in pii.find_spans(PRIVATE)}
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found and ("ssn", "123-45-6789") in found
    assert not any("GB83" in text for _, text in found)
    assert pii.find_spans("part 123-45-6789 of the machine") == []


def test_ibans_end_where_their_country_says():
    # Published example numbers, with made-up words around them.
    for text, ibans in (
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
        ("DE89370400440532013000 EUR 50", ["DE89370400440532013000"]),
        ("DE89370400440532013000 GB82 WEST 1234 5698 7654 32 NO93 8601 1117 947", ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]),
        ("REF AB12 DE89 3704 0044 0532 0130 00", ["DE89 3704 0044 0532 0130 00"]),
        ("DE89370400440532013000X EUR 50", []),
    ):
        assert [text[a:b] for kind, a, b, _ in pii.find_spans(text) if kind == "iban"] == ibans


def test_redaction_keeps_columns_and_nulls(spark):
    docs = spark.createDataFrame(rows([None, "", "write to me@example.com now"]), DOCS)
    out = pii.redact_documents(docs)
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == [None, "", "write to [EMAIL] now"]


def test_leaks_are_found_whole_reordered_and_in_other_case():
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    w = item.split()
    tests = decontaminate.Benchmark([(1, item), (2, "too short"), (3, None), (1, item)])
    ids = lambda text: [(i, round(c, 2), n) for i, c, n, *_ in tests.covered(text.encode())]
    assert ids(f"before {item.upper().replace(' ', ', ')}! after") == [(1, 1.0, 1)] * 2
    assert ids(" ".join([*w[8:], "and", "then", *w[:8]])) == [(1, 1.0, 2)] * 2
    assert ids(" ".join(w[:9])) == [] and ids("") == [] and tests.covered(None) == []
    assert ids(" ".join([*w[:7], "x", *w[7:]])) == [(1, 1.0, 2)] * 2


def plain_tiles(item, text, size):
    """Mark the longest run of unmarked words that both share, again and again."""
    item, text, sizes = list(item), list(text), []
    while True:
        best = (size - 1, 0, 0)
        for j in range(len(text)):
            for i in range(len(item)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < size:
            return sizes
        sizes.append((j, n))
        item[i : i + n] = text[j : j + n] = [None] * n


def test_tiles_equal_marking_the_longest_match_again_and_again():
    random = np.random.default_rng(3)
    found = 0
    for _ in range(250):
        item = "".join(random.choice(list("abc"), 18))
        text = "".join(random.choice(list("abcd"), 40, p=[0.3, 0.3, 0.3, 0.1])) + item[9:] + "d" + item[:9]
        marked = plain_tiles(item, text, 3)
        tests = decontaminate.Benchmark([(1, " ".join(item))], 3, 0.8)
        coverage = sum(n for _, n in marked) / len(item)
        want = [(1, coverage, len(marked), min(j for j, _ in marked), max(j + n for j, n in marked))] if coverage >= 0.8 else []
        assert tests.covered(" ".join(text).encode()) == want
        found += bool(want)
    assert found > 100


def test_a_word_repeated_a_million_times_takes_seconds():
    tests = decontaminate.Benchmark([(1, "very " * 60), (2, "very very good " * 20)])
    began = time.monotonic()
    assert tests.covered(b"very " * 1_000_000 + b"good") == [(1, 1.0, 1, 0, 60)]
    assert time.monotonic() - began < 20


def test_every_block_of_a_large_benchmark_is_looked_up(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(8))) for i in range(20)]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame(rows([items[3][1], items[17][1], "clean text of no interest at all", None]), DOCS)
    left = decontaminate.remove_contaminated(docs, bench, block_words=30)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {2, 3}
    found = decontaminate.find_contamination(docs, bench, ["doc_id"], block_words=30).selectExpr("doc_id", "inline(items)")
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 3), (1, 17)}


def test_license_phrases_are_found_where_they_stand(spark, data_dir):
    stored = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    texts = [None, "", "CC-BY-NC cc by nc by nc", "(under the MIT license) under the MIT", "by nc", *stored]
    out = licenses.scan_licenses(spark.createDataFrame(rows(texts), DOCS), ["doc_id", "score"])
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    hits = 0
    for r in out.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or ""))
        want = {
            (label, i) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        }
        assert r["n_words"] == len(words)
        assert {(x["label"], x["first_word"]) for x in r["licenses"] if x["label"] in phrases} == want
        hits += len(want)
    assert hits > 10


def test_long_license_texts_may_differ_a_little_but_not_in_key_phrases():
    full = licenses.SENTENCES[-1].text
    frequencies = {w: 1 for w in licenses.licence_words(licenses.SENTENCES)}
    scan = lambda text: {x[0] for x in licenses.LicenseIndex(licenses.SENTENCES, frequencies).scan(text.encode())[1]}
    assert scan("intro " + full) == {"bsd"} and scan(full.replace("permitted", "allowed")) == {"bsd"}
    assert scan(full.replace("source and binary", "any")) == set()


def test_rare_words_must_stand_in_their_places():
    bsd = licenses.SENTENCES[-1]
    index = licenses.LicenseIndex(licenses.SENTENCES, {})
    words = bsd.text.split()
    inserted = " ".join([*words[:9], "as", "we", "say", *words[9:]])
    assert [x[:2] for x in index.scan(f"a b c {inserted} {bsd.text}".encode())[1]] == [("bsd", 3), ("bsd", 3 + len(words) + 3)]
    keys = "redistribution and use source and binary forms "
    shuffled = keys + " ".join(sorted(set(words) - set(keys.split())))
    assert index.scan(shuffled.encode())[1] == []
    assert index.scan(b"version license apache 2 apache version license")[1] == []


def test_templates_come_from_a_table(spark):
    made = [("own", "Free for cats, forever", True, None), ("own", "Free for cats, forever", True, None), ("none", " ", True, []), (None, "x", True, [])]
    table = spark.createDataFrame(made, "label string, text string, exact boolean, key array<string>")
    templates = licenses.read_templates(table)
    docs = spark.createDataFrame([(1, "is free for cats forever"), (2, None)], "doc_id bigint, text string")
    found = {r["doc_id"]: [x["label"] for x in r["licenses"]] for r in licenses.scan_licenses(docs, ["doc_id"], templates=templates).collect()}
    assert found == {1: ["own"], 2: []}


def test_words_in_order_equal_plain_subsequences():
    random = np.random.default_rng(2)
    for _ in range(200):
        a, b = [tuple(bytes([c]) for c in random.integers(97, 101, random.integers(0, 9))) for _ in range(2)]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert licenses.in_order(a, list(b)) == table[-1][-1]


def test_quality_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").toPandas()
    known = dict(zip(labels["doc_id"], labels["quality"]))
    held = {i for i in known if zlib.crc32(str(i).encode()) % 3 == 1}
    good = [i for i, q in known.items() if q == 1 and i not in held]
    model = quality.fit_quality(docs.where(docs.doc_id.isin(good)), docs, 0.87, sample_rows=3000)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    assert len(scores) == docs.count()
    assert np.mean([(scores[i] >= 0.5) == known[i] for i in held]) > 0.95


def test_copies_of_a_text_count_once_in_the_sample(spark):
    docs = spark.createDataFrame(rows(["the same text"] * 500 + [f"text number {'x' * i}" for i in range(5)]), DOCS)
    assert len(quality._sample(docs, "text", 1000)) <= 6


def test_copies_of_a_text_leave_the_others_in_the_sample(spark):
    # Made-up texts: few different ones beside very many copies of one.
    texts = ["the same text"] * 20_000 + [f"текст {'ж' * i}" for i in range(15)]
    docs = spark.createDataFrame(rows(texts), DOCS)
    assert len(quality._sample(docs, "text", 20)) == 16
    other = docs.withColumn("lang", docs.source)
    model = language.fit_languages(docs.where("text like 'the%'").unionByName(other.where("text not like 'the%' or doc_id < 19000")), sample_rows=20)
    assert model.scripts.any(axis=1).all() and model.label(["ещё текст".encode()])["language"] == ["s"]


def test_quality_without_anything_to_learn_from_is_the_prior(spark):
    docs = spark.createDataFrame(rows([None, "", "text"]), DOCS)
    model = quality.fit_quality(docs.limit(0), docs, 0.7)
    assert [round(r["score"], 3) for r in quality.score_quality(docs, model, ["doc_id"]).collect()] == [0.7] * 3


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    known = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    held = [i for i in known if zlib.crc32(str(i).encode()) % 4 == 2]
    model = language.fit_languages(docs.where(~docs.doc_id.isin(held)), sample_rows=500)
    found = {r["doc_id"]: r["language"] for r in language.identify_language(docs.where(docs.doc_id.isin(held)), model, ["doc_id"]).collect()}
    assert np.mean([found[i] == known[i] for i in held]) > 0.98
    by = {r["lang"]: r["text"][:300] for r in docs.where("length(text) > 400").collect()}
    mixed = (by["en"] + "\n" + by["de"]).encode()
    out = model.label([None, b"", b"123 !?", "İ".encode(), mixed, "\u4f60\u597d".encode()])
    assert out["language"][:3] == [language.UNKNOWN] * 3 and out["language"][3] in model.languages
    spans = out["spans"][4]
    assert [s["language"] for s in spans] == ["en", "de"] and abs(spans[1]["start"] - 301) < 12


def test_best_path_is_the_best_of_all_paths():
    from itertools import product

    random = np.random.default_rng(1)
    scores, texts = random.normal(size=(14, 3)) * 2, np.array([0, 5, 5, 6, 12, 14])
    found = language.best_path(scores, texts, 1.5)
    for a, b in zip(texts, texts[1:]):
        worth = lambda p: sum(scores[a + i, k] for i, k in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        assert worth(found[a:b]) == pytest.approx(max(map(worth, product(range(3), repeat=b - a))))


@pytest.mark.parametrize(("languages", "stretch"), [(2, 5), (3, 64), (300, 7)])
def test_stretches_of_a_long_text_change_nothing(languages, stretch):
    random = np.random.default_rng(languages)
    texts = np.cumsum([0, 700, 0, 3, 90])
    scores = random.normal(size=(texts[-1], languages)) * 2
    whole = language.best_path(scores, texts, 6.0, stretch=1_000)
    assert language.best_path(scores, texts, 6.0, stretch).tolist() == whole.tolist()


def test_three_hundred_languages(spark):
    # Made-up languages, each with words of its own letters' triples.
    random = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    words = [["".join(random.choice(letters, 6)) for _ in range(8)] for _ in range(300)]
    made = [(f"l{k:03}", " ".join(random.choice(words[k], 60))) for k in range(300) for _ in range(3)]
    model = language.fit_languages(spark.createDataFrame(made, "lang string, text string"))
    found = model.label([" ".join(w).encode() for w in words])["language"]
    assert found == [f"l{k:03}" for k in range(300)]


def test_a_long_text_is_labelled_in_seconds(spark):
    made = [("en", "the cat and the dog sat on the mat"), ("de", "der hund und die katze sind nicht hier")]
    model = language.fit_languages(spark.createDataFrame(made, "lang string, text string"))
    text = (made[0][1] + " ").encode() * 150_000 + (made[1][1] + " ").encode() * 80_000
    began = time.monotonic()
    out = model.label([text])
    assert time.monotonic() - began < 20
    assert out["language"] == ["en"] and [s["language"] for s in out["spans"][0]] == ["en", "de"]


def test_languages_are_filled_in_and_chosen(spark):
    english, german = "the cat and the dog sat on the mat", "der hund und die katze sind nicht hier"
    model = language.fit_languages(spark.createDataFrame([("en", english), ("de", german)], "lang string, text string"))
    made = [(1, english, None), (2, german, "und"), (3, german, "en"), (4, "12", "en"), (5, f"{english} {german} {english}", None)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")

    def kept(**options):
        return {r["doc_id"]: r["lang"] for r in language.keep_identified(docs, model, **options).collect()}

    assert kept() == {1: "en", 2: "de", 3: "en", 5: "en"}
    assert kept(languages=("en",), least_score=0.9) == {1: "en"}


def test_nothing_to_learn_and_empty_tables(spark, ranks):
    docs = spark.createDataFrame([], DOCS)
    model = language.fit_languages(docs)
    assert language.identify_language(spark.createDataFrame(rows(["word"]), DOCS), model, []).first()["language"] == "und"
    assert language.keep_identified(docs, model).count() == 0
    assert bpe.encode_texts(docs, ranks, ["doc_id"]).count() == 0
    assert pii.find_personal_data(docs, ["doc_id"]).count() == 0
    assert licenses.scan_licenses(docs, ["doc_id"]).count() == 0
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_contamination(docs, bench, ["doc_id"]).count() == 0


def test_words_are_those_of_the_pattern():
    text = "A-b c1_2 Éé\u00a0x\x7fy"
    assert [w.decode() for w in words_of(text.encode())] == ["a", "b", "c1", "2", "Éé\u00a0x", "y"]
