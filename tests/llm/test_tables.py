"""Operators that compare rows, against brute force over small tables."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from clickpulse.llm import chat, components, embeddings, simhash, urls
from clickpulse.llm.components import connected_components

DOCS = "doc_id bigint, text string, fingerprint string, component_id string"


def smallest_reachable(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_hubs_and_pairs(spark):
    random = np.random.default_rng(2)
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)]
    links += [tuple(map(int, random.integers(100, 160, 2))) for _ in range(45)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    want = smallest_reachable(160, links)
    assert found == {n: want[n] for n in {x for a, b in links if a != b for x in (a, b)}}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_texts_equal_brute_force(spark):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "ONE", "one", "one two", "É é"]
    for _ in range(25):
        base = list(random.choice(words, 120))
        for _ in range(4):
            copy = list(base)
            copy[random.integers(120)] = "changed"
            texts.append(" ".join(copy))
    texts += texts[5:9]
    docs = spark.createDataFrame([(len(texts) - i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    prints = {len(texts) - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest_reachable(len(texts) + 1, links)
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: want[i] for i in prints}
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({want[i] for i in prints})


def test_one_of_repeated_and_nameless_rows_stays(spark):
    same = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z"), (None, "x y z"), (2, None)]
    docs = spark.createDataFrame([(*r, "", "") for r in same], DOCS)
    kept = simhash.keep_representatives(docs).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, "a b c d"), (None, "x y z"), (2, None)])
    assert simhash.keep_representatives(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_fingerprints_share_a_choice_of_blocks(distance):
    random = np.random.default_rng(distance)
    masks = simhash.block_masks(distance)
    for _ in range(300):
        flips = sum(1 << int(b) for b in random.choice(64, distance, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_chunks_stay_small_where_rows_share_a_coordinate():
    random = np.random.default_rng(8)
    x = np.concatenate([np.zeros(700), random.normal(size=200), np.full(100, 0.5)])
    cuts = np.quantile(x, np.arange(1, 20) / 20, method="lower").tolist()
    home, first, last = embeddings.chunks_within(cuts, x, random.permutation(len(x)), 0.1)
    assert np.bincount(home).max() <= 150
    near = np.abs(x[:, None] - x) <= 0.1
    assert ((first[:, None] <= home) & (home <= last[:, None]))[near].all()


@pytest.mark.parametrize("shared", [False, True])
def test_near_duplicate_vectors_equal_brute_force(spark, shared):
    random = np.random.default_rng(6)
    base = random.normal(size=(12, 16))
    vectors = [(b + random.normal(size=16) * s).tolist() for b in base for s in (0, 0.15, 0.3, 0.4, 0.5, 0.5)]
    if shared:
        # Vectors along the axes, which have most coordinates in common, and others close to them.
        axes = np.eye(80)
        vectors = [*axes.tolist(), *(axes[:60] + axes[1:61] * 0.4).tolist()]
    vectors += [vectors[0], (2 * np.array(vectors[0])).tolist(), [0.0] * 16, None, [], [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, kept string")

    def cosine(a, b):
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return 0
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return np.dot(a, b) / size if np.isfinite(size) and size else 0

    links = [(i, j) for i in range(len(vectors)) for j in range(i) if cosine(vectors[i], vectors[j]) >= 0.9]
    count = Counter(x for link in links for x in link)
    want = smallest_reachable(len(vectors), links)
    assert len(links) > 50
    for chunk_rows in (4096, 9):
        found = embeddings.near_duplicate_vectors(table, chunk_rows=chunk_rows).collect()
        assert {tuple(r) for r in found} == {(i, count[i], want[i], want[i] == i) for i in range(len(vectors))}
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_near_duplicate_vectors_are_stored_once_however_many_chunks(spark, monkeypatch):
    """The table that tasks compare holds each vector once, not once for every chunk within reach."""
    kept = {}

    def stored(df, job):
        kept[job] = components.stored(df, job)
        return kept[job]

    monkeypatch.setattr(embeddings, "stored", stored)
    vectors = np.random.default_rng(9).normal(size=(300, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    assert embeddings.near_duplicate_vectors(table, chunk_rows=20).count() == 300
    chunks = kept["vector-chunks"].selectExpr("length(vectors) AS size").collect()
    assert len(chunks) > 10
    assert sum(r["size"] for r in chunks) == 300 * 16 * 4


def test_urls_take_the_longest_rule_that_fits(spark):
    random = np.random.default_rng(7)
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/", "allow"), ("a.b.com", "/x/y", "block"), ("org", "", "block"), (None, "/", "block")]
    asked = [None, "", "no scheme", "http://", "https://B.com", "x://com/?q=://b.com/x/", "http://b.com.evil/x/", "http://com./x"]
    for host in ("com", "b.com", "A.b.com", "c.a.b.com", "xb.com", "org", "a.org"):
        asked += [f"http://{host}{p}" for p in ("", "/", "/x", "/x/", "/x/yz?a#b", "#/x/", "/é")] * 3
    order = random.permutation(len(asked))
    pages = spark.createDataFrame([(int(i), asked[i], "clash") for i in order], "page_id bigint, url string, host string")

    def plain(url):
        rest = (url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("#")[0].partition("?")[0]
        fits = [r for r in rules if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=("", "", "allow"))
        return host, path, best[0] + best[1] or None, best[2]

    found = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {tuple(r) for r in found} == {(i, *plain(u)) for i, u in enumerate(asked)}
    none = urls.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), otherwise="block")
    assert {(r["rule"], r["verdict"]) for r in none.collect()} == {(None, "block")} and none.count() == len(asked)


def plain_cost(roles):
    """The least cost over all sequences of states, one for each message."""
    best = 1 << 40
    for states in product((1, 2, 3), repeat=len(roles)):
        cost, before = 0, 0
        for role, state in zip(roles, states):
            cost += min((c for c, p, q, _ in chat.repairs(role if role in chat.STATES else None) if (p, q) == (before, state)), default=1 << 40)
            before = state
        best = min(best, cost)
    return best


# Turns made up for these tests.
def test_conversations_get_the_cheapest_legal_roles(spark):
    random = np.random.default_rng(8)
    talks = [["user", "assistant"], ["assistant"], ["user", "user", "assistant"], ["system", "assistant", None], ["tool", "User "]]
    talks += [list(random.choice(["user", "assistant", "system", "tool"], random.integers(1, 7))) for _ in range(25)]
    turns = [(c, t, str(r) if r else None, f"text {t} <|user|>", "x") for c, roles in enumerate(talks) for t, r in enumerate(roles)]
    table = spark.createDataFrame(turns + turns[:3], "conv_id bigint, turn bigint, role string, text string, part string")
    for part_turns in (1000, 2):
        found = chat.format_conversations(table, part_turns=part_turns).orderBy("conv_id", "part").collect()
        for c, roles in enumerate(talks):
            mine = [r for r in found if r["conv_id"] == c]
            assert {r["cost"] for r in mine} == {plain_cost([r.strip().lower() if r else None for r in roles])}
            text = "".join(r["text"] for r in mine)
            said = [line[2:-2] for line in text.split("\n") if line.startswith("<|")]
            assert all(b in chat.FOLLOWS[a] for a, b in zip(["start", *said], said))
            assert [f"text {t} < |user|>" for t in range(len(roles))] == [x for x in text.split("\n") if x.startswith("text")]


def test_messages_without_conversation_turn_or_text(spark):
    turns = [(None, None, None, None), (None, 0, "user", "a"), (1, None, "assistant", "late"), (1, 0, "user", None), (1, 0, "user", None)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = chat.format_conversations(table).collect()
    assert Counter(r["conv_id"] for r in found) == {None: 2, 1: 2}
    assert "".join(r["text"] for r in sorted(found, key=lambda r: r["part"]) if r["conv_id"]) == "<|user|>\n\n<|assistant|>\nlate\n"
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_many_messages_of_one_turn_are_repaired_in_pieces(spark):
    turns = [(1, t, "user" if t % 2 == 0 else "assistant", f"turn {t}") for t in range(4)]
    turns += [(1, None, "user", f"loose {i}") for i in range(60)] + [(1, 2, "user", f"again {i}") for i in range(30)]
    turns += [(2, 0, "user", "short")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    said = {}
    for part_turns in (4, 1000):
        found = chat.format_conversations(table, part_turns=part_turns).orderBy("conv_id", "part", "piece").collect()
        said[part_turns] = "".join(r["text"] for r in found)
        assert sum(r["n_messages"] for r in found) == len(turns)
        assert max(r["n_messages"] for r in found) <= (20 if part_turns == 4 else len(turns))
        assert len({r["cost"] for r in found if r["conv_id"] == 1}) == 1
    lines = [[x for x in text.split("\n") if x and not x.startswith("<|")] for text in said.values()]
    assert lines[0] == lines[1]


def test_equal_messages_without_ids_all_stay(spark):
    turns = [(1, 0, "user", "hello")] * 2 + [(1, None, "user", "yes")] * 60 + [(None, None, "user", "yes")] * 3 + [(None, 0, "user", "yes")] * 2
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    for part_turns in (4, 1000):
        found = chat.format_conversations(table, part_turns=part_turns).collect()
        assert [r["n_messages"] for r in found if r["conv_id"] is None] == [1] * 5
        mine = [r for r in found if r["conv_id"] == 1]
        assert "".join(r["text"] for r in mine).count("yes\n") == 60 and sum(r["n_messages"] for r in mine) == 61
        assert part_turns == 1000 or max(r["n_messages"] for r in mine) <= 20


def test_crowded_conversations_give_few_pieces_of_even_size(spark):
    turns = [(1, i % 40, "user", f"message {i}") for i in range(4000)] + [(1, 3, "assistant", f"reply {i}") for i in range(3000)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = chat.format_conversations(table, part_turns=100).collect()
    assert sum(r["n_messages"] for r in found) == 7000 and max(r["n_messages"] for r in found) < 200
    assert {r["n_rows"] for r in found} == {len(found)} and len(found) <= 71
