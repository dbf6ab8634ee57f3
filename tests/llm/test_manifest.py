"""The Merkle manifest of a table, against a tree built in plain Python."""

import hashlib
import zlib
from collections import Counter

from clickpulse.llm import queries

DOCS = "doc_id bigint, source string, lang string, n_chars int, text string, leaf string, tree string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(digests):
    """The root, and for each leaf the digests left and right of its path at each level."""
    paths = [[] for _ in digests]
    nodes = [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            texts = [d for d, _ in run]
            for n, (_, leaves) in enumerate(run):
                for i in leaves:
                    paths[i].append(("".join(texts[:n]), "".join(texts[n + 1 :])))
            above.append((sha("".join(texts)), [i for _, leaves in run for i in leaves]))
        nodes = above
    return nodes[0][0], paths


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(plain_leaf(r)))):
        groups.setdefault(row[1], []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r) for r in groups[s]]) for s in sources}
    root, tops = plain_tree([trees[s][0] for s in sources])
    for source, top in zip(sources, tops):
        subroot, paths = trees[source]
        for row, path in zip(groups[source], paths):
            text = row[4]
            if text and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = plain_leaf((*row[:4], text))
            for left, right in path + top:
                folded = sha(left + folded + right)
            proof = sha("".join(left + right for left, right in path + top))
            yield row[0], plain_leaf(row), subroot, root, proof, folded, folded == root


def manifest(spark, folder, rows):
    spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return queries.document_manifest(spark, folder)


def test_manifest_equals_a_plain_tree(spark, scratch):
    rows = [(i * 7 % 1009, "hot", "en", i, f"text {i}\nmore") for i in range(250)]  # more leaves than one block holds
    rows += [(2000 + i, f"site{i}", None, None, "é\n" * i) for i in range(90)]  # more groups than one block holds
    rows += [(3000, None, "en", 1, None), (3001, "", "en", 1, ""), (3002, "", None, 5, "-"), (3003, "é", "en", 5, "\n\n")]
    rows += [(3004, "a", "en", 3_000_000, "long text\n" * 300_000)]
    found = manifest(spark, scratch, rows).collect()
    assert sorted(map(tuple, found)) == sorted(plain_manifest(rows))
    assert {r["verified"] for r in found} == {True, False}


def test_repeated_and_nameless_rows_are_leaves_of_their_own(spark, scratch):
    rows = [(1, "a", "en", 1, "x\n")] * 5 + [(None, "a", None, None, None)] * 2 + [(1, "a", "en", 1, "y")]
    assert Counter(map(tuple, manifest(spark, scratch, rows).collect())) == Counter(plain_manifest(rows))


def test_a_single_row_is_the_root_and_no_rows_have_none(spark, scratch):
    row = (4, "a", "en", 1, "x")
    (only,) = manifest(spark, f"{scratch}/one", [row]).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] == plain_leaf(row)
    assert only["proof_sha256"] == sha("")
    assert manifest(spark, f"{scratch}/none", []).count() == 0
