"""Distributed operators against brute-force versions on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickpulse.operators.graph import pagerank
from clickpulse.operators.ordering import with_ordinal, with_prior_max
from clickpulse.operators.sessions import with_sessions
from clickpulse.operators.topk import top_k_per_group

T0 = dt.datetime(2026, 3, 31, 23, 0)


def _clicks(seed=7, n=600):
    """Made-up clicks: one hot visitor, ties in event time, gaps around 30 minutes."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(12)}"
        step = rng.choice([0, 1, 5, 40, 600, 1799, 1800, 1801, 4000])
        rows.append((i + 1, user, f"/p{rng.randrange(6)}", step))
    out, clock = [], {}
    for msg_id, user, page, step in rows:
        clock[user] = clock.get(user, T0) + dt.timedelta(seconds=step)
        out.append((msg_id, user, page, clock[user]))
    rng.shuffle(out)
    return out


def _brute(rows):
    pdf = pd.DataFrame(rows, columns=["msg_id", "user_id", "page_url", "event_time"])
    pdf = pdf.sort_values(["user_id", "event_time", "msg_id"]).reset_index(drop=True)
    g = pdf.groupby("user_id")
    pdf["prev_time"] = g.event_time.shift(1)
    pdf["prev_page"] = g.page_url.shift(1)
    pdf["prev2_time"] = g.event_time.shift(2)
    pdf["prev2_page"] = g.page_url.shift(2)
    pdf["next_time"] = g.event_time.shift(-1)
    start = pdf.prev_time.isna() | (pdf.event_time - pdf.prev_time > pd.Timedelta(minutes=30))
    pdf["session_start"] = pdf.event_time.where(start)
    pdf["session_start"] = pdf.groupby("user_id").session_start.ffill()
    return pdf.set_index("msg_id").sort_index()


def test_sessions_match_brute_force_at_every_grain(spark):
    rows = _clicks()
    df = spark.createDataFrame(rows, "msg_id bigint, user_id string, page_url string, event_time timestamp")
    want = _brute(rows)
    for grain in (1, 60, 3600, 10**9):
        got = with_sessions(df, grain_seconds=grain).toPandas().set_index("msg_id").sort_index()
        for col in ("session_start", "prev_time", "prev_page", "prev2_time", "prev2_page", "next_time"):
            a, b = want[col], got[col]
            same = (a == b) | (a.isna() & b.isna())
            assert same.all(), (grain, col)


def test_ordinal_and_prior_max(spark):
    rng = np.random.default_rng(3)
    ids = rng.choice(10**9, size=3000, replace=False)
    vals = rng.integers(0, 10**6, size=3000)
    df = spark.createDataFrame([(int(i), int(v), "x" * 50) for i, v in zip(ids, vals)], "k bigint, v bigint, pad string")
    got = with_ordinal(df, "k", parts=7).toPandas().sort_values("k")
    assert (got["ordinal"].to_numpy() == np.arange(len(got))).all()
    pm = with_prior_max(df, "k", "v", "pm", parts=5).toPandas().sort_values("k")
    want = pm["v"].cummax().shift(1)
    assert ((pm["pm"] == want) | (pm["pm"].isna() & want.isna())).all()


def test_top_k_per_group_equals_plain_rank(spark):
    rng = random.Random(5)
    rows = [(g, f"p{i}", rng.randrange(5)) for g in range(4) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, page string, c int")
    order = [F.col("c").desc(), F.col("page").asc()]
    got = sorted((r.g, r.rank, r.page) for r in top_k_per_group(df, ["g"], order, 7, "page", splits=4).collect())
    pdf = pd.DataFrame(rows, columns=["g", "page", "c"]).sort_values(["g", "c", "page"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    want = sorted((int(r.g), int(r.rank), r.page) for r in pdf[pdf["rank"] <= 7].itertuples())
    assert got == want


def test_pagerank_fixed_point(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "c", 3.0), ("d", "a", 1.0)]
    nodes = ["a", "b", "c", "d", "e"]
    got = pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, w double"),
        tol=1e-12,
    )
    ranks = {r.node: r.rank for r in got.collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((5, 5))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    for j in range(5):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / 5
    r = np.full(5, 0.2)
    for _ in range(2000):
        r = 0.15 / 5 + 0.85 * m @ r
    for n in nodes:
        assert abs(ranks[n] - r[idx[n]]) < 1e-9
    assert abs(sum(ranks.values()) - 1.0) < 1e-12
