"""Serving-log and topic-bookkeeping queries against their reference SQL in DuckDB."""

import math

import duckdb
import pandas as pd
import pytest

from clickpulse.plans import bots, quality, serving, serving_sql, storage
from clickpulse.sources.tables import table_path

CASES = [
    ("latest_window_counts", serving.latest_window_counts, serving_sql.LATEST_WINDOW_COUNTS_SQL),
    ("clicks_per_page", serving.clicks_per_page, serving_sql.CLICKS_PER_PAGE_SQL),
    ("last_minute_clicks", serving.last_minute_clicks, serving_sql.LAST_MINUTE_CLICKS_SQL),
    ("changelog_overcount_report", serving.changelog_overcount_report, serving_sql.CHANGELOG_OVERCOUNT_REPORT_SQL),
    ("hourly_page_counts", serving.hourly_page_counts, serving_sql.HOURLY_PAGE_COUNTS_SQL),
    ("page_group_clicks", serving.page_group_clicks, serving_sql.PAGE_GROUP_CLICKS_SQL),
    ("top_pages_per_hour", serving.top_pages_per_hour, serving_sql.TOP_PAGES_PER_HOUR_SQL),
    ("page_click_drops", serving.page_click_drops, serving_sql.PAGE_CLICK_DROPS_SQL),
    ("critical_page_silent_minutes", serving.critical_page_silent_minutes, serving_sql.CRITICAL_PAGE_SILENT_MINUTES_SQL),
    ("page_slow_declines", serving.page_slow_declines, serving_sql.PAGE_SLOW_DECLINES_SQL),
    ("trending_pages", serving.trending_pages, serving_sql.TRENDING_PAGES_SQL),
    ("stream_hourly_totals", storage.stream_hourly_totals, serving_sql.HOURLY_TOTALS_SQL),
    ("latest_user_verdicts", bots.latest_user_verdicts,
     serving_sql.LATEST_USER_VERDICTS_SQL),
    ("partition_offset_check", quality.partition_offset_check, serving_sql.PARTITION_OFFSET_CHECK_SQL),
    ("duplicate_payloads", quality.duplicate_payloads, serving_sql.DUPLICATE_PAYLOADS_SQL),
]

TABLES = ("window_counts_log", "page_catalog", "reviewed_users", "click_messages")


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def _same(a: pd.DataFrame, b: pd.DataFrame) -> None:
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    for col in a.columns:
        for x, y in zip(a[col], b[col]):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or math.isclose(float(x), float(y), rel_tol=1e-9), (col, x, y)
            else:
                assert x == y, (col, x, y)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, query, sql):
    root = f"{data_dir}/{scale}"
    got = query(spark, root).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    want = con.execute(sql).df()
    _same(_norm(got), _norm(want[got.columns]))
