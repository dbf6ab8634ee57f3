"""Models on the stored topic: what they promise of every row, and that they beat a plain guess."""

import json

from clickpulse.operators.clicks import valid_clicks
from clickpulse.plans import models
from clickpulse.sources.tables import click_messages, page_catalog


def _visitors(spark, root):
    return {r.user_id for r in valid_clicks(click_messages(spark, root)).select("user_id").distinct().collect()}


def test_every_visitor_gets_a_bot_score(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    scored = models.bot_classifier(spark, root, f"{scratch}/bots").collect()
    assert len(scored) == len(_visitors(spark, root)) and {r.user_id for r in scored} == _visitors(spark, root)
    assert all(0 <= r.bot_score <= 1 and r.is_bot == (r.bot_score >= 0.5) for r in scored)


def test_clusters_part_the_visitors(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    rows = models.user_behaviour_clusters(spark, root, k=3, out=f"{scratch}/clusters").collect()
    assert {r.user_id for r in rows} == _visitors(spark, root) and len({r.cluster for r in rows}) == 3


def test_forecast_covers_the_last_hours_and_beats_the_flat_mean(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    rows = models.page_click_forecast(spark, root, test_hours=2, out=f"{scratch}/forecast")
    pages = page_catalog(spark, root).select("page_url").distinct().count()
    assert rows.count() == 120 * pages == rows.select("window_start", "page_url").distinct().count()
    report = json.loads(spark.read.text(f"{scratch}/forecast/report").first()[0])
    assert report["model_mae"] < report["baseline_mae"]
