"""Models over visitor profiles and page traffic: bot classifier, behaviour clusters, forecast.

Features and labels are DataFrame aggregates; fitting uses Spark ML, which
trains from partitions.  Models and their quality reports are written below
the checkpoint folder (or a given path) for reuse.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import series
from clickpulse.operators.changelog import latest_counts
from clickpulse.operators.clicks import valid_clicks, visits
from clickpulse.plans.bots import latest_verdicts
from clickpulse.session import checkpointed, scratch_path, use_utc
from clickpulse.sources.tables import click_messages, page_catalog, reviewed_users, window_counts_log

# User-agent words that automated clients put in their product tokens.
AUTOMATED_AGENT_RE = r"(?i)(bot|crawl|spider|scrap|curl|wget|python|httpclient|headless|java/|go-http)"

FEATURES = [
    "log_clicks", "pages_per_click", "ips", "agents", "log_max_per_minute", "clicks_per_active_minute",
    "item_share", "cart_share", "automated_agent_share", "log_span_s", "untimed_share",
]


def visitor_features(messages: DataFrame) -> DataFrame:
    """Behaviour features per visitor from its valid clicks (one row per user_id)."""
    v = checkpointed(visits(valid_clicks(messages)))
    per_min = v.where(F.col("minute").isNotNull()).groupBy("user_id", "minute").agg(F.sum("n").alias("c"))
    rate = per_min.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_minutes"), F.max("c").alias("max_per_minute"))

    def share(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)) / F.sum("n")

    prof = v.groupBy("user_id").agg(
        F.sum("n").alias("clicks"),
        F.countDistinct("page_url").alias("pages"),
        F.countDistinct("ip_address").alias("ips"),
        F.countDistinct("user_agent").alias("agents"),
        share(F.col("page_url").contains("/item/")).alias("item_share"),
        share(F.col("page_url").contains("/cart")).alias("cart_share"),
        share(F.coalesce(F.col("user_agent").rlike(AUTOMATED_AGENT_RE), F.lit(False))).alias("automated_agent_share"),
        share(F.col("minute").isNull()).alias("untimed_share"),
        (F.unix_seconds(F.max("last_seen")) - F.unix_seconds(F.min("first_seen"))).alias("span_s"),
    )
    j = prof.join(rate, "user_id", "left").fillna(0, ["active_minutes", "max_per_minute"])
    return j.select(
        "user_id",
        F.log1p("clicks").alias("log_clicks"),
        (F.col("pages") / F.col("clicks")).alias("pages_per_click"),
        F.col("ips").cast("double").alias("ips"),
        F.col("agents").cast("double").alias("agents"),
        F.log1p("max_per_minute").alias("log_max_per_minute"),
        F.when(F.col("active_minutes") > 0, F.col("clicks") / F.col("active_minutes")).otherwise(0.0).alias("clicks_per_active_minute"),
        "item_share", "cart_share", "automated_agent_share",
        F.log1p(F.coalesce("span_s", F.lit(0))).alias("log_span_s"),
        "untimed_share",
    )


def _classifier(seed: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                           maxIter=200, standardization=False),
    ])


def cross_validate(labelled: DataFrame, folds: int = 5, seed: int = 7) -> dict:
    """Area under ROC and recall at 0.5 over folds split by a hash of user_id."""
    fold = F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(folds))
    data = labelled.withColumn("_fold", fold).cache()
    scored = None
    for k in range(folds):
        train = data.where(F.col("_fold") != k)
        test = data.where(F.col("_fold") == k)
        if train.where("label = 1").limit(1).count() == 0 or train.where("label = 0").limit(1).count() == 0:
            continue
        out = _classifier(seed).fit(train).transform(test).select("label", "probability")
        scored = out if scored is None else scored.unionByName(out)
    if scored is None:
        data.unpersist()
        return {"auc": None, "recall": None, "labelled": 0}
    scored = scored.withColumn("p", vector_to_array("probability")[1]).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    r = scored.agg(
        F.sum(F.when((F.col("label") == 1) & (F.col("p") >= 0.5), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    scored.unpersist()
    data.unpersist()
    return {"auc": auc, "recall": (r["tp"] / r["pos"]) if r["pos"] else None, "labelled": r["n"], "bots": r["pos"]}


def bot_classifier(spark: SparkSession, root: str, out: str | None = None, seed: int = 7) -> DataFrame:
    """Score every visitor with a valid click as bot or human, trained on latest analyst verdicts.

    Reports 5-fold cross-validated AUC and recall next to the saved model.
    """
    use_utc(spark)
    out = out or scratch_path(spark, "bot_classifier")
    feats = checkpointed(visitor_features(click_messages(spark, root)))
    verdicts = latest_verdicts(reviewed_users(spark, root)).where(F.col("verdict").isin("bot", "human"))
    labelled = feats.join(
        verdicts.select("user_id", F.when(F.col("verdict") == "bot", 1.0).otherwise(0.0).alias("label")), "user_id"
    )
    report = cross_validate(labelled, seed=seed)
    model: PipelineModel = _classifier(seed).fit(labelled)
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    print(f"bot_classifier cross-validation: {report}")
    scored = model.transform(feats).select("user_id", vector_to_array("probability")[1].alias("bot_score"))
    return scored.select("user_id", "bot_score", (F.col("bot_score") >= 0.5).alias("is_bot"))


def user_behaviour_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 7,
                            out: str | None = None) -> DataFrame:
    """Visitors grouped by k-means over standardised behaviour features."""
    use_utc(spark)
    out = out or scratch_path(spark, "user_behaviour_clusters")
    feats = checkpointed(visitor_features(click_messages(spark, root)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipe.fit(feats)
    model.write().overwrite().save(f"{out}/model")
    return model.transform(feats).select("user_id", F.col("cluster").cast("int").alias("cluster"), *FEATURES)


def page_click_forecast(spark: SparkSession, root: str, test_hours: int = 6, slot_minutes: int = 30,
                        out: str | None = None) -> DataFrame:
    """Forecast each catalog page's per-minute clicks over the final ``test_hours``.

    The forecast of a minute is the median count of the same page in the
    same ``slot_minutes`` slot of the day over the earlier (training)
    minutes: the median minimises absolute error for small counts and the
    slot carries the daily cycle.  The mean absolute error of the model and
    of the flat 24-hour-mean baseline are reported.
    """
    use_utc(spark)
    out = out or scratch_path(spark, "page_click_forecast")
    latest = latest_counts(window_counts_log(spark, root))
    lo, hi = series.span(window_counts_log(spark, root))
    pages = page_catalog(spark, root).select("page_url").distinct()
    grid = series.dense_series(pages, "page_url", lo, hi)
    counts = latest.select("page_url", series.minute_index(F.col("window_start")).alias("m"), "click_count")
    filled = grid.join(counts, ["page_url", "m"], "left").select(
        "page_url", "m", F.coalesce("click_count", F.lit(0)).cast("double").alias("y")
    )
    test_from = hi - test_hours * 60 + 1
    slot = (F.pmod(F.col("m"), F.lit(24 * 60)) / F.lit(slot_minutes)).cast("int")
    filled = filled.withColumn("slot", slot).cache()
    train = filled.where(F.col("m") < test_from)
    test = filled.where(F.col("m") >= test_from)
    profile = train.groupBy("page_url", "slot").agg(F.percentile_approx("y", 0.5, 10000).alias("predicted"))
    baseline = train.where(F.col("m") >= test_from - 24 * 60).groupBy("page_url").agg(F.avg("y").alias("base"))
    pred = test.join(profile, ["page_url", "slot"], "left").join(baseline, "page_url", "left").select(
        "page_url", "m", "y",
        F.greatest(F.coalesce("predicted", F.lit(0.0)), F.lit(0.0)).cast("double").alias("predicted"),
        F.coalesce("base", F.lit(0.0)).alias("base"),
    )
    pred = checkpointed(pred)
    err = pred.agg(
        F.avg(F.abs(F.col("y") - F.col("predicted"))).alias("model_mae"),
        F.avg(F.abs(F.col("y") - F.col("base"))).alias("baseline_mae"),
    ).first()
    report = {"model_mae": err["model_mae"], "baseline_mae": err["baseline_mae"]}
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    print(f"page_click_forecast: {report}")
    filled.unpersist()
    return pred.select(series.index_to_ts(F.col("m")).alias("window_start"), "page_url", "predicted")
