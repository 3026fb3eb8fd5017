"""Learned models over subscriber features: the multi-SIM classifier and behavioural segments.

Features are built with the same Spark jobs as the profile export, then fed to
``pyspark.ml`` pipelines that train and score on the executors.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.cleaning import as_number, day_to_date, in_period, trim_spaces
from linepulse.plans.export import SUBSCRIBER_COLUMNS, build_voice_features, call_pair_totals
from linepulse.plans.locations import LOCATION_COLUMNS, build_day_night_areas
from linepulse.plans.recharges import RECHARGE_COLUMNS, build_recharge_rfm
from linepulse.plans.traffic import VOICE_COLUMNS, build_data_usage
from linepulse.sources.store import Store
from linepulse.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURE_DEBUT = "20240101"
FEATURE_FIN = "20240630"
CATEGORICAL = ("hds_multiple_sim_support", "device", "hds_platform", "formule", "model")
NUMERIC = ("anciennete", "age", "nb_sim_orange", "appel_orange_3_last_m", "appel_free_3_last_m",
           "appel_expresso_3_last_m", "min_appel_orange_3_last_m", "min_appel_free_3_last_m",
           "min_appel_expresso_3_last_m", "usage_data_90j", "montant_recharge", "frequence_recharge",
           "competitor_share", "imei_lines")


def first_subscriber_rows(subscribers: DataFrame) -> DataFrame:
    """One base row per line: the first in column order.

    Copies collapse in a partial aggregate first, so the ranking only sees a line's
    distinct variants, however many copies of one row the export holds.
    """
    order = [F.col(c).asc_nulls_first() for c in SUBSCRIBER_COLUMNS[1:]]
    w = Window.partitionBy("msisdn").orderBy(*order)
    variants = subscribers.select(*SUBSCRIBER_COLUMNS).distinct()
    return variants.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") == 1).drop("__pos")


def subscriber_features(spark: SparkSession, source_dir: str, debut: str = FEATURE_DEBUT,
                        fin: str = FEATURE_FIN) -> DataFrame:
    """Base attributes plus calls and minutes per network, data use and top-up figures."""
    t = Tables(spark, source_dir)
    base = first_subscriber_rows(t.get("subscribers", *SUBSCRIBER_COLUMNS).where(F.col("msisdn").isNotNull()))
    voice = t.get("voice_traffic", *VOICE_COLUMNS)
    per_network, _ = build_voice_features(call_pair_totals(voice, debut, fin))
    usage = build_data_usage(t.get("data_traffic", "msisdn", "data_volume", "day"), debut, fin)
    rfm = build_recharge_rfm(t.get("recharges", *RECHARGE_COLUMNS), debut, fin).select(
        "msisdn", "montant_recharge", "frequence_recharge")
    handsets = (base.where(F.col("equipment_identity").isNotNull())
                    .groupBy("equipment_identity").agg(F.count(F.lit(1)).alias("imei_lines")))
    joined = (base.join(per_network, "msisdn", "left").join(usage, "msisdn", "left").join(rfm, "msisdn", "left")
                  .join(handsets, "equipment_identity", "left"))
    calls = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("appel_orange_3_last_m", "appel_free_3_last_m",
                                                          "appel_expresso_3_last_m")]
    total = calls[0] + calls[1] + calls[2]
    joined = joined.withColumn("competitor_share", F.when(total > 0, (calls[1] + calls[2]) / total).otherwise(0.0))
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    return joined.select("msisdn", *CATEGORICAL, *filled, F.col("multisim_concurrent").cast("double").alias("label"))


def _feature_stages(numeric=NUMERIC, categorical=CATEGORICAL):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(numeric) + [f"{c}_oh" for c in categorical], outputCol="features")
    return [*indexers, encoder, assembler]


def is_held_out(msisdn_col="msisdn") -> F.Column:
    return F.substring(F.col(msisdn_col), -1, 1).isin("0", "1")


def multisim_classifier(spark: SparkSession, source_dir: str, store: Store | None = None, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted classifier for competitor-SIM use and score every line.

    Lines whose number ends in 0 or 1 are held out; the held-out ROC area is logged and
    stored with the model.  Returns ``msisdn, score, predicted``.
    """
    store = store or Store.for_source(spark, source_dir)
    features = store.save(subscriber_features(spark, source_dir), "multisim_classifier_features")
    train = features.where(~is_held_out() & F.col("label").isNotNull())
    pipeline = Pipeline(stages=_feature_stages() + [GBTClassifier(labelCol="label", featuresCol="features",
                                                                   maxIter=40, maxDepth=4, seed=seed)])
    model = pipeline.fit(train)
    model.write().overwrite().save(store.path("multisim_classifier_model"))
    scored = model.transform(features).withColumn("score", vector_to_array("probability")[1])
    held = scored.where(is_held_out() & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    log.info("multisim_classifier held-out ROC area: %.4f", auc)
    store.overwrite(spark.createDataFrame([("heldout_roc_auc", float(auc))], "metric string, value double"),
                    "multisim_classifier_metrics")
    return scored.select("msisdn", "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))


SEGMENT_NUMERIC = ("appel_orange_3_last_m", "appel_free_3_last_m", "appel_expresso_3_last_m",
                   "min_appel_orange_3_last_m", "usage_data_90j", "montant_recharge", "frequence_recharge",
                   "competitor_share", "anciennete", "same_area")


def subscriber_segments(spark: SparkSession, source_dir: str, k: int = 6, seed: int = 11,
                        store: Store | None = None) -> DataFrame:
    """Cluster lines into ``k`` behavioural segments (k-means on standardised usage, mobility
    and top-up features).  Returns ``msisdn, segment`` and the features used."""
    store = store or Store.for_source(spark, source_dir)
    t = Tables(spark, source_dir)
    features = subscriber_features(spark, source_dir)
    areas = build_day_night_areas(t.get("locations", *LOCATION_COLUMNS), FEATURE_DEBUT, FEATURE_FIN)
    same = F.when(F.col("ca_cr_commune_day") == F.col("ca_cr_commune_night"), 1.0).otherwise(0.0)
    data = features.join(areas.select("msisdn", same.alias("same_area")), "msisdn", "left").fillna(0.0, ["same_area"])
    # heavy-tailed volumes on a log scale, so a few very busy lines do not form segments alone
    for c in SEGMENT_NUMERIC[:7]:
        data = data.withColumn(c, F.log1p(F.greatest(F.col(c), F.lit(0.0))))
    data = store.save(data.select("msisdn", *SEGMENT_NUMERIC), "subscriber_segments_features")
    assembler = VectorAssembler(inputCols=list(SEGMENT_NUMERIC), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(data)
    model.write().overwrite().save(store.path("subscriber_segments_model"))
    return model.transform(data).select("msisdn", F.col("segment").cast("int").alias("segment"), *SEGMENT_NUMERIC)


CHURN_DEBUT, CHURN_FIN = "20240201", "20240430"


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(msisdn, day, kind, events, volume)``: what each line did on each day, whatever the rows say otherwise."""
    tables = Tables(spark, source_dir)
    sources = [("call", tables.get("voice_traffic", "caller_msisdn", "day", "dureeappel"), trim_spaces("caller_msisdn"), as_number("dureeappel")),
               ("data", tables.get("data_traffic", "msisdn", "day", "data_volume"), trim_spaces("msisdn"), F.col("data_volume").cast("double")),
               ("topup", tables.get("recharges", "msisdn", "day", "montant"), F.col("msisdn"), F.col("montant").cast("double"))]
    rows = [table.groupBy(line.alias("msisdn"), "day").agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("events"), F.sum(volume).alias("volume"))
            for kind, table, line, volume in sources]
    return reduce(DataFrame.unionByName, rows)


def churn_features(activity: DataFrame, debut: str, fin: str) -> DataFrame:
    """Per line active from ``debut`` to ``fin``: activity by kind over that time, its last month and its last two weeks, and how long ago it ended.

    Rows after ``fin`` are never read, so no feature knows what came later.
    """
    age = F.datediff(day_to_date(F.lit(fin)), day_to_date("day"))
    past = activity.where(in_period("day", debut, fin)).withColumn("age", age)
    figures = [F.countDistinct("day").alias("days"), F.min("age").alias("silence"), F.max("age").alias("first_seen")]
    for days in (14, 30, 90):
        for kind in ("call", "data", "topup"):
            now = (F.col("kind") == kind) & (F.col("age") < days)
            figures += [F.count(F.when(now, 1)).alias(f"{kind}_days_{days}"), F.sum(F.when(now, F.col("events")).otherwise(0)).alias(f"{kind}_events_{days}"),
                        F.coalesce(F.sum(F.when(now, F.col("volume"))), F.lit(0.0)).alias(f"{kind}_volume_{days}")]
    grouped = past.groupBy("msisdn").agg(*figures)
    return grouped.select("msisdn", *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in grouped.columns[1:]))


def churn_risk(spark: SparkSession, source_dir: str, store: Store | None = None, seed: int = 7) -> DataFrame:
    """Score how likely each line active by the end of April is to fall silent in May and June.

    Features end where the labels begin.  Lines whose number ends in 0 or 1 are held out; the held-out ROC area is
    stored with the model.  Returns ``msisdn``, ``silent`` and ``score``.
    """
    store = store or Store.for_source(spark, source_dir)
    activity = daily_activity(spark, source_dir)
    lines = Tables(spark, source_dir).get("subscribers", "msisdn").distinct()
    later = activity.where(in_period("day", "20240501", "20240630")).select("msisdn").distinct().withColumn("later", F.lit(True))
    rows = lines.join(churn_features(activity, CHURN_DEBUT, CHURN_FIN), "msisdn").join(later, "msisdn", "left")
    rows = store.save(rows.withColumn("silent", F.when(F.col("later"), 0).otherwise(1)).drop("later"), "churn_risk_features")
    features = [c for c in rows.columns if c not in ("msisdn", "silent")]
    stages = [VectorAssembler(inputCols=features, outputCol="features"),
              RandomForestClassifier(labelCol="silent", featuresCol="features", numTrees=100, maxDepth=6, minInstancesPerNode=5, seed=seed)]
    train = rows.where(~is_held_out())
    if train.select("silent").distinct().count() < 2:  # nothing to tell apart
        return rows.select("msisdn", "silent", F.lit(0.5).alias("score"))
    model = Pipeline(stages=stages).fit(train)
    model.write().overwrite().save(store.path("churn_risk_model"))
    scored = model.transform(rows)
    held_out = scored.where(is_held_out())
    area = BinaryClassificationEvaluator(labelCol="silent", rawPredictionCol="probability").evaluate(held_out)
    store.overwrite(spark.createDataFrame([(area,)], "held_out_roc_area double"), "churn_risk_metrics")
    log.info("churn risk: held-out ROC area %.3f", area)
    return scored.select("msisdn", "silent", vector_to_array("probability")[1].alias("score"))
