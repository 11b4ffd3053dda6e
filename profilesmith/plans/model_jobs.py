"""Learned profile attributes: fill gender and age from interest tags with Spark ML.

Features are a user's long-horizon tag weights on a log scale, hashed into a
sparse vector (``HashingTF``), so the feature space is fixed whatever the
vocabulary size.
Training, scoring and evaluation all run as Spark jobs; the driver only reads
the two evaluation numbers.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.config import LONGEST_LOOKBACK
from profilesmith.functions.attributes import first_value
from profilesmith.operators import interest as itr
from profilesmith.operators import tags
from profilesmith.plans.context import audience_inputs, resolve_as_of
from profilesmith.session import shared_dir, workspace_path
from profilesmith.sources.interest_log import read_log_lines

log = logging.getLogger(__name__)

FEATURE_BITS = 18


def interest_features(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """``user_pin, terms`` for every non-empty user with a kept line in the long horizon.

    ``terms`` are the user's ``dim=tag`` strings, each repeated once more for
    every doubling of its summed weight, so counting terms gives weights on a
    log scale. Users whose lines hold no valid token get an empty list. The
    result is checkpointed, as fitting reads it many times.
    """
    shared_dir(spark)
    kept = itr.window_lines(read_log_lines(spark, root), as_of, LONGEST_LOOKBACK, keep=()).where(
        F.col("user_pin") != ""
    )
    users = kept.select("user_pin").distinct()
    repeats = 1 + F.floor(F.log2(F.col("weight") + 1.0)).cast("int")
    terms = (
        tags.tag_sums(kept, ("user_pin",))
        .select("user_pin", F.struct(F.concat_ws("=", "dim", "tag").alias("term"), repeats.alias("n")).alias("term"))
        .groupBy("user_pin")
        .agg(F.collect_list("term").alias("terms"))
        .withColumn("terms", F.flatten(F.transform("terms", lambda t: F.array_repeat(t["term"], t["n"]))))
    )
    return users.join(terms, "user_pin", "left").select(
        "user_pin", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")
    ).checkpoint()


def _labelled(spark: SparkSession, root: str, as_of: str, attribute: str, usable: list[str]) -> DataFrame:
    """Every user with a profile row of day D and its first ``attribute`` value, NULL if not ``usable``."""
    _, _, up = audience_inputs(spark, root)
    rows = up.where((F.col("dt") == as_of) & F.col("user_pin").isNotNull() & (F.col("user_pin") != ""))
    value = first_value(attribute)
    return rows.groupBy("user_pin").agg(F.max(F.when(value.isin(usable), value)).alias("value"))


def _for_fitting(rows: DataFrame) -> DataFrame:
    """``rows`` in no more partitions than tasks run at once, as every round of fitting sends a gradient of each."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _fit_and_score(
    spark: SparkSession,
    features: DataFrame,
    labelled: DataFrame,
    unlabelled: DataFrame,
    name: str,
    seed: int,
) -> tuple[DataFrame, dict]:
    train_all = features.join(labelled, "user_pin")
    train, test = train_all.randomSplit([0.8, 0.2], seed=seed)
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << FEATURE_BITS)
    model = Pipeline(
        stages=[indexer, hasher, LogisticRegression(maxIter=60, regParam=0.02, elasticNetParam=0.0)]
    ).fit(_for_fitting(train))
    labels = model.stages[0].labels
    scored_test = model.transform(test)
    metrics = scored_test.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.count("*").alias("n"),
    ).first()
    majority = test.groupBy("label_text").count().orderBy(F.desc("count")).first()
    report = {
        "model": name,
        "held_out_rows": metrics["n"],
        "held_out_accuracy": metrics["accuracy"],
        "majority_share": (majority["count"] / metrics["n"]) if metrics["n"] else None,
        "labels": labels,
    }
    base = workspace_path(spark, "models", name)
    model.write().overwrite().save(f"{base}/model")
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(
        f"{base}/report"
    )
    log.info("model %s: %s", name, report)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = to_text.transform(model.transform(features.join(unlabelled, "user_pin")))
    return scored.withColumn("p", vector_to_array("probability")), report


def gender_from_interests(spark: SparkSession, root: str, as_of: str | None = None, seed: int = 7) -> DataFrame:
    """Predicted gender for profiled users without an 'M'/'F' value, from their interest tags."""
    day = resolve_as_of(spark, root, as_of)
    features = interest_features(spark, root, day)
    values = _labelled(spark, root, day, "gender", ["M", "F"])
    known = values.where("value IS NOT NULL").select("user_pin", F.col("value").alias("label_text"))
    unknown = values.where("value IS NULL").select("user_pin")
    scored, report = _fit_and_score(spark, features, known, unknown, "gender", seed)
    female = report["labels"].index("F")
    p_female = F.col("p")[female]
    return scored.select(
        "user_pin",
        F.when(p_female >= 0.5, F.lit("F")).otherwise(F.lit("M")).alias("predicted"),
        p_female.alias("p_female"),
    )


def age_from_interests(
    spark: SparkSession, root: str, as_of: str | None = None, seed: int = 7, min_share: float = 0.01
) -> DataFrame:
    """Predicted age bucket for profiled users lacking one, from their interest tags.

    Buckets are the first age values seen in at least ``min_share`` of the day's
    profile rows; a user without such a value is unlabelled.
    """
    day = resolve_as_of(spark, root, as_of)
    _, _, up = audience_inputs(spark, root)
    firsts = up.where(F.col("dt") == day).select(first_value("age").alias("v"))
    total = firsts.count()
    buckets = [
        r["v"]
        for r in firsts.where(F.col("v").isNotNull()).groupBy("v").count().where(F.col("count") >= min_share * total).collect()
    ]
    features = interest_features(spark, root, day)
    values = _labelled(spark, root, day, "age", buckets)
    known = values.where("value IS NOT NULL").select("user_pin", F.col("value").alias("label_text"))
    unknown = values.where("value IS NULL").select("user_pin")
    scored, _ = _fit_and_score(spark, features, known, unknown, "age", seed)
    return scored.select("user_pin", "predicted", F.array_max("p").alias("confidence"))


def model_report(spark: SparkSession, name: str) -> dict:
    """The evaluation written by the last training of model ``name``."""
    text = spark.read.text(workspace_path(spark, "models", name, "report")).first()["value"]
    return json.loads(text)
