"""Interest-based discovery: look-alike users, interest clusters and tag embeddings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilesmith.config import LONGEST_LOOKBACK
from profilesmith.operators import audience as aud
from profilesmith.operators import interest as itr
from profilesmith.operators import tags
from profilesmith.plans.context import audience_inputs, resolve_as_of
from profilesmith.plans.model_jobs import interest_features
from profilesmith.session import shared_dir
from profilesmith.sources.interest_log import read_log_lines


def _user_tag_vectors(spark: SparkSession, root: str, as_of: str, audience: DataFrame) -> DataFrame:
    """``user_pin, dim, tag, w, member``: log-scaled long-horizon sums, L2-normalised per user.

    ``member`` tells the users of ``audience``, which holds each ``user_pin`` once.
    """
    kept = itr.window_lines(read_log_lines(spark, root), as_of, LONGEST_LOOKBACK, keep=()).where(
        F.col("user_pin") != ""
    )
    sums = tags.tag_sums(kept, ("user_pin",)).withColumn("w", F.log1p("weight"))
    norms = sums.groupBy("user_pin").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    # Users are marked in their one row of norms, so that their tags need not move to meet the audience.
    norms = norms.join(audience.select("user_pin", F.lit(True).alias("member")), "user_pin", "left")
    return sums.join(norms, "user_pin").where(F.col("norm") > 0).select(
        "user_pin", "dim", "tag", (F.col("w") / F.col("norm")).alias("w"), F.coalesce("member", F.lit(False)).alias("member")
    )


def lookalike_audience(
    spark: SparkSession, root: str, as_of: str | None = None, bpin: str | None = None, k: int = 100
) -> DataFrame:
    """Users outside an entity's day-D audience whose interests are closest to it.

    The audience's interest centroid is the mean of its members' normalised tag
    vectors; every other user is scored by the dot product with it, computed by
    joining user tags to the centroid on (dim, tag). Without ``bpin`` the
    entity with the largest audience is used.
    """
    day = resolve_as_of(spark, root, as_of)
    ed, du, up = audience_inputs(spark, root)
    members = (
        aud.join_paths(ed, du, up, day, attrs=(), keep_ids=True)
        .where(F.col("bpin").isNotNull())
        .select("bpin", "user_pin")
        .distinct()
    )
    if bpin is None:
        top = members.groupBy("bpin").count().orderBy(F.desc("count"), "bpin").first()
        if top is None:
            return spark.createDataFrame([], "bpin string, rank int, user_pin string, score double")
        bpin = top["bpin"]
    audience = members.where(F.col("bpin") == bpin).select("user_pin")
    shared_dir(spark)
    vectors = _user_tag_vectors(spark, root, day, audience).checkpoint()
    size = audience.count()
    centroid = (
        vectors.where("member")
        .groupBy("dim", "tag")
        .agg((F.sum("w") / F.lit(max(size, 1))).alias("c"))
    )
    scores = (
        vectors.where("NOT member")
        .join(centroid, ["dim", "tag"])
        .groupBy("user_pin")
        .agg(F.sum(F.col("w") * F.col("c")).alias("score"))
    )
    order = [F.desc("score"), "user_pin"]
    top_users = scores.orderBy(*order).limit(k)
    return top_users.select(
        F.lit(bpin).alias("bpin"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "user_pin",
        "score",
    )


def user_interest_clusters(
    spark: SparkSession, root: str, as_of: str | None = None, clusters: int = 12, seed: int = 11
) -> DataFrame:
    """K-means segments of users by their long-horizon tag weights (log-scaled, hashed, L2-normalised)."""
    day = resolve_as_of(spark, root, as_of)
    features = interest_features(spark, root, day).where(F.size("terms") > 0)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 12),
            Normalizer(inputCol="tf", outputCol="features"),
            KMeans(k=clusters, seed=seed, maxIter=30),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select("user_pin", F.col("prediction").alias("cluster"))


def tag_embeddings(
    spark: SparkSession, root: str, as_of: str | None = None, size: int = 32, min_count: int = 3, seed: int = 5
) -> DataFrame:
    """Vectors of ``dim=tag`` terms learned from which terms appear on the same log line.

    Each kept line of the long horizon is one sentence of its valid terms.
    Terms seen fewer than ``min_count`` times get no vector.
    """
    day = resolve_as_of(spark, root, as_of)
    kept = itr.window_lines(read_log_lines(spark, root), day, LONGEST_LOOKBACK, keep=())
    line_id = F.monotonically_increasing_id()
    valid = tags.valid_tokens(kept.withColumn("line_id", line_id), ("line_id",))
    sentences = valid.groupBy("line_id").agg(
        F.collect_list(F.concat_ws("=", "dim", "tag")).alias("terms")
    ).where(F.size("terms") >= 2)
    w2v = Word2Vec(
        vectorSize=size,
        minCount=min_count,
        windowSize=5,
        maxSentenceLength=1000,
        numPartitions=max(1, spark.sparkContext.defaultParallelism),
        seed=seed,
        inputCol="terms",
        outputCol="v",
    )
    vectors = w2v.fit(sentences).getVectors()
    return vectors.select(
        F.col("word").alias("term"),
        F.split("word", "=", 2)[0].alias("dim"),
        F.split("word", "=", 2)[1].alias("tag"),
        vector_to_array("vector").alias("vector"),
    )
