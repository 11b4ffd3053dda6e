"""Cross-device identity resolution as connected components of a device-account graph."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.session import shared_dir, workspace_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every neighbour larger than a node to the node's smallest neighbour-or-self."""
    low = edges.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (
        edges.where(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    down = edges.where(F.col("dst") <= F.col("src"))
    low = down.groupBy("src").agg(F.min("dst").alias("m"))
    members = down.select("src", F.col("dst").alias("v")).unionByName(
        low.select("src", F.col("src").alias("v"))
    )
    return (
        members.join(low, "src")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
    )


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` of every linked node: ``root`` is its component's smallest node.

    ``edges`` holds ``src, dst`` pairs in any direction. Alternating large-star
    and small-star rounds (each a partially aggregated ``min`` and a join) turn
    every component into a star around its smallest node in a logarithmic
    number of rounds. Edges are checkpointed to the shared folder every round,
    so the plan stays short and a lost executor only repeats the current round.
    """
    shared_dir(edges.sparkSession)
    current = _symmetric(edges.select("src", "dst")).checkpoint()
    changed = not current.isEmpty()
    while changed:
        after = _symmetric(_small_star(_symmetric(_large_star(current)))).checkpoint()
        moved = after.join(current, ["src", "dst"], "left_anti").union(
            current.join(after, ["src", "dst"], "left_anti")
        )
        changed = not moved.isEmpty()
        current = after
    return current.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("root"))


def account_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every account and device with the smallest account id of its component.

    ``edges`` holds ``device_id, pin`` pairs. Accounts and devices share one
    node space in which every account sorts before every device, so a
    component's smallest node is its smallest account.

    Returns ``(accounts, devices)`` as ``(node_id, component)`` frames.
    """
    account = F.concat(F.lit("0"), F.col("pin"))
    device = F.concat(F.lit("1"), F.col("device_id"))
    labelled = component_roots(edges.select(account.alias("src"), device.alias("dst"))).select(
        F.substring("node", 1, 1).alias("kind"),
        F.expr("substring(node, 2)").alias("node_id"),
        F.expr("substring(root, 2)").alias("component"),
    )
    return (
        labelled.where(F.col("kind") == "0").select("node_id", "component"),
        labelled.where(F.col("kind") == "1").select("node_id", "component"),
    )


def component_nodes(edges: DataFrame) -> DataFrame:
    """One row per node with its component and the component's account and device counts."""
    accounts, devices = account_components(edges)
    nodes = accounts.withColumn("node_type", F.lit("user")).unionByName(
        devices.withColumn("node_type", F.lit("device"))
    )
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node_type") == "user").alias("users"),
        F.count_if(F.col("node_type") == "device").alias("devices"),
    )
    return nodes.join(sizes, "component").select("node_type", "node_id", "component", "users", "devices")


def propagate_attributes(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Fill missing attribute values from accounts that share a device, until nothing changes.

    ``edges`` holds ``device_id, pin`` links; ``values`` holds ``user_pin,
    attribute, value`` with NULL for a missing value. Each round, every
    device tallies the known values of its accounts, and an account missing a
    value takes the value with the highest tally over all its devices (the
    smallest value on ties). Filled values count as known in the next round.
    Tallies go through devices, so no account pairs are ever formed.

    An account that found nothing in a round shares no device with a value known
    by then. Only the values filled last can help it in the next round, so later
    rounds read and write these and the values still missing, and nothing else.

    Returns ``user_pin, attribute, value, filled_round`` (NULL round for a
    value that was already known, NULL value when none could be found).
    """
    spark = edges.sparkSession
    # Files rather than checkpoints: their sizes are known, while size estimates
    # of joined checkpoints multiply from round to round.
    folder = workspace_path(spark, f"attribute-rounds-{uuid.uuid4().hex}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = stored(edges.select("device_id", F.col("pin").alias("user_pin")).distinct(), "links")
    state = stored(values.select("user_pin", "attribute", "value", F.lit(None).cast("int").alias("filled_round")), "0")
    found = []
    for round_no in count(1):
        latest = state.where(F.col("value").isNotNull())
        missing = state.where(F.col("value").isNull()).select("user_pin", "attribute")
        found.append(latest)
        if latest.isEmpty():
            return reduce(DataFrame.unionByName, found, state.where(F.col("value").isNull()))
        # The values of a device and attribute are brought together once, for the tally and for its readers.
        tallies = (
            links.join(latest, "user_pin")
            .select("device_id", "attribute", "value")
            .repartition("device_id", "attribute")
            .groupBy("device_id", "attribute", "value")
            .agg(F.count("*").alias("n"))
        )
        votes = (
            links.join(missing, "user_pin")
            .join(tallies, ["device_id", "attribute"])
            .groupBy("user_pin", "attribute", "value")
            .agg(F.sum("n").alias("n"))
        )
        best = votes.groupBy("user_pin", "attribute").agg(
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("_best")
        ).select("user_pin", "attribute", F.col("_best.v").alias("value"))
        filled = F.when(F.col("value").isNotNull(), F.lit(round_no)).alias("filled_round")
        state = stored(missing.join(best, ["user_pin", "attribute"], "left").select("user_pin", "attribute", "value", filled), str(round_no))
