"""Jobs over cost allocations and sync-run resource samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timex import ts_lit
from ..operators.stats import exact_median
from ..sources.tables import read_table

IDLE = "__idle__"
COST_COLUMNS = ["cpu_cost", "ram_cost", "pv_cost", "network_cost", "gpu_cost"]


def _cost():
    total = F.lit(0.0)
    for c in COST_COLUMNS:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def _first_label(key: str):
    return F.try_element_at(F.filter("labels", lambda l: l["key"] == key), F.lit(1))["value"]


def cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost per cluster and team label; idle capacity counts under its cluster with no team."""
    alloc = read_table(spark, folder, "cost_allocations")
    team = F.when(F.col("namespace") == IDLE, F.lit(None).cast("string")).otherwise(_first_label("team"))
    return alloc.groupBy("window_start", "cluster", team.alias("team")).agg(F.sum(_cost()).alias("total"))


def share_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster's daily idle cost spread over its other allocations in proportion to their cost.

    Idle and non-idle sums per (cluster, day) are one aggregation joined back,
    so a cluster with most of the rows is combined map-side, not gathered.
    """
    alloc = read_table(spark, folder, "cost_allocations").withColumn("cost", _cost())
    idle = F.col("namespace") == IDLE
    sums = alloc.groupBy("cluster", "window_start").agg(
        F.sum(F.when(idle, F.col("cost")).otherwise(0.0)).alias("_idle"),
        F.sum(F.when(~idle, F.col("cost")).otherwise(0.0)).alias("_busy"),
    )
    rows = alloc.filter(~idle).join(sums, ["cluster", "window_start"])
    share = F.when(F.col("_busy") == 0, F.lit(0.0)).otherwise(F.col("_idle") * F.col("cost") / F.col("_busy"))
    return rows.select(
        "window_start", "cluster", "namespace", "cost", share.alias("share"), (F.col("cost") + share).alias("total")
    )


def usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sync run: max, exact median and mean of CPU, memory and latency, and response size totals."""
    s = read_table(spark, folder, "monitor_samples")
    base = s.groupBy("run_id").agg(
        F.max("cpu_percent").alias("cpu_max"),
        F.avg("cpu_percent").alias("cpu_mean"),
        F.floor(F.max("memory_mb")).cast("bigint").alias("memory_max"),
        F.avg("memory_mb").alias("memory_mean"),
        F.max("latency_ms").alias("latency_max"),
        F.avg("latency_ms").alias("latency_mean"),
        F.coalesce(F.sum("response_bytes"), F.lit(0)).cast("bigint").alias("bytes_total"),
        F.coalesce(F.avg("response_bytes"), F.lit(0.0)).alias("bytes_mean"),
    )
    long = s.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.lit("cpu").alias("m"), F.col("cpu_percent").cast("double").alias("v")),
                F.struct(F.lit("memory").alias("m"), F.col("memory_mb").cast("double").alias("v")),
                F.struct(F.lit("latency").alias("m"), F.col("latency_ms").cast("double").alias("v")),
                F.struct(F.lit("bytes").alias("m"), F.col("response_bytes").cast("double").alias("v")),
            )
        ).alias("x"),
    ).select("run_id", "x.m", "x.v")
    med = exact_median(long, ["run_id", "m"], "v")
    wide = med.groupBy("run_id").agg(
        *[F.max(F.when(F.col("m") == m, F.col("median"))).alias(f"{m}_median") for m in ("cpu", "memory", "latency", "bytes")]
    )
    out = base.join(wide, "run_id", "left")
    return out.select(
        "run_id",
        "cpu_max",
        "cpu_median",
        "cpu_mean",
        "memory_max",
        "memory_median",
        "memory_mean",
        "latency_max",
        "latency_median",
        "latency_mean",
        "bytes_total",
        "bytes_mean",
        F.coalesce("bytes_median", F.lit(0.0)).alias("bytes_median"),
    )


# Namespaces whose cost all teams of a cluster share, and the month that is charged.
SHARED = [IDLE, "kube-system"]
CHARGED = ("2026-05-01T00:00:00Z", "2026-06-01T00:00:00Z")


def team_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """A month's cost per team: its own, and an even part of what each of its clusters shares.

    Rows without a team label form a team of their own, null. A cluster's shared cost stays out if no team has rows there.
    """
    start, end = (ts_lit(t) for t in CHARGED)
    alloc = read_table(spark, folder, "cost_allocations").filter((F.col("window_start") >= start) & (F.col("window_start") < end))
    shared = F.coalesce(F.col("namespace").isin(SHARED), F.lit(False))
    own = alloc.filter(~shared).groupBy("cluster", _first_label("team").alias("team")).agg(F.sum(_cost()).alias("own_cost"))
    teams = own.groupBy("cluster").agg(F.count("*").alias("teams"))
    parts = alloc.filter(shared).groupBy("cluster").agg(F.sum(_cost()).alias("shared")).join(teams, "cluster")
    charged = own.join(parts.select("cluster", (F.col("shared") / F.col("teams")).alias("part")), "cluster", "left")
    totals = charged.groupBy("team").agg(F.sum("own_cost").alias("own_cost"), F.sum(F.coalesce("part", F.lit(0.0))).alias("shared_cost"))
    return totals.withColumn("total", F.col("own_cost") + F.col("shared_cost"))
