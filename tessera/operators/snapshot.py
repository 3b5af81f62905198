"""Keyed snapshots: a put keeps one row per key, the latest version winning.

A snapshot's rows lie in buckets by their keys' hash.  A merge reads only the buckets that its
updates fall into, keeps for every key the row with the greatest version columns, and writes
those buckets under a new load; all others stay the files they are.  A manifest per snapshot
version tells which load holds each bucket.  It is written last, so a merge that fails leaves
the version it started from current and whole.  Merging the same updates again yields the same rows.

One merge at a time may write to a snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BUCKET = "_bucket"


def upsert_latest(
    base: DataFrame | None, updates: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """One row per key: the row with the greatest ``version`` among base and updates."""
    rows = updates if base is None else base.unionByName(updates)
    cols = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(v) for v in version])).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*rows.columns)


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version numbers under ``root`` (one small listing), and whether each one's manifest is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return {}
    folders = [s.getPath() for s in fs.listStatus(path(root)) if s.getPath().getName().startswith("version=")]
    return {int(f.getName().split("=", 1)[1]): fs.exists(path(f, "_SUCCESS")) for f in folders}


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Newest complete version under ``root``."""
    return max((v for v, complete in _versions(spark, root).items() if complete), default=None)


def _read_manifest(spark: SparkSession, root: str, version: int) -> dict:
    """``buckets`` (their number), ``schema`` and ``loads`` (the load that holds each bucket with rows)."""
    return json.loads(spark.read.text(f"{root.rstrip('/')}/version={version}").first()[0])


def _read_buckets(spark: SparkSession, root: str, manifest: dict, only: Sequence[int] | None = None) -> DataFrame:
    data, schema = f"{root.rstrip('/')}/data", StructType.fromJson(manifest["schema"])
    loads = manifest["loads"] if only is None else {b: manifest["loads"][b] for b in map(str, only) if b in manifest["loads"]}
    if not loads:
        return spark.createDataFrame([], schema)
    paths = [f"{data}/load={load}/{_BUCKET}={bucket}" for bucket, load in loads.items()]
    return spark.read.schema(schema).option("basePath", data).parquet(*paths).select(*schema.names)


def read_snapshot(spark: SparkSession, root: str, version: int) -> DataFrame:
    return _read_buckets(spark, root, _read_manifest(spark, root, version))


def merge_into_snapshot(
    spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str], version: Sequence[str], buckets: int | None = None
) -> int:
    """Upsert ``updates`` into the newest snapshot under ``root``; returns the new version.

    The first merge creates the snapshot with ``buckets`` buckets (by default as many as the
    session has shuffle partitions).  Later updates need the same columns and types.
    """
    versions = _versions(spark, root)
    current = max((v for v, complete in versions.items() if complete), default=None)
    if current is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        manifest = {"buckets": buckets, "schema": updates.schema.jsonValue(), "loads": {}}
    else:
        manifest = _read_manifest(spark, root, current)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(manifest["buckets"])).cast("int")
    # At most one number per bucket comes to the driver.
    touched = [r[0] for r in updates.select(bucket.alias(_BUCKET)).distinct().collect()]
    base = _read_buckets(spark, root, manifest, touched)
    merged = upsert_latest(base, updates, keys, version).withColumn(_BUCKET, bucket)
    load = uuid.uuid4().hex
    merged.hint("rebalance", F.col(_BUCKET)).write.partitionBy(_BUCKET).parquet(f"{root.rstrip('/')}/data/load={load}")
    manifest["loads"].update({str(b): load for b in touched})
    new = max(versions, default=-1) + 1
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.text(f"{root.rstrip('/')}/version={new}")
    return new
