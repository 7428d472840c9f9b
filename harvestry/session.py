"""Session helpers: a configured local session and shared-folder lookup."""

from __future__ import annotations

import os
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here relies on. UTC keeps timestamp arithmetic and rendering
# independent of the host; ANSI stays on, so every lenient cast is written as try_cast.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "harvestry", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    On a cluster, the cluster's own session settings take precedence; this is
    meant for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def submitted_session(app: str = "harvestry") -> SparkSession:
    """Session for a job started with spark-submit.

    The master, resources and shuffle settings come from the submission; only
    settings that the submission leaves unset are filled from the defaults
    above (UTC matters for results: timestamps are compared and rendered).
    """
    spark = SparkSession.builder.appName(app).getOrCreate()
    conf = spark.sparkContext.getConf()
    for k, v in SESSION_DEFAULTS.items():
        if k == "spark.ui.enabled" or conf.contains(k):
            continue
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and lineage cuts, shared by all executors.

    Read from `spark.checkpoint.dir`. When the session does not name one (local
    runs and tests), a fresh private folder is created and recorded in the session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="harvestry-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Python stages (the HTML tokenizer, the slug function) run in worker
    processes that may not have the package installed; this zips it and adds
    it with `addPyFile`, as `--py-files` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="harvestry-pkg-")
    path = os.path.join(out_dir, "harvestry.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


@contextmanager
def planned_partitions(spark: SparkSession):
    """Plan with the partitioning as it stands: adaptive execution is paused, and the session setting restored afterwards.

    A checkpoint that adaptive execution writes records no partitioning, so everything that reads it by its keys moves
    its rows again.
    """
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def checkpoint_in_place(df):
    """Checkpoint what was derived from a `checkpoint_by` relation by its keys; what reads it by those keys needs no exchange."""
    with planned_partitions(df.sparkSession):
        return df.checkpoint(eager=True)


def checkpoint_by(df, keys: list[str], then=None, partitions: int | None = None):
    """Hash-partition `df` by `keys`, apply `then` and checkpoint the result.

    `then` is an optional DataFrame -> DataFrame step whose operators are keyed
    by `keys` (windows and aggregates partitioned by them), so it runs without
    a further exchange. It reads the partitioned rows from a checkpoint of their
    own: `df` is computed once, however many branches the step has.

    The result is written to the shared checkpoint folder (`shared_dir`), which
    cuts the lineage and survives executor loss.

    Adaptive execution is paused while the result is materialised (see
    `planned_partitions`). With a fixed partition count the hash partitioning is
    recorded, so consumers keyed by `keys` (or by a superset of them) read the
    checkpoint in place.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with planned_partitions(spark):
        out = df.repartition(n, *keys)
        if then is not None:
            out = then(out.checkpoint(eager=True))
        return out.checkpoint(eager=True)
