"""Session settings and the shared work folder.

Jobs that write (validation outputs, landing files, models, checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage on a cluster.  In local mode, where one machine is the
whole cluster, a fresh folder is made when the setting is absent.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "intakeline", master: str | None = None, conf: dict | None = None, shuffle_partitions: int | None = None
) -> SparkSession:
    """A session with the settings the jobs are written for.

    ``shuffle_partitions`` sets the initial number of shuffle partitions, which
    adaptive execution then merges down to the advisory size (64 MB) per task:
    size it to the largest shuffle, about its bytes / 128 MB (thousands for a
    store of many terabytes), so no task has to spill a giant partition.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = {}
    if shuffle_partitions:
        sizing = {
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_partitions),
        }
    for key, value in {**RECOMMENDED_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a new folder is made and set as
    the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        if folder.startswith("file:"):
            folder = "/" + folder[len("file:"):].lstrip("/")
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="intakeline-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_id(prefix: str = "run") -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/{job}/{run_id or new_run_id(job)}"


_SHIPPED: set[tuple[int, str]] = set()


def make_importable_on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package when the session runs it from source.

    The fetcher and the landing-file writer run Python on executors.  On a
    cluster the package is shipped with ``--py-files`` or installed; in local
    mode a zip of the package is written once into the shared folder and added
    with ``addPyFile``, so workers can import it whatever their working folder.
    """
    import hashlib
    import os
    import zipfile

    sc = spark.sparkContext
    if not _is_local(spark):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    sources = sorted(
        os.path.join(folder, name)
        for folder, _, names in os.walk(root)
        for name in names
        if name.endswith((".py", ".sql"))
    )
    digest = hashlib.sha1()
    for path in sources:
        with open(path, "rb") as handle:
            digest.update(path[len(root):].encode() + handle.read())
    key = (id(sc), digest.hexdigest())
    if key in _SHIPPED:
        return
    folder = f"{shared_folder(spark)}/code"
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/intakeline-{digest.hexdigest()[:16]}.zip"
    if not os.path.exists(target):
        partial = f"{target}.{os.getpid()}.tmp"
        with zipfile.ZipFile(partial, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in sources:
                archive.write(path, os.path.join("intakeline", os.path.relpath(path, root)))
        os.replace(partial, target)
    sc.addPyFile(target)
    _SHIPPED.add(key)
