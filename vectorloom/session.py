"""Session construction, table loading and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "vectorloom",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``local[N]`` for a single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _default_root(spark: SparkSession) -> str:
    """Working folder of a session that names none: temporary for a local run,
    the user's home on the default file system for a cluster."""
    context = spark.sparkContext
    if re.match(r"local(\[|$)", context.master):
        return tempfile.mkdtemp(prefix="vectorloom-")
    files = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
    return files.getHomeDirectory().toString() + "/.vectorloom"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder every executor can reach, for written tables and models.

    The root is the cluster's ``spark.checkpoint.dir`` (stable across runs,
    so saved dictionaries are found again). When the session has none, a
    default folder is registered as the checkpoint directory of this session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(_default_root(spark))
        root = spark.sparkContext.getCheckpointDir()
    path = os.path.join(root, "vectorloom", *parts)
    return path


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The output folder of job ``name`` over the tables in ``data_dir``.

    Keyed by the input location, so a rerun over the same tables finds its
    saved outputs again while another input never reads them. A location with
    a scheme (``s3a://...``) is taken as it is, a local one as absolute path.
    """
    location = data_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:/", data_dir) else os.path.abspath(data_dir)
    digest = hashlib.sha1(location.encode()).hexdigest()[:16]
    return shared_dir(spark, name, digest)


def table_files(table: DataFrame) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of a table's files, without reading them."""
    names = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(name)) for name in table.inputFiles()]
    return table.sparkSession.read.format("binaryFile").load(names).select("path", "length", "modificationTime")


def input_version(table: DataFrame) -> str:
    """Digest of the names, sizes and times of a table's files: it changes when the table is written anew."""
    files = table_files(table)
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(str(total).encode()).hexdigest()[:16]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A not-yet-existing folder under :func:`shared_dir`, unique per call."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str, rows_per_partition: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts a long lineage before iterative work (model fits scan their input
    many times), and survives the loss of executors because the rows live
    in shared storage rather than in executor memory. With
    ``rows_per_partition`` the table read back is coalesced to about that
    many rows per partition: every iteration of a fit runs one task per
    partition, so a small training set should not be spread thin. A ``schema``
    is what the table is read back with.
    """
    path = fresh_dir(df.sparkSession, "stages", name)
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    back = (reader.schema(schema) if schema else reader).parquet(path)
    if rows_per_partition:
        rows = back.count()
        wanted = max(1, -(-rows // rows_per_partition))
        if wanted < back.rdd.getNumPartitions():
            back = back.coalesce(wanted)
    return back
