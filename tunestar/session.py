"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the jobs are written for.  AQE re-plans joins and splits skewed
# shuffle partitions at run time; ANSI mode makes casts fail loudly instead of
# yielding NULL.  Broadcasts are never chosen from file-size estimates: the
# jobs broadcast explicitly behind a row-count bound, and adaptive execution
# may still broadcast a side whose shuffled size it has measured.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every job that must write intermediate or stored tables writes below this
    folder, which on a cluster is shared storage visible to all executors.  A
    local session without the setting gets a fresh temporary folder (as in
    tests); a cluster session without it is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    try:
        master = spark.sparkContext.master
    except Exception:
        master = ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="tunestar-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tunestar/{name}-{uuid.uuid4().hex[:12]}"


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was ever stored.

    Only a missing path means that.  Every other error, such as a damaged file
    or a refused access, passes on, so that no caller starts anew over a table
    it merely couldn't read.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def reliable_checkpoint(df):
    """Materialise ``df`` as Parquet below the shared folder and read it back.

    Used where a result is read more than once (checked, numbered, then
    written): the upstream joins run once, later passes read only the columns
    they need, and a lost executor re-reads files instead of recomputing the
    plan.  The lineage is cut, as with ``DataFrame.checkpoint``, but the rows
    are computed once (an RDD checkpoint computes them again to write them
    unless they are cached) and stored columnar.
    """
    spark = df.sparkSession
    location = fresh_location(spark, "materialized")
    df.write.parquet(location)
    return spark.read.parquet(location)
