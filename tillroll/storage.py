"""Where jobs keep their outputs and cut lineage.

Jobs write to a folder the caller names.  When they need one of their own
(a fresh store for a run, a checkpoint, a stream's progress) they take it
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files.  Only a local
session without that setting gets a private folder under the system's
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A local-mode session without either gets a fresh temporary folder,
    which is also set as its checkpoint folder; a cluster session without
    one is refused, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage, so a job can overwrite a table its input was read
    from, and one computed frame can feed several writes without being
    computed again.  Parquet keeps the copy columnar and compact.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
