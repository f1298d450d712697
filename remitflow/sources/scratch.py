"""Written intermediate tables in the cluster's shared checkpoint folder.

Some jobs read one intermediate result twice (rows and a summary of them).
Writing it once to the folder named by ``spark.checkpoint.dir`` cuts the
lineage, so both readers see identical rows and a lost executor never forces a
recomputation that could differ. The folder is read from the session; only a
local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="remitflow-ckpt-")
        spark.conf.set(_CONF, root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    return f"{checkpoint_root(spark)}/remitflow/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write df as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
