"""Where jobs put what they write: models, reports, tables and stream checkpoints.

Everything goes under one shared root. It is the session setting ``impressionist.outputDir``
when given, else a folder inside the cluster's ``spark.checkpoint.dir``, which on a cluster
names shared storage every executor can reach. Nothing is written to a machine-local folder
unless the session itself runs in local mode and names no checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "impressionist.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh temporary folder; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="impressionist-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/impressionist"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for one input dataset and package version.

    Models trained on different data never mix, and a new version of the package never
    resumes a stream checkpoint or loads a model written by another version.
    """
    from impressionist import __version__

    norm = os.path.normpath(data_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(norm) or "data"
    return f"{output_root(spark)}/v{__version__}/{name}-{tag}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any error other than a missing path is raised."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used where a plan is consumed twice and both uses must see identical rows (for example
    partition ids after a range repartition), and to keep recovery from a lost executor
    short: the checkpoint survives the executor, unlike a cache.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
