"""Session-level helpers: table loading, shared work folders and lineage cuts.

Iterative jobs (k-means, UV, ALS) cut their lineage every iteration, and
multi-stage jobs write intermediate tables.  Both go to the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
and Spark runs in local mode is a private folder created for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def load_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, with ``schema`` if declared.

    Column pruning and filter pushdown happen in the scan when callers
    select and filter lazily afterwards.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory already registered on the
    SparkContext).  If neither is set and the master is local, a private
    folder is created and registered; on a cluster an unset folder is an
    error, because a machine-local path would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and multi-stage jobs need "
            "a shared folder that survives the loss of an executor"
        )
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="lodestone-checkpoints-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return sc.getCheckpointDir() or _LOCAL_DIRS[key]


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for a job's intermediate and output tables.

    It lies under the checkpoint root, so it is shared by all executors.  A
    fixed ``run_id`` lets a restarted job find the stages it already wrote.
    """
    root = checkpoint_root(spark)
    run = run_id or uuid.uuid4().hex
    return f"{root.rstrip('/')}/lodestone/{job}/{run}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder and cut its plan.

    Used once per iteration by loops so that plans do not grow with the
    iteration count; a lost executor recomputes from the checkpoint, not
    from the first iteration.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Pandas functions defined in the package are pickled by reference, so the
    executors must be able to import it.  When the package is not installed
    on the cluster, a zip of it is added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    import lodestone

    pkg_dir = os.path.dirname(os.path.abspath(lodestone.__file__))
    tmp = tempfile.mkdtemp(prefix="lodestone-pkg-")
    archive = shutil.make_archive(
        os.path.join(tmp, "lodestone"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="lodestone"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
