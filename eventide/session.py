"""Session helpers: where jobs keep their outputs and checkpoints."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write tables or streaming checkpoints put them below this
    folder.  It is read from the session (``spark.checkpoint.dir``, or the
    directory given to ``SparkContext.setCheckpointDir``); the library never
    picks a machine-local folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all "
            "executors share before running jobs that write tables")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` reading ``source``.

    The folder name carries a digest of the source path, so runs over
    different inputs never share outputs, while re-runs over the same input
    find their previous checkpoints and tables.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "eventide", job, digest)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one, and return a reader of it.

    For frames that several steps read: they are computed once, and survive lost executors.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "eventide", name, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(*funcs) -> None:
    """Let Python workers run this package's functions without installing it.

    Functions from this package, and from the modules of ``funcs`` (a
    caller's own fold or reducer), are pickled by value, so executors need
    only PySpark and pandas.
    """
    import sys

    from pyspark import cloudpickle

    names = {"eventide", *(f.__module__.split(".")[0] for f in funcs)}
    for name in names:
        module = sys.modules.get(name)
        if module is not None and name not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)
