"""Session-level helpers: table loading and scratch folders under the checkpoint dir."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files write below it, never to a
    machine-local temporary folder. The SparkContext's checkpoint folder wins;
    otherwise ``spark.checkpoint.dir`` is read from the session and set on the
    context so ``DataFrame.checkpoint`` uses it too. Without
    either, a session on one machine (``local[n]``) gets a new temporary
    folder, and a cluster raises an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and (sc.master == "local" or sc.master.startswith("local[")):
            import tempfile

            root = tempfile.mkdtemp(prefix="feedloom-checkpoints-")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``label``."""
    return f"{checkpoint_root(spark)}/feedloom/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Only the file-operation tasks run Python on executors; before the first one
    the package is zipped into the checkpoint folder and added with
    ``addPyFile`` (the programmatic form of ``--py-files``). Done once per
    application.
    """
    import io
    import os
    import zipfile

    from feedloom.sinks.files import write_bytes

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{scratch_dir(spark, 'code')}/feedloom.zip"
    write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
