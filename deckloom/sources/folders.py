"""File system helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which is shared by all executors and survives executor loss.

    `spark.checkpoint.dir` is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="deckloom-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique run path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/run-{uuid.uuid4().hex}"


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_indexed_file_names(
    df: DataFrame, file_count_threshold: int
) -> DataFrame | None:
    """Return each `file_name` in Spark's file index for `df`, or None if the count does not exceed the threshold.

    The names stay in the JVM and are never transferred to Python.
    """
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    if len(uris) <= file_count_threshold:
        return None
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uris)
    jdf = spark._jsparkSession.createDataset(
        uri_seq, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    file_name_expr = "url_decode(replace(substring_index(value, '/', -1), '+', '%2B'))"
    return DataFrame(jdf, spark).selectExpr(f"{file_name_expr} AS file_name")


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file, such as a manifest."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    folder, _, name = file_path.rpartition("/")
    fs, path = _get_filesystem_and_path(spark, file_path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/_{name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another run has written {file_path}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
