"""Helpers for any Hadoop-compatible file system. None of them delete files."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Raised when reading a file that is being overwritten, or whose overwrite was interrupted.
_PARTIAL_READ_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError``, with ``description`` in the message, if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return an empty string if it is missing or a partial write is detected."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    try:
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _PARTIAL_READ_ERRORS:
            return ""
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without copying the file list out of the JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")
