"""Directory listings and marker files on any Hadoop-compatible file system available to the Spark session."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import UnexpectedFilesError

# Spark writes these alongside its data files: checksums, the success marker and uncommitted output.
_AUXILIARY_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|_temporary")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names using one listing call, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of each file in a DataFrame's file index, without collecting the paths into Python."""
    spark = df.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    spark_context = spark._jsc.sc()
    urls = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    urls_rdd = spark_context.parallelize(
        urls, spark_context.defaultParallelism(), encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(urls_rdd, encoder).toDF(), spark
    ).toDF("url")


def require_only_expected_files(
    spark: SparkSession, folder: str, expected_pattern: re.Pattern
) -> None:
    """Raise UnexpectedFilesError if a folder about to be overwritten contains anything but expected job output."""
    for name in list_names(spark, folder):
        if not expected_pattern.fullmatch(
            name
        ) and not _AUXILIARY_FILE_PATTERN.fullmatch(name):
            raise UnexpectedFilesError(
                f"{folder} is not replaced: it holds more than earlier output, such as {name}."
            )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic on both file systems and object stores."""
    write_new_file(spark, path, b"")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A uniquely named temporary folder, deleted when the Spark application exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._filesystem, self._location = _resolve_hadoop_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self.path = self._filesystem.makeQualified(self._location).toString()
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
