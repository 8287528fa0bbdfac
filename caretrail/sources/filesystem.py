"""File operations missing from the PySpark API, for any Hadoop-compatible file system."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

Folder = str | PathLike


def child(folder: Folder, name: str) -> str:
    """Join a path or URI with a name."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: Folder) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: Folder) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_columns(df: DataFrame) -> set[str] | None:
    """Return lowercase column names from the first Parquet file's footer and partition path.

    This avoids the Spark job that schema inference would trigger. Returns None if the scan has
    no input files.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(files[0])
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(hadoop_conf, hadoop_path)
    data_columns = [
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    ]
    partition_columns = [
        name.partition("=")[0] for name in files[0].split("/") if "=" in name
    ]
    return {name.lower() for name in data_columns + partition_columns}


class TemporaryFolder:
    """A folder created on construction and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: Folder, name: str):
        self.name, self.path = name, child(parent, name)
        self._system, self._location = _resolve_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _resolve_path(spark: SparkSession, path: Folder):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
