"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an empty folder, e.g. for a feed that has no data yet."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return len(file_system.listStatus(hadoop_path)) == 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a marker or version folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/.{target_path.getName()}"
    )
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(
            f"{path} could not be created; is another job writing there?"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
