"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from barlake.storage.jvm import get_java_class


def _resolve(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def from_uri(spark: SparkSession, uri: JavaObject) -> str:
    """Convert a location URI from Spark's catalog or parser to a path string."""
    return get_java_class(spark, "org.apache.hadoop.fs.Path")(uri).toString()


def to_uri(spark: SparkSession, path: str) -> JavaObject:
    return get_java_class(spark, "org.apache.hadoop.fs.Path")(path).toUri()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, True).close()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_flagged_subfolders(
    spark: SparkSession, folder: str, flag: str
) -> dict[str, int]:
    """Map each subdirectory with a marker file named ``flag`` to the marker's modification time."""
    file_system, pattern = _resolve(spark, f"{escape_glob(folder)}/*/{flag}")
    return {
        entry.getPath().getParent().getName(): entry.getModificationTime()
        for entry in file_system.globStatus(pattern) or []
    }


def touch_again(spark: SparkSession, path: str) -> int | None:
    """Rewrite an empty file and return its previous age in milliseconds, or None if missing."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    previous_mtime = file_system.getFileStatus(hadoop_path).getModificationTime()
    file_system.create(hadoop_path, True).close()
    return file_system.getFileStatus(hadoop_path).getModificationTime() - previous_mtime


def list_modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry name in a directory to its modification time in epoch milliseconds."""
    file_system, hadoop_path = _resolve(spark, folder)
    entries = file_system.listStatus(hadoop_path)
    return {entry.getPath().getName(): entry.getModificationTime() for entry in entries}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def claim(spark: SparkSession, source: str, target: str) -> bool:
    """Try to rename a file, returning False if a concurrent process renamed it first."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    rename_error = None
    try:
        if file_system.rename(source_path, target_path):
            return True
    except Py4JJavaError as error:
        rename_error = error
    if file_system.exists(source_path):
        raise OSError(f"Could not rename {source} to {target}") from rename_error
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def escape_glob(path: str) -> str:
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for staging data that the caller has just created."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)
