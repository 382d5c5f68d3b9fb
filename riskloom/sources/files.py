"""Folder listings and marker files for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding dotfiles, or [] if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file or a folder with a ``_SUCCESS`` marker."""
    names = list_folder(spark, path)
    return "_SUCCESS" in names or (bool(names) and not is_folder(spark, path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file. Creation is atomic, so the file can serve as a commit marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
