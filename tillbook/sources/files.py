"""File operations that Spark doesn't expose, implemented with the Hadoop FileSystem API."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in Python workers."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [match.getPath().toString() for match in file_system.globStatus(hadoop_path)]


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the glob match that sorts last, without fetching the rest from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def list_input_files(df: DataFrame, max_files: int) -> list[str] | None:
    """Return the input files of ``df``, or ``None`` without fetching them if over ``max_files``."""
    uris = df._jdf.inputFiles()
    return None if len(uris) > max_files else [unquote(uri) for uri in uris]


def iter_input_folders(df: DataFrame) -> Iterator[str]:
    """Yield the parent folder of each input file of ``df``, fetching paths lazily from the JVM."""
    return (unquote(uri).rpartition("/")[0] for uri in df._jdf.inputFiles())


def iter_parquet_row_counts(spark: SparkSession, paths: Iterable[str]) -> Iterator[int]:
    """Yield each Parquet file's row count, reading footers lazily."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader_cls, input_file_cls, options_cls = (
        getattr(spark._jvm, f"org.apache.parquet.{name}")
        for name in (
            "hadoop.ParquetFileReader",
            "hadoop.util.HadoopInputFile",
            "HadoopReadOptions",
        )
    )
    for path in paths:
        file = input_file_cls.fromPath(
            _resolve_hadoop_path(spark, path)[1], hadoop_conf
        )
        reader = reader_cls.open(file, options_cls.builder(hadoop_conf).build())
        count = reader.getRecordCount()
        reader.close()
        yield count


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create(spark, path, text.encode("utf-8"))


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises ``FileExistsError`` rather than overwriting."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid4().hex}.unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
