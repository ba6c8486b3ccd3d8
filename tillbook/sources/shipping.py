"""Distribute this package to executors for jobs that run its Python code in tasks."""

import io
import zipfile
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from tillbook.sources import files
from tillbook.sources.scratch import get_shared_folder

_PACKAGE = "tillbook"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was submitted with the job."""
    with _ship_lock:
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    sc = spark.sparkContext
    archive_name = f"{_PACKAGE}.zip"
    py_files = sc.getConf().get("spark.submit.pyFiles", "").split(",")
    if any(path.endswith(archive_name) for path in [*sc.listFiles, *py_files]):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, package_files(_PACKAGE), _PACKAGE)
    path = (
        f"{files.TemporaryFolder(spark, get_shared_folder(spark)).path}/{archive_name}"
    )
    files.create(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith((".py", ".sql")):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
