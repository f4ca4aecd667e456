"""Distribution of this package to Python workers, so that it need not be installed on the executors."""

import io
import threading
import zipfile
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from lanecast.session import get_process_dir
from lanecast.sources import files

_PACKAGE = "lanecast"
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources into the shared directory and register them with ``addPyFile``, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, package_files(_PACKAGE), _PACKAGE)
        path = f"{get_process_dir(spark)}/{_PACKAGE}-shipped.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
