"""Ships the library to executors, so Python workers can import it without it being installed."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from farelane.filesystem import Location
from farelane.workspace import Workspace

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the application's Python workers."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, module in _iter_modules(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, module.read_bytes())
        zip_location = Location(spark, Workspace(spark).path("farelane_modules.zip"))
        zip_location.write_bytes(buffer.getvalue())
        zip_location.remove_at_exit()
        sc.addPyFile(zip_location.uri())
        _shipped_app_ids.add(sc.applicationId)


def _iter_modules(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
