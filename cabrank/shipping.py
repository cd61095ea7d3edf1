"""Make this package importable on Python workers, regardless of how the application was launched."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from cabrank.sources.storage import Storage
from cabrank.workspace import Workspace

PACKAGE = Path(__file__).parent
ARCHIVE = f"{PACKAGE.name}.zip"

_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors, unless it has already been shipped or is running from an archive."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if PACKAGE.is_dir() and not any(
            path.endswith(f"/{ARCHIVE}") for path in sc.listFiles
        ):
            path = Workspace(spark).path(ARCHIVE)
            Storage(spark).write(path, _zip_sources())
            sc.addPyFile(path)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
