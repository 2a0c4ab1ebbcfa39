"""Ship this library to executors so Python tasks can import it without installing it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from linkloom.sources import filesystem
from linkloom.workspace import get_shared_dir

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "linkloom-tasks.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to executors via the shared directory, once per application."""
    with _shipping_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_shared_dir(spark)}/{_ARCHIVE_NAME}"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
