"""Distribution of this library to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from rowtrail.sources.files import FileSystem
from rowtrail.sources.scratch import new_scratch_path

_shipping_lock = threading.Lock()
_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_applications:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        # If the library was loaded from an archive, it has already been distributed via --py-files.
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{new_scratch_path(spark, 'library')}.zip"
            fs = FileSystem(spark, path)
            fs.write_bytes(path, zip_buffer.getvalue())
            fs.remove_on_exit(path)
            sc.addPyFile(fs.absolute(path))
        _shipped_applications.add(sc.applicationId)
