"""Ship the package to executors so that their Python workers can import it."""

from __future__ import annotations

import io
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from fieldmarts.sources import files
from fieldmarts.sources.scratch import new_scratch_folder

_PACKAGE = Path(__file__).parents[1]


def ship_package() -> None:
    """Send the source files to the executors once per application, via the shared checkpoint directory.

    This is a no-op if the package was submitted as an archive, because the executors already have it.
    """
    if _PACKAGE.is_dir():
        _ship(SparkSession.active().sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship(application_id: str) -> None:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    spark = SparkSession.active()
    archive_path = files.qualify_path(spark, new_scratch_folder(spark) + ".zip")
    files.write_bytes_atomically(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
