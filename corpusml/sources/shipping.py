"""Distribute this library to the executors, for the few jobs that run its Python code in tasks."""

from __future__ import annotations

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import corpusml
from corpusml.sources.storage import FileSystem, new_run_folder


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip the library and make it importable on the executors, unless it was loaded from an archive."""
    package_dir = Path(corpusml.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_run_folder(spark, package_dir.name)}.zip"
    fs = FileSystem(spark, zip_path)
    fs.write_bytes(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.uri(zip_path))
