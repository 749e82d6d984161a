"""Making the package importable by Python workers on every executor.

Jobs that run Python on executors pickle functions of this package by
reference, so workers must be able to import it. ``ship_package`` zips
the installed package once per application and hands the archive to
Spark with ``addPyFile``, which sends it to the executors, as
``spark-submit --py-files`` would.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import lavoura

_SHIPPED: set[str] = set()


def _package_files(base: str):
    for folder, _, files in os.walk(base):
        if "__pycache__" in folder:
            continue
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                yield os.path.join(folder, name)


def ship_package(spark: SparkSession) -> None:
    """Register a zip of the package with the application, once.

    The zip is built beside the driver's process, and Spark serves it to
    executors from there; no shared folder is needed.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    base = os.path.dirname(os.path.abspath(lavoura.__file__))
    parent = os.path.dirname(base)
    target = os.path.join(tempfile.mkdtemp(prefix="lavoura-code-"), "lavoura.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in _package_files(base):
            zf.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
