"""Makes this library importable in Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import gridcheck

#: Bytes of rows that pass between Spark and a Python worker at a time; both hold several copies of them.
BATCH_BYTES = 4 << 20

_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Sends the library's source files to the workers, once per application.

    Workers do not see the modules of the program that runs the queries unless
    they are installed everywhere. A library that was itself shipped as an archive
    is there already. Rows go to the workers in batches of about :data:`BATCH_BYTES`,
    however long their texts are.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context, root = spark.sparkContext, Path(gridcheck.__file__).parent
    if context.applicationId in _SHIPPED or not root.is_dir():
        return
    archive = Path(tempfile.mkdtemp()) / "gridcheck.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)
