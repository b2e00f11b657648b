"""Session helpers: making this package importable in Spark's Python workers."""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from failcast.sources import store

_PACKAGE = Path(__file__).resolve().parent
_shipped: set[str] = set()
#: Models are fitted from several threads, of which only one may write the package.
_shipping = threading.Lock()


def _package_zip() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for p in sorted(_PACKAGE.rglob("*.py")):
            zf.write(p, p.relative_to(_PACKAGE.parent).as_posix())
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path, once per Spark application.

    Grouped-map and stateful steps run Python code from this package on the
    executors. The package is zipped into the shared work folder and added
    with ``addPyFile``, as ``--py-files`` would.
    """
    with _shipping:
        _ship(spark)


def _ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    data = _package_zip()
    digest = hashlib.sha1(data).hexdigest()[:12]
    path = f"{store.work_root(spark)}/failcast/code/failcast-{digest}.zip"
    if not store.exists(spark, path):
        fs, jpath, _ = store.hadoop_fs(spark, path)
        out = fs.create(jpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path)
    _shipped.add(app)
