"""Distribution of this package to the executors' Python workers."""

from __future__ import annotations

import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(context: SparkContext) -> None:
    """Zip this package and ship it to the executors, unless ``--py-files`` already provided it."""
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    # Spark serves this folder to all executors, including ones added later, and deletes it on exit.
    path = Path(SparkFiles.getRootDirectory()) / "archives" / f"{uuid.uuid4().hex}.zip"
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    context.addPyFile(str(path))
    _shipped_contexts.add(context)
