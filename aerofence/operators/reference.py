"""Reuse of derived reference tables across jobs of one session.

Indexes derived from small reference tables (zone rows with box rings, border edge chunks)
are materialized once and reused while their inputs are unchanged: the key combines the
canonical plan of each input (so a filtered table is a different input) with the names of
the files it reads, their total length and the time of their folder's last change (so a replaced table is a different
input). Inputs that are not read from files are never cached. This lets a long-running
stream re-score every micro-batch without rebuilding the border index each time.
"""

from __future__ import annotations

import os
from collections import OrderedDict
from collections.abc import Callable

from pyspark.sql import DataFrame

_MAX_ENTRIES = 16
_CACHE: OrderedDict = OrderedDict()


def file_signature(df: DataFrame) -> tuple | None:
    """The names of the files that ``df`` reads, their length in all and last change, or None.

    A writer gives new files new names, so the state of the file, or of the folder that holds all
    files, tells the rest: the number of calls does not grow with the files.
    """
    files = sorted(df.inputFiles())
    if not files:
        return None
    # The first and last name in order share the shortest beginning.
    root = files[0] if len(files) == 1 else os.path.commonprefix([files[0], files[-1]]).rsplit("/", 1)[0]
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    return hash(tuple(files)), system.getContentSummary(path).getLength(), system.getFileStatus(path).getModificationTime()


def cached(name: str, inputs: list[DataFrame], params: tuple, build: Callable[[], object]):
    """Return ``build()``'s result, reusing it while ``inputs`` and ``params`` are unchanged."""
    signatures = [file_signature(df) for df in inputs]
    if any(s is None for s in signatures):
        return build()
    spark = inputs[0].sparkSession
    key = (name, spark.sparkContext.applicationId, tuple(df.semanticHash() for df in inputs),
           tuple(signatures), params)
    if key in _CACHE:
        _CACHE.move_to_end(key)
        return _CACHE[key]
    value = build()
    _CACHE[key] = value
    while len(_CACHE) > _MAX_ENTRIES:
        _CACHE.popitem(last=False)
    return value
