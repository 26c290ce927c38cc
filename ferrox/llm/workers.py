"""Sending this package to the Python workers of a session's executors, and what they keep."""

from __future__ import annotations

import ctypes
import gc
import os
import shutil
import tempfile
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

T = TypeVar("T")
_SENT: set[str] = set()
_KEPT: dict[Hashable, object] = {}


def release_memory() -> None:
    """Give memory that this worker no longer uses back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def forget_kept() -> None:
    """Drop what an earlier job left in this worker, and give the memory back to the system.
    Jobs that keep nothing call this, so that their own memory doesn't come on top."""
    if not _KEPT:
        return
    _KEPT.clear()
    gc.collect()
    release_memory()


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """This Python worker's object for ``key``, made once and kept for the tasks that follow.
    A worker keeps one such object, so a job for another key frees the memory of this one."""
    if key not in _KEPT:
        forget_kept()
        _KEPT[key] = make()
    return _KEPT[key]


def send_package(spark: SparkSession) -> None:
    """Make this package importable in the tasks of ``spark``, once a session: executors
    fetch it from Spark's driver, so it need not be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _SENT:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if os.path.isdir(package):  # else it is imported from an archive that was itself sent
        root, name = os.path.split(package)
        sc.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), name), "zip", root, name))
    _SENT.add(sc.applicationId)
