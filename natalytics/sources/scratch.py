"""Temporary storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession

from natalytics.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="natalytics-"))
    return sc.getCheckpointDir()


@cache
def _get_application_temp_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def new_application_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is retained until the application exits."""
    return f"{_get_application_temp_folder(spark, get_checkpoint_dir(spark)).path}/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, retained until the application or current `scratch_scope` exits."""
    scope = _current_scope.get()
    return (
        f"{scope.path}/{prefix}-{uuid4().hex}"
        if scope
        else new_application_temp_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged in the block. DataFrames backed by it must not be used afterwards."""
    temp_folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _current_scope.set(temp_folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        temp_folder.remove()
