"""Save and load small classifiers as named arrays. Loading never executes stored code."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from nightrate.sources import versions
from nightrate.sources.files import HadoopFiles


def save_arrays(spark: SparkSession, path: str, **parts: dict[str, ArrayLike]) -> None:
    """Commit a new version of the model at ``path``, with one ``.npz`` file per part."""
    version_dir = versions.next_version(spark, path)
    for part, arrays in parts.items():
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        HadoopFiles(spark).write_bytes(f"{version_dir}/{part}.npz", buffer.getvalue())
    versions.commit(spark, version_dir)


def load_arrays(spark: SparkSession, path: str, *parts: str) -> list[dict]:
    """Load ``parts`` from the latest committed version, converting 0-d arrays to Python scalars."""
    version_dir = versions.current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"no model has been saved at {path}")
    archives = (
        np.load(io.BytesIO(HadoopFiles(spark).read_bytes(f"{version_dir}/{p}.npz")))
        for p in parts
    )
    return [
        {name: a if a.ndim else a.item() for name, a in archive.items()}
        for archive in archives
    ]
