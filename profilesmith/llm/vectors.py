"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str | Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def in_steps(vector: str | Column, steps: int) -> Column:
    """Components rounded down to whole numbers of ``1 / steps``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def matrix(lists: pa.Array) -> np.ndarray:
    """The lists of an Arrow column as the rows of a matrix; all must have one length."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len({*np.diff(lists.offsets.to_numpy()).tolist()}) > 1:
        raise ValueError("vectors must have one length")
    return flat.reshape(len(lists), -1)
