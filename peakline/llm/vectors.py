"""Tables of vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Greatest size of a component after scaling, so that sums of squares stay exact.
LARGEST = 1 << 24


def whole_vectors(table: DataFrame, vector: str, scale: int, *more) -> DataFrame:
    """``vector`` with every component x as ``floor(scale * x)``, next to the columns ``more``.

    Rows whose vector is null or holds a null or non-finite component are left out.
    Components of more than ``LARGEST`` are read as that.
    """
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def whole(v):
        return F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")

    return table.where(F.col(vector).isNotNull() & finite).select(*more, F.transform(vector, whole).alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; a shorter vector ends in zeros."""
    lengths = np.asarray(vectors.value_lengths(), dtype=np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out
