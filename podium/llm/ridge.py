"""Ridge regression from normal equations that every partition sums over its own rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed_products(frame: DataFrame, matrix: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of z z', where ``matrix`` turns a batch into rows z of ``width`` values.
    Only sums leave the partitions."""

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch).astype(np.float64)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = frame.mapInArrow(partition, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(width * width)
    total[cells["cell"]] = cells["value"]
    return total.reshape(width, width)


def ridge(products: np.ndarray, features: int, penalty: float) -> np.ndarray:
    """Weights (one column per target) from the products of rows (features, targets)."""
    count = max(products[features - 1, features - 1], 1.0)
    left = products[:features, :features] + penalty * count * np.eye(features)
    return np.linalg.solve(left, products[:features, features:])
