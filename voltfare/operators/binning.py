"""Pack numeric columns into one compact byte string of bin indices per row, for boosted trees.

``Bucketizer`` and ``VectorAssembler`` box every value and build a vector for every row, which costs more than scoring
the row with hundreds of trees. This module bins the columns of a whole Arrow batch at once.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from voltfare.operators.histograms import PACKED_BIN_DTYPE


class PackedBins(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Adds packed bin indices matching those of ``Bucketizer``, imputing a fill value for null or non-finite inputs."""

    splitsArray = Param(
        Params._dummy(),
        "splitsArray",
        "each column's bin edges, from minus to plus infinity",
    )
    fillValues = Param(
        Params._dummy(),
        "fillValues",
        "the number that stands in for each column's missing values",
    )

    def __init__(self, **params: list | str) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, df: DataFrame) -> DataFrame:
        inner_edges = [
            np.array(edges[1:-1]) for edges in self.getOrDefault("splitsArray")
        ]
        fill_values = self.getOrDefault("fillValues")

        @arrow_udf("binary")
        def pack_bins(*columns: pa.Array) -> pa.Array:
            matrix = np.empty((len(columns), len(columns[0])), PACKED_BIN_DTYPE)
            for bin_indices, column, edges, fill_value in zip(
                matrix, columns, inner_edges, fill_values
            ):
                values = column.to_numpy(zero_copy_only=False)
                bin_indices[:] = edges.searchsorted(
                    np.where(np.isfinite(values), values, fill_value), side="right"
                )
            row_type = pa.binary(len(matrix) * matrix.itemsize)
            return pa.Array.from_buffers(
                row_type, matrix.shape[1], [None, pa.py_buffer(matrix.T.copy())]
            ).cast(pa.binary())

        input_cols = (col(name).cast("double") for name in self.getInputCols())
        return df.withColumn(self.getOutputCol(), pack_bins(*input_cols))
