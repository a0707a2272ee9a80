"""Tests for packed bin indices against MLlib's Bucketizer. All rows are synthetic."""

from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql.functions import coalesce, col, lit

from tests.comparing import sorted_rows
from voltfare.config import Boosting
from voltfare.functions.numeric import finite
from voltfare.operators.binning import PackedBins
from voltfare.operators.forecast import FEATURE_COLUMNS, boosted_trees, train
from voltfare.operators.histograms import bin_matrix


def test_packed_bins_match_bucketizer(spark):
    values = [None, nan, inf, -inf, -5.0, 0.0, 0.5, 1.0, 2.0, 280.0, 1e300]
    df = spark.createDataFrame(
        [(n, value, value) for n, value in enumerate(values)],
        "n int, a double, b double",
    )
    splits = [[-inf, 0.5, 2.0, inf], [-inf, *map(float, range(299)), inf]]
    fill_values = {"a": 1.0, "b": 7.5}
    imputed_df = df.withColumns(
        {
            name: coalesce(finite(col(name)), lit(fill))
            for name, fill in fill_values.items()
        }
    )
    bucketized_df = Bucketizer(
        splitsArray=splits, inputCols=list(fill_values), outputCols=["x", "y"]
    ).transform(imputed_df)
    expected = np.array(sorted_rows(bucketized_df, "n", "x", "y")).T[1:]

    transformer = PackedBins(
        inputCols=list(fill_values),
        fillValues=list(fill_values.values()),
        splitsArray=splits,
        outputCol="bins",
    )
    packed = transformer.transform(df).toArrow().sort_by("n")["bins"].combine_chunks()
    np.testing.assert_array_equal(bin_matrix(packed, 300), expected)
    np.testing.assert_array_equal(
        bin_matrix(packed.cast(pa.large_binary())[3:9], 300), expected[:, 3:9]
    )


def test_boosted_forecasts_avoid_per_row_vector_udfs(spark):
    columns = ("grid", "hour_start", "target_volume_kwh", *FEATURE_COLUMNS)
    df = spark.range(50).select(
        *(col("id").cast("double").alias(name) for name in columns)
    )
    forecasts_df = train(df, boosted_trees(Boosting(trees=1)), ["volume_kwh"]).predict(
        df
    )
    assert "UDF(" not in forecasts_df._jdf.queryExecution().executedPlan().toString()
    assert sorted_rows(forecasts_df, "predicted_volume_kwh") == sorted_rows(
        df, "volume_kwh"
    )
