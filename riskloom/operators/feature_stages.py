"""The reusable customer-feature pipeline: time parts, constant-column removal, aggregation.

Each step is an ML stage, so the fitted pipeline saves, reloads and applies like any
`PipelineModel`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from riskloom.operators import features
from riskloom.operators.preprocessing import DropConstantColumns, _Persist
from riskloom.schema import AGGREGATION_INPUTS
from riskloom.sources.transactions import typed_transactions


class TimeFeatures(Transformer, _Persist):
    """Adds hour, day, month, year, weekday (Monday 0) and weekend flag of each row's UTC time."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return features.time_features(df)


class CustomerAggregator(Transformer, _Persist):
    """Rolls transactions up into the 22 behavioural features of each customer."""

    approximateMedian = Param(Params._dummy(), "approximateMedian", "use the sketch median", TypeConverters.toBoolean)

    def __init__(self, approximateMedian: bool = False):
        super().__init__()
        self._setDefault(approximateMedian=False)
        self._set(approximateMedian=approximateMedian)

    def _transform(self, df: DataFrame) -> DataFrame:
        tx = df if "TransactionTime" in df.columns else typed_transactions(df)
        return features.customer_features(tx, approximate_median=self.getOrDefault(self.approximateMedian))


def feature_pipeline(approximate_median: bool = False) -> Pipeline:
    """Time parts, then constant-column removal (never of a column the aggregation reads),
    then the customer aggregation."""
    return Pipeline(
        stages=[
            TimeFeatures(),
            DropConstantColumns(protectedCols=AGGREGATION_INPUTS),
            CustomerAggregator(approximateMedian=approximate_median),
        ]
    )
