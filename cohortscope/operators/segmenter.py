"""Feature preprocessing and k-means combined in a single model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from cohortscope.operators.kmeans import KMeansModel
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.operators.scaling import Standardizer
from cohortscope.stored_model import StoredModel


@dataclass(frozen=True)
class NumericSegmenter(StoredModel):
    """A k-means model paired with the standardizer used to preprocess its training data."""

    standardizer: Standardizer
    kmeans: KMeansModel

    def transform(self, df: DataFrame, cluster_col: str = CLUSTER) -> DataFrame:
        """Add the scaled features, the nearest cluster and ``sq_dist``."""
        return self.kmeans.transform(self.standardizer.transform(df), cluster_col)

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        return cls(
            Standardizer.from_dict(fields["standardizer"]),
            KMeansModel.from_dict(fields["kmeans"]),
        )
