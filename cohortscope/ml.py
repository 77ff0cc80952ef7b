"""Scaling and k-modes as ``pyspark.ml`` stages to fit, save and load in MLlib pipelines."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasMaxIter, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from cohortscope.operators import kmodes
from cohortscope.operators.scaling import Feature, Standardizer, fit_standardizer
from cohortscope.stored_model import StoredModel


class _Stage(HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage that accepts its params as keyword arguments."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)


class _FittedStage(_Stage, Model):
    """Stores a fitted model as JSON in a ``Param`` so that MLlib can persist it."""

    fitted = Param(
        Params._dummy(), "fitted", "the fitted values as JSON", TypeConverters.toString
    )

    @classmethod
    def of(cls, model: StoredModel, output_col: str) -> Self:
        """Wrap an already fitted model as a pipeline stage."""
        return cls(fitted=json.dumps(asdict(model)), outputCol=output_col)

    def _fields(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))


class MedianScalerModel(_FittedStage):
    """Adds a vector column of imputed and scaled features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        standardizer = Standardizer.from_dict(self._fields())
        return standardizer.to_vector(dataset, self.getOutputCol()).drop(
            *standardizer.outputs
        )


class MedianScaler(_Stage, Estimator, HasInputCols):
    """Imputes ``inputCols`` with their exact medians and standardises them into ``outputCol``."""

    def _fit(self, dataset: DataFrame) -> MedianScalerModel:
        features = [
            Feature(column, f"_scaled_{column}") for column in self.getInputCols()
        ]
        standardizer = fit_standardizer(dataset, features, min_features=1)
        return MedianScalerModel.of(standardizer, self.getOutputCol())


class NearestMode(_FittedStage):
    """Adds the cluster ID of the nearest mode and the Hamming distance to it, ``mismatches``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return kmodes.KModesModel.from_dict(self._fields()).transform(
            dataset, self.getOutputCol()
        )


class KModes(_Stage, Estimator, HasInputCols, HasSeed, HasMaxIter):
    """Clusters rows by the categorical ``inputCols`` into ``k`` groups."""

    k = Param(Params._dummy(), "k", "the number of clusters", TypeConverters.toInt)

    def __init__(self, **params: object) -> None:
        super().__init__(**params)
        self._setDefault(
            k=2, seed=kmodes.SEED, maxIter=kmodes.MAX_ITER, outputCol="prediction"
        )

    def _fit(self, dataset: DataFrame) -> NearestMode:
        columns = self.getInputCols()
        k = self.getOrDefault(self.k)
        model = kmodes.kmodes_fit(
            dataset, columns, k, self.getSeed(), self.getMaxIter()
        )
        return NearestMode.of(model, self.getOutputCol())
