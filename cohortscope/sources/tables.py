"""Read the registry's Parquet tables, stored as ``<name>.parquet`` in a single directory."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortscope import filesystem, registry
from cohortscope.errors import InputError
from cohortscope.operators.cleaning import Catalog
from cohortscope.operators.kmeans import KMeansModel
from cohortscope.operators.kmodes import KModesModel
from cohortscope.operators.prototypes import Model
from cohortscope.small_tables import collect_bounded

# Cluster counts of the preset segmentations used by recurring reports.
NUMERIC_SEGMENTS = 4
CATEGORICAL_SEGMENTS = 6


@dataclass(frozen=True)
class Tables:
    """Reader that loads data tables as DataFrames and small parameter tables as Python objects."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(self._path(name))

    def records(self) -> DataFrame:
        """Read the raw case records, one row per record number."""
        return self.read("case_records")

    def updates(self) -> DataFrame:
        """Read the change feed of new and corrected records, including duplicate deliveries."""
        return self.read("case_updates")

    def catalog(self) -> Catalog:
        """Load the mapping from raw code to label for each column."""
        labels = defaultdict(dict)
        schema = "field_name string, raw_code string, code_label string"
        for column, code, label in self._parameters("code_catalog", schema):
            labels[column][code] = label
        return dict(labels)

    def centre_sets(self) -> dict[int, KMeansModel]:
        """Load all manually defined k-means presets, keyed by cluster count."""
        return self._prototype_sets(
            "preset_centres", KMeansModel, registry.SCALED_COLUMNS
        )

    def mode_sets(self) -> dict[int, KModesModel]:
        """Load all manually defined k-modes presets, keyed by cluster count."""
        return self._prototype_sets("preset_modes", KModesModel, registry.CATEGORIES)

    def centres(self, k: int = NUMERIC_SEGMENTS) -> KMeansModel:
        """Load the preset k-means model with ``k`` clusters."""
        return _get_model_for_k(self.centre_sets(), k)

    def modes(self, k: int = CATEGORICAL_SEGMENTS) -> KModesModel:
        """Load the preset k-modes model with ``k`` clusters."""
        return _get_model_for_k(self.mode_sets(), k)

    def _path(self, name: str) -> str:
        path = f"{self.folder}/{name}.parquet"
        if not filesystem.exists(self.spark, path):
            raise InputError(f"there is no table {path}")
        return path

    def _parameters(self, name: str, schema: str) -> list[tuple]:
        table = self.spark.read.schema(schema).parquet(self._path(name))
        rows = set(collect_bounded(table, f"rows in {name}"))
        if any(None in tuple(row) for row in rows):
            raise InputError(f"{name} must have values for {schema}")
        return sorted(rows)

    def _prototype_sets(
        self, name: str, model: type[Model], columns: Sequence[str]
    ) -> dict[int, Model]:
        feature_schema = ", ".join(f"{column} {model.VALUE_TYPE}" for column in columns)
        presets = defaultdict(dict)
        for k, cluster_id, *prototype in self._parameters(
            name, f"n_clusters int, cluster_no int, {feature_schema}"
        ):
            presets[k][cluster_id] = prototype
        return {
            k: model(list(columns), list(preset), list(preset.values()))
            for k, preset in presets.items()
        }


def _get_model_for_k(models: dict[int, Model], k: int) -> Model:
    if k not in models:
        raise InputError(
            f"there is no preset of {k} clusters, only of {sorted(models)}"
        )
    return models[k]
