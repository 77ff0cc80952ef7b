"""Feature preprocessing: set out-of-range values to null, impute medians, centre and scale."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cohortscope.errors import FitError
from cohortscope.functions.checks import null_if_out_of_range
from cohortscope.functions.sql import to_column_map, literal, quoted
from cohortscope.operators.statistics import ImputationStats, compute_imputation_stats
from cohortscope.stored_model import StoredModel

MIN_FEATURES = 2

# Beyond this magnitude a value's square would overflow.
_MAX_ABS_VALUE = 1e150


@dataclass(frozen=True)
class Feature:
    """A numeric input ``column``, its ``scaled`` output column name and its valid range."""

    column: str
    scaled: str
    low: float = -_MAX_ABS_VALUE
    high: float = _MAX_ABS_VALUE

    @property
    def trusted(self) -> str:
        """The SQL expression for the value, which is null outside the valid range."""
        return null_if_out_of_range(self.column, self.low, self.high)


@dataclass(frozen=True)
class Standardizer(StoredModel):
    """A fitted median imputer and z-score scaler for batch or streaming DataFrames."""

    features: list[Feature]
    statistics: list[ImputationStats]

    @property
    def outputs(self) -> list[str]:
        """The scaled column names, in feature order."""
        return [feature.scaled for feature in self.features]

    @property
    def usable(self) -> list[Feature]:
        """The features with at least one valid value in the training data."""
        return [feature for feature, stats in self._fitted() if stats.n_values]

    @property
    def n_rows(self) -> int:
        """The number of rows used to compute the statistics."""
        return self.statistics[0].n_rows

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns. They are never null; constant or all-null features scale to 0."""
        z_scores = {
            feature.scaled: _z_score_expr(feature, stats)
            for feature, stats in self._fitted()
        }
        return df.withColumns(to_column_map(z_scores))

    def to_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the scaled columns and assemble them, in order, into an MLlib feature vector."""
        return vector_assemble(self.transform(df), self.outputs, output_col)

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        return cls(
            [Feature(**feature) for feature in fields["features"]],
            [ImputationStats(**stats) for stats in fields["statistics"]],
        )

    def _fitted(self) -> list[tuple[Feature, ImputationStats]]:
        return list(zip(self.features, self.statistics, strict=True))


def fit_standardizer(
    df: DataFrame, features: Sequence[Feature], min_features: int = MIN_FEATURES
) -> Standardizer:
    """Fit imputation and scaling; fail if fewer than ``min_features`` features have valid values."""
    statistics = compute_imputation_stats(
        df, {feature.scaled: feature.trusted for feature in features}
    )
    model = Standardizer(list(features), list(statistics.values()))
    require_min_features(model.usable, min_features)
    return model


def require_min_features(
    usable_features: Sequence[Feature], min_features: int = MIN_FEATURES
) -> None:
    """Raise ``FitError`` if too few usable features remain for clustering."""
    if len(usable_features) < min_features:
        names = [feature.column for feature in usable_features]
        raise FitError(f"need {min_features} features with values, found only {names}")


def impute_median(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> DataFrame:
    """Add ``<column>_imp``, with null and NaN replaced by the column's lower median."""
    statistics = compute_imputation_stats(
        df, {column: quoted(column) for column in columns}, rank_error
    )
    imputed_exprs = {
        f"{column}_imp": f"coalesce(nanvl(double({quoted(column)}), NULL), {literal(stats.median)})"
        for column, stats in statistics.items()
    }
    return df.withColumns(to_column_map(imputed_exprs))


def vector_assemble(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble ``columns``, in order, into an MLlib vector. They must not contain nulls."""
    return VectorAssembler(inputCols=list(columns), outputCol=output_col).transform(df)


def vector_split(
    df: DataFrame, vector_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Extract the leading elements of an MLlib vector into scalar columns."""
    elements = vector_to_array(vector_col)
    return df.withColumns(
        {name: elements[index] for index, name in enumerate(output_cols)}
    )


def _z_score_expr(feature: Feature, stats: ImputationStats) -> str:
    if not stats.stddev:
        return "0.0D"
    imputed_expr = f"coalesce(double({feature.trusted}), {literal(stats.median)})"
    return f"({imputed_expr} - {literal(stats.mean)}) / {literal(stats.stddev)}"
