"""User-configurable feature selection for numeric segmentation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cohortscope import registry
from cohortscope.errors import InputError
from cohortscope.functions.sql import to_column_map
from cohortscope.operators import cleaning
from cohortscope.operators.scaling import MIN_FEATURES, Feature
from cohortscope.plans.cases import clean_cases


@dataclass(frozen=True)
class FeatureSpec:
    """The ``columns`` to cluster on, and the flags that make up any custom ``scores``.

    A column can be the age, a day interval, a score or a flag. Any other name is treated as an
    input column and parsed as a number, like the age.
    """

    columns: Sequence[str] = registry.FEATURE_COLUMNS
    scores: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not MIN_FEATURES <= len(self.columns) == len(set(self.columns)):
            raise InputError(
                f"choose {MIN_FEATURES} or more different features: {self.columns}"
            )

    @property
    def features(self) -> list[Feature]:
        """One ``Feature`` per column, with its scaled name and, for day intervals, valid range."""
        registry_features = {feature.column: feature for feature in registry.FEATURES}
        bounds = dict.fromkeys(registry.INTERVALS, registry.INTERVAL_BOUNDS)
        return [
            registry_features.get(
                column, Feature(column, f"z_{column}", *bounds.get(column, ()))
            )
            for column in self.columns
        ]

    @property
    def means(self) -> Mapping[str, str]:
        """The source column of each profile mean. The default profile adds the death intervals."""
        if tuple(self.columns) == registry.FEATURE_COLUMNS:
            return registry.PROFILE_MEANS
        return {f"{column}_mean": column for column in self.columns}

    @property
    def flags_by_score(self) -> dict[str, Sequence[str]]:
        """The flags that make up each selected score column."""
        scores = {**registry.SCORES, **self.scores}
        return {column: scores[column] for column in self.columns if column in scores}

    @property
    def inputs(self) -> list[str]:
        """The raw columns that ``clean`` reads."""
        return [*registry.NUMERIC_INPUTS, *self._other_flags, *self._other_numbers]

    def clean(self, records: DataFrame) -> DataFrame:
        """Return cleaned cases with all selected columns, treating missing inputs as all null."""
        missing_cols = [
            column for column in self.inputs if column not in records.columns
        ]
        cases = clean_cases(
            records.withColumns(
                to_column_map(dict.fromkeys(missing_cols, "string(NULL)"))
            )
        )
        cases = cleaning.clean_numeric(cases, self._other_numbers)
        return cleaning.flag_scores(
            cleaning.binarize_flags(cases, self._other_flags), self.scores
        )

    @property
    def _other_flags(self) -> list[str]:
        return sorted(set().union(*self.scores.values()).difference(registry.FLAGS))

    @property
    def _other_numbers(self) -> list[str]:
        known_cols = {
            *registry.MEASURES,
            *registry.FLAGS,
            *self.scores,
            *self._other_flags,
        }
        return [column for column in self.columns if column not in known_cols]
