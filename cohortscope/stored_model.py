"""Save fitted models as human-readable JSON and load them without the training data."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from cohortscope import filesystem
from cohortscope.errors import InputError

_FILE_NAME = "model.json"


class StoredModel:
    """Mixin that adds ``save`` and ``load`` to a dataclass of fitted parameters."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``."""
        document = {"type": type(self).__name__, "fields": asdict(self)}
        filesystem.write_text(
            spark, f"{model_dir}/{_FILE_NAME}", json.dumps(document, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model of this class from ``model_dir``."""
        path = f"{model_dir}/{_FILE_NAME}"
        if not filesystem.exists(spark, path):
            raise InputError(f"no saved model in {model_dir}")
        document = json.loads(filesystem.read_text(spark, path))
        if document["type"] != cls.__name__:
            raise InputError(
                f"{model_dir} holds a {document['type']}, not a {cls.__name__}"
            )
        return cls.from_dict(document["fields"])

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        """Rebuild the model from its saved fields."""
        return cls(**fields)
