"""Completion markers that let an interrupted job resume after its last completed stage."""

import json
import logging
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cohortscope import filesystem
from cohortscope.functions.sql import quoted

log = logging.getLogger(__name__)


def content_digest(df: DataFrame) -> str:
    """Return a digest of the schema and data of ``df``, independent of row order and storage."""
    column_hashes = (f"xxhash64({quoted(column)})" for column in df.columns)
    row_hashes = df.selectExpr(f"xxhash64({', '.join(column_hashes)}) AS hash")
    stats = row_hashes.selectExpr(
        "count(*)", "bit_xor(hash)", "sum(shiftright(hash, 40))"
    ).first()
    return repr([df.dtypes, *stats])


class StageRunner:
    """Runs a job's stages in order, each writing to its own subdirectory of ``output_dir``.

    Each completed stage writes a marker to ``_receipts`` with its output size and the previous
    stage's marker ID. With ``resume``, a stage is skipped only if both still match. A partially
    written stage is therefore rerun along with all downstream stages, and a change of
    ``fingerprint`` invalidates every stage.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, fingerprint: str, resume: bool
    ) -> None:
        self._spark = spark
        self._folder = output_dir
        self._previous = fingerprint
        self._resume = resume

    def run(
        self, name: str, write: Callable[[str], object], setting: int | None = None
    ) -> str:
        """Call ``write`` with the stage's output path unless already complete, and return the path.

        ``setting`` is a stage-specific parameter; changing it invalidates the stage's output.
        """
        path = f"{self._folder}/{name}"
        marker_path = f"{self._folder}/_receipts/{name}.json"
        marker = self._read_receipt(marker_path) if self._resume else None
        if marker and marker["state"] == self._state(path, setting):
            log.info("reusing %s", path)
        else:
            log.info("writing %s", path)
            write(path)
            marker = {"id": uuid.uuid4().hex, "state": self._state(path, setting)}
            filesystem.write_text(self._spark, marker_path, json.dumps(marker))
        self._previous = marker["id"]
        return path

    def _state(self, path: str, setting: int | None) -> list | None:
        if not filesystem.exists(self._spark, path):
            return None
        return [self._previous, setting, *filesystem.folder_size(self._spark, path)]

    def _read_receipt(self, path: str) -> dict | None:
        if not filesystem.exists(self._spark, path):
            return None
        try:
            return json.loads(filesystem.read_text(self._spark, path))
        except (json.JSONDecodeError, Py4JJavaError):
            log.warning("ignoring the unreadable receipt %s", path)
            return None
