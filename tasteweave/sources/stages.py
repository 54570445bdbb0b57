"""Materialize the stages of a long job, either for the current run only or as resumable checkpoints."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from tasteweave.sources.scratch import materialize
from tasteweave.sources.stored import StoredTable

# Takes a stage's name and a function that builds it, and returns the stage's materialized output.
StageRunner = Callable[[str, Callable[[], DataFrame]], DataFrame]


def keep_for_this_run(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return materialize(build())


class ResumableStages:
    """Checkpoints each stage as a table under `checkpoint_dir` and reuses those that are still valid.

    The first stage is labeled with a fingerprint of the input data and the job's settings, and
    each later stage with the exact version of its predecessor. A stage is therefore never reused
    for different input, and recomputing it invalidates all downstream stages.
    """

    def __init__(
        self, checkpoint_dir: str, *inputs: DataFrame, settings: object = None
    ):
        self._spark = inputs[0].sparkSession
        self._folder = checkpoint_dir.rstrip("/")
        self._label = ""
        self.depend_on(*inputs, settings=settings)

    def depend_on(self, *inputs: DataFrame, settings: object = None) -> None:
        """Register additional inputs and settings as dependencies of all subsequent stages."""
        self._label = _digest(self._label, settings, *map(_fingerprint, inputs))

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(self._spark, f"{self._folder}/{name}")
        if table.last_label() != self._label:
            table.replace(build(), self._label)
        self._label = _digest(table.versions[-1].path.rpartition("/")[2])
        return table.read()


def compute_cache_key(*inputs: DataFrame, settings: object = None) -> str:
    """Return a cache key determined by `settings` and the contents of `inputs`."""
    return _digest(settings, *map(_fingerprint, inputs))


def _fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and a checksum that is independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct(*rows.columns))).cast("decimal(38,0)")
    return tuple(rows.agg(count("*"), F.sum(row_hash)).first())


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]
