"""Load a job's input text files."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tasteweave.session import map_concurrently
from tasteweave.sources.stored import publish
from tasteweave.sources.text import RatingsFile, read_ratings


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and validating a job's input files.

    With `strict`, any invalid line fails the job before it writes output. If `invalid_dir` is set, each
    file's invalid lines are written there as a table. `legacy_header` applies to the train file only.
    """

    strict: bool = False
    legacy_header: bool = False
    invalid_dir: str | None = None


def load_files(
    spark: SparkSession, loading: LoadOptions, **paths: str
) -> dict[str, RatingsFile]:
    """Read the files concurrently and return them keyed by argument name, such as `train` and `test`."""

    def load_file(name: str) -> RatingsFile:
        file = read_ratings(
            spark,
            paths[name],
            loading.strict,
            loading.legacy_header and name == "train",
        )
        if loading.invalid_dir:
            publish(file.invalid, f"{loading.invalid_dir}/{name}")
        return file

    return dict(zip(paths, map_concurrently(spark, load_file, paths)))
