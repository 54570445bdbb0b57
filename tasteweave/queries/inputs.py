"""Load the tables in a data directory as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from tasteweave.operators.factors import FactorModel
from tasteweave.operators.ratings import filter_valid_rows
from tasteweave.session import map_concurrently
from tasteweave.sources import archive
from tasteweave.sources.scratch import scratch_path
from tasteweave.sources.tables import read_table
from tasteweave.sources.text import read_ratings
from tasteweave.streaming.feed import replay


class DataFolder:
    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def train(self) -> DataFrame:
        return filter_valid_rows(self.table("train_ratings"))

    def test(self) -> DataFrame:
        return filter_valid_rows(self.table("test_ratings"))

    def train_and_test(self) -> tuple[DataFrame, DataFrame]:
        return self.train(), self.test()

    def raw_predictions(self) -> DataFrame:
        """Return the external recommender's unfiltered scores, with `score` renamed to `prediction`."""
        return self.table("outside_scores").withColumnRenamed("score", "prediction")

    def predictions(self) -> DataFrame:
        return filter_valid_rows(self.raw_predictions(), "prediction")

    def predictions_and_test(self) -> tuple[DataFrame, DataFrame]:
        return self.predictions(), self.test()

    def stored_model(self) -> FactorModel:
        return FactorModel.of_vectors(
            self.table("user_vectors"), self.table("item_vectors")
        )

    def feed(self) -> DataFrame:
        return self.table("rating_feed")

    def feed_stream(self) -> DataFrame:
        return replay(self.feed(), scratch_path(self._spark, "feed"))

    def text_file(self, name: str) -> str:
        """Restore a text file from its table of archived lines and return the path."""
        return archive.restore_file(self.table(name), scratch_path(self._spark, name))

    def train_and_test_files(self) -> list[str]:
        return map_concurrently(
            self._spark, self.text_file, ["train_lines", "test_lines"]
        )

    def panel(self) -> DataFrame:
        """Read ratings from the panel file, which has few enough users to keep all-pairs results small."""
        return read_ratings(self._spark, self.text_file("panel_lines")).ratings

    def upload_inbox(self) -> str:
        """Restore the uploaded files and return their directory."""
        return archive.restore_uploads(
            self.table("upload_lines"), scratch_path(self._spark, "inbox")
        )
