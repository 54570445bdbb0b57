"""Jobs that train on rating tables and persist the model or its results."""

from pyspark.sql import DataFrame

from tasteweave.operators import als
from tasteweave.operators.als import AlsSettings, AlsTrainer
from tasteweave.operators.neighborhood import NeighborhoodModel, VotingConfig
from tasteweave.operators.ratings import PAIR_KEY, request_pairs
from tasteweave.operators.retrieval import recommend_from_factors
from tasteweave.sources.stages import ResumableStages
from tasteweave.sources.stored import publish


def predict_in_stages(
    train: DataFrame,
    test: DataFrame,
    checkpoint_dir: str,
    voting: VotingConfig = VotingConfig(),
) -> DataFrame:
    """Compute neighbourhood predictions, saving the cells, means, graph and result as tables in `checkpoint_dir`.

    A rerun reuses every stage completed for the same input. Changing the test pairs or voting config
    recomputes the predictions but not the graph.
    """
    stages = ResumableStages(checkpoint_dir, train)
    model = NeighborhoodModel.fit(train, stages.keep)
    stages.depend_on(test.select(PAIR_KEY), settings=voting)
    return stages.keep(
        "predictions",
        lambda: model.predict(request_pairs(test), voting).drop("n_ratings"),
    )


def train_and_store(
    ratings: DataFrame, path: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Fit a factor model, overwrite the factor table at `path`, and return the stored rows."""
    return publish(AlsTrainer(ratings).fit(settings), path)


def retrain_in_stages(
    ratings: DataFrame,
    item_vectors: DataFrame,
    checkpoint_dir: str,
    settings: AlsSettings = AlsSettings(iterations=5),
) -> DataFrame:
    """Warm-start training from stored item vectors. A rerun resumes from the last iteration in `checkpoint_dir`."""
    stages = ResumableStages(
        checkpoint_dir, ratings, item_vectors, settings=(settings.rank, settings.reg)
    )
    return als.warm_start(ratings, item_vectors, settings, stages.keep)


def publish_recommendations(
    ratings: DataFrame,
    path: str,
    top_n: int = 10,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit a factor model and overwrite the table at `path` with each user's `top_n` unrated items."""
    return publish(
        recommend_from_factors(als.train(ratings, settings), ratings, top_n), path
    )
