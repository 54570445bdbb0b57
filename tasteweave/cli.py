"""Command-line interface. Run `python -m tasteweave --help` for usage."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tasteweave.operators import leave_out, list_quality, significance
from tasteweave.operators.als import AlsSettings
from tasteweave.operators.factors import FactorModel
from tasteweave.operators.neighborhood import NEIGHBOR_MODES, VotingConfig
from tasteweave.operators.ratings import PAIR_KEY, filter_valid_rows
from tasteweave.plans import encoding, recommenders, training, uploads, validation
from tasteweave.plans.inputs import LoadOptions
from tasteweave.plans.release import ModelRegistry
from tasteweave.plans.updates import StoredGraph, StoredMatrix
from tasteweave.queries.catalog import catalog
from tasteweave.session import with_defaults
from tasteweave.sources.stored import StoredTable, publish
from tasteweave.sources.text import InvalidLinesError
from tasteweave.streaming import jobs
from tasteweave.streaming.feed import read_feed


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with with_defaults(
        SparkSession.builder.appName("tasteweave").getOrCreate()
    ) as spark:
        try:
            args.run(spark, args)
        except (InvalidLinesError, FileExistsError, FileNotFoundError) as error:
            print(f"error: {error}", file=sys.stderr)
            return 1
    return 0


def _run_user_cf(spark: SparkSession, args: Namespace) -> None:
    """Score a test file with user-based collaborative filtering and overwrite the sorted CSV export."""
    voting = VotingConfig(args.neighbors, args.nearest)
    job = recommenders.run_user_cf(
        spark,
        args.train,
        args.test,
        args.output,
        voting,
        _build_load_options(args),
        args.single_file,
    )
    _print_report(job, args)


def _run_als_cf(spark: SparkSession, args: Namespace) -> None:
    """Score a test file with an ALS model and write a new sorted text export."""
    paths = args.train, args.test, args.output
    job = recommenders.run_als_cf(
        spark,
        *paths,
        _build_als_settings(args),
        _build_load_options(args),
        args.single_file,
        args.legacy_repeats,
    )
    _print_report(job, args)


def _run_dense_similarity(spark: SparkSession, args: Namespace) -> None:
    """Store the weight and co-rated means of every pair of users in a ratings file."""
    _print_report(
        recommenders.run_dense_similarity(
            spark, args.train, args.output, _build_load_options(args)
        ),
        args,
    )


def _run_panel_report(spark: SparkSession, args: Namespace) -> None:
    """Print the user count of a ratings file and the full rating lists of the first two users."""
    _print_report(
        recommenders.run_panel_report(spark, args.train, _build_load_options(args)),
        args,
    )


def _run_split(spark: SparkSession, args: Namespace) -> None:
    """Split a Parquet ratings table into new train and test files, stratified by user."""
    split = validation.run_holdout_split(
        spark.read.parquet(args.ratings), args.train, args.test, args.one_in
    )
    print(f"Rows left out: {split.n_left_out}")


def _run_cross_validate(spark: SparkSession, args: Namespace) -> None:
    """Compute a held-out prediction for every user-item pair in a Parquet ratings table and report the errors."""
    _print_report(
        validation.run_cross_validation(
            _read_valid_ratings(spark, args.ratings), args.output, args.neighbors
        ),
        args,
    )


def _run_audit_raters(spark: SparkSession, args: Namespace) -> None:
    """Write each rater's influence on the test predictions and show the raters who add the most error."""
    train = _read_valid_ratings(spark, args.train)
    test = _read_valid_ratings(spark, args.test)
    influence_df = publish(
        leave_out.rater_influence(train, test, args.neighbors), args.output
    )
    leave_out.most_harmful(influence_df).show(truncate=40)


def _run_hit_rate(spark: SparkSession, args: Namespace) -> None:
    """Compare the top-N hit rate of a saved factor model with a popularity baseline on a test table."""
    train = _read_valid_ratings(spark, args.train)
    test = _read_valid_ratings(spark, args.test)
    list_quality.compute_hit_rates(
        _load_model(spark, args.factors), train, test, args.top
    ).show()


def _run_compare(spark: SparkSession, args: Namespace) -> None:
    """Show the RMSE difference between Parquet predictions and a saved model, with a 95 percent confidence interval."""
    predictions = filter_valid_rows(spark.read.parquet(args.predictions), "prediction")
    significance.compare_rmse_to_model(
        predictions,
        _load_model(spark, args.factors),
        _read_valid_ratings(spark, args.test),
    ).show()


def _release(spark: SparkSession, args: Namespace) -> None:
    """Retrain on the ratings and feed, and promote the new model if it beats the serving model (initially `factors`)."""
    registry = ModelRegistry(spark, args.folder)
    if not registry.exists():
        registry.start_from(_load_model(spark, args.factors))
    history = _read_valid_ratings(spark, args.ratings)
    test = _read_valid_ratings(spark, args.test)
    registry.retrain(
        history, spark.read.parquet(args.feed), test, _build_als_settings(args)
    ).show(truncate=False)


def _run_predict(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet test table with user-based collaborative filtering, checkpointing each stage for reruns."""
    train = _read_valid_ratings(spark, args.train)
    test = _read_valid_ratings(spark, args.test)
    training.predict_in_stages(
        train, test, args.folder, VotingConfig(args.neighbors, args.nearest)
    )


def _run_encode(spark: SparkSession, args: Namespace) -> None:
    """Encode a Parquet ratings table with dense integer ids and write it alongside the id mappings."""
    encoding.store_encoded(
        _read_valid_ratings(spark, args.ratings), args.folder, args.extend
    )


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train an ALS model on a Parquet ratings table and save its factors."""
    training.train_and_store(
        _read_valid_ratings(spark, args.ratings), args.output, _build_als_settings(args)
    )


def _run_recommend(spark: SparkSession, args: Namespace) -> None:
    """Train an ALS model on a Parquet ratings table and write each user's top-N unrated items."""
    training.publish_recommendations(
        _read_valid_ratings(spark, args.ratings),
        args.output,
        args.top,
        _build_als_settings(args),
    )


def _run_load_uploads(spark: SparkSession, args: Namespace) -> None:
    """Append new files from a directory to a table, atomically per file, and list the rejected files."""
    rejected_df = (
        uploads.load_strict(spark, args.inbox, args.table)
        .filter("NOT accepted")
        .orderBy("file_name")
    )
    for file in rejected_df.toLocalIterator():
        print(
            f"Refused {file.file_name}: {file.n_invalid} of {file.n_lines} lines are invalid"
        )


def _run_merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet feed events into a stored rating matrix, initialized from the ratings on the first run."""
    matrix = StoredMatrix(spark, args.table)
    if not matrix.table.exists():
        matrix.start_from(_read_valid_ratings(spark, args.ratings))
    matrix.apply(spark.read.parquet(args.feed))


def _run_refresh_graph(spark: SparkSession, args: Namespace) -> None:
    """Apply Parquet feed events to a stored matrix and similarity graph, initialized from the ratings on the first run."""
    graph = StoredGraph(spark, args.folder)
    if not graph.matrix.table.exists():
        graph.matrix.start_from(_read_valid_ratings(spark, args.ratings))
    if not graph.exists():
        graph.build()
    print(f"Edges changed: {graph.apply(spark.read.parquet(args.feed)).count()}")


def _run_watch_uploads(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming files from a directory into a ratings table and a quarantine table."""
    jobs.ingest_uploads(spark, args.inbox, args.folder, args.interval).result()


def _run_watch_ratings(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest rating for each user-item pair from a directory of incoming feed files."""
    jobs.keep_latest_ratings(
        read_feed(spark, args.feed), args.folder, args.interval
    ).result()


def _run_watch_means(spark: SparkSession, args: Namespace) -> None:
    """Maintain each user's mean rating across a ratings table and incoming feed files."""
    history = _read_valid_ratings(spark, args.ratings)
    feed = read_feed(spark, args.feed)
    jobs.maintain_user_means(history, feed, args.folder, args.interval).result()


def _run_watch_scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming ratings with a neighbourhood model built from a ratings table."""
    history = _read_valid_ratings(spark, args.ratings)
    feed = read_feed(spark, args.feed)
    jobs.score_with_neighbors(
        history, feed, args.folder, interval=args.interval
    ).result()


def _run_watch_error(spark: SparkSession, args: Namespace) -> None:
    """Monitor the daily error of a saved factor model on incoming ratings."""
    model = _load_model(spark, args.factors)
    feed = read_feed(spark, args.feed)
    jobs.monitor_daily_error(model, feed, args.folder, args.interval).result()


def _run_watch_factors(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a saved factor model from incoming ratings."""
    model = _load_model(spark, args.factors)
    feed = read_feed(spark, args.feed)
    jobs.refresh_factors(
        model, feed, args.folder, args.interval, timedelta(hours=args.step_hours)
    ).result()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of Parquet tables."""
    result = catalog()[args.name].run(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _print_report(job: recommenders.JobResult, args: Namespace) -> None:
    if args.report_dir:
        job.store_report(args.report_dir)
    for line in job.report():
        print(line)


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(args.strict, args.legacy_header, args.invalid_dir)


def _build_als_settings(args: Namespace) -> AlsSettings:
    return AlsSettings(**{name: getattr(args, name) for name in vars(AlsSettings())})


def _read_valid_ratings(spark: SparkSession, path: str) -> DataFrame:
    return filter_valid_rows(spark.read.parquet(path).select(*PAIR_KEY, "rating"))


def _load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the factor model saved at `path`, or the serving model if `path` is a model registry."""
    registry = ModelRegistry(spark, path)
    if registry.exists():
        return registry.serving()
    factors = StoredTable(spark, path).read()
    first_row = factors.first()
    return FactorModel.of_factors(
        factors, len(first_row.features) if first_row else AlsSettings.rank
    )


def _build_parser() -> ArgumentParser:
    report_options = ArgumentParser(add_help=False)
    report_options.add_argument("--report-dir", help="store the closing report here")

    load_options = ArgumentParser(add_help=False, parents=[report_options])
    load_options.add_argument(
        "--strict", action="store_true", help="fail on any invalid line"
    )
    load_options.add_argument(
        "--legacy-header",
        action="store_true",
        help="lose the first train record, as old loaders did",
    )
    load_options.add_argument("--invalid-dir", help="store the invalid lines here")

    export_options = ArgumentParser(add_help=False)
    export_options.add_argument(
        "--single-file",
        action="store_true",
        help="write one part file; for small outputs",
    )

    neighbor_options = ArgumentParser(add_help=False)
    neighbor_options.add_argument(
        "--neighbors",
        choices=NEIGHBOR_MODES,
        default=VotingConfig.neighbors,
        help="who may vote",
    )

    voting_options = ArgumentParser(add_help=False, parents=[neighbor_options])
    voting_options.add_argument(
        "--nearest", type=int, help="let only this many of the closest raters vote"
    )

    als_options = ArgumentParser(add_help=False)
    for name, default in vars(AlsSettings()).items():
        als_options.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help="default: %(default)s",
        )

    stream_options = ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--interval", help='keep running, with a batch every, say, "1 minute"'
    )

    parser = ArgumentParser(
        prog="tasteweave", description="Collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg)
        return subparser

    add_command(
        "user-cf",
        _run_user_cf,
        "train test output",
        load_options,
        export_options,
        voting_options,
    )
    als_cf_parser = add_command(
        "als-cf",
        _run_als_cf,
        "train test output",
        load_options,
        export_options,
        als_options,
    )
    als_cf_parser.add_argument(
        "--legacy-repeats",
        action="store_true",
        help="predict a pair once per line, as old jobs did",
    )
    add_command("dense-similarity", _run_dense_similarity, "train output", load_options)
    add_command("panel-report", _run_panel_report, "train", load_options)
    split_parser = add_command("split", _run_split, "ratings train test")
    split_parser.add_argument(
        "--one-in",
        type=int,
        default=5,
        help="hold out one in this many of each user's items",
    )
    add_command(
        "cross-validate",
        _run_cross_validate,
        "ratings output",
        neighbor_options,
        report_options,
    )
    add_command(
        "audit-raters", _run_audit_raters, "train test output", neighbor_options
    )
    add_command("hit-rate", _run_hit_rate, "factors train test").add_argument(
        "--top", type=int, default=10
    )
    add_command("compare", _run_compare, "predictions factors test")
    add_command("release", _release, "factors ratings feed test folder", als_options)
    add_command("predict", _run_predict, "train test folder", voting_options)
    encode_parser = add_command("encode", _run_encode, "ratings folder")
    encode_parser.add_argument(
        "--extend", action="store_true", help="keep the numbers of earlier runs"
    )
    add_command("train", _run_train, "ratings output", als_options)
    add_command(
        "recommend", _run_recommend, "ratings output", als_options
    ).add_argument("--top", type=int, default=10)
    add_command("load-uploads", _run_load_uploads, "inbox table")
    add_command("merge-feed", _run_merge_feed, "ratings feed table")
    add_command("refresh-graph", _run_refresh_graph, "ratings feed folder")
    add_command("watch-uploads", _run_watch_uploads, "inbox folder", stream_options)
    add_command("watch-ratings", _run_watch_ratings, "feed folder", stream_options)
    add_command("watch-means", _run_watch_means, "ratings feed folder", stream_options)
    add_command(
        "watch-scores", _run_watch_scores, "ratings feed folder", stream_options
    )
    add_command("watch-error", _run_watch_error, "factors feed folder", stream_options)
    watch_factors_parser = add_command(
        "watch-factors", _run_watch_factors, "factors feed folder", stream_options
    )
    step_hours = jobs.LEARNING_STEP / timedelta(hours=1)
    watch_factors_parser.add_argument(
        "--step-hours",
        type=float,
        default=step_hours,
        help="learn at least this often in feed time",
    )

    queries = catalog()
    query_parser = add_command("query", _run_query, "")
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{query.run.__doc__}" for name, query in queries.items()
    )
    return parser
