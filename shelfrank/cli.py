"""The command line. Each command is a few calls into the library; ``--help`` lists them."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.documents import MISSING_TOKENS
from shelfrank.functions.times import time_literal, utc_now
from shelfrank.model.factors import DEFAULT_RANK
from shelfrank.model.nmf import NmfSettings
from shelfrank.model.recommend import DEFAULT_K, format_responses
from shelfrank.operators.snapshots import detect_snapshot_changes
from shelfrank.plans.daily import (
    STAGES,
    DailyJob,
    UnfinishedStageError,
    passed_with_quarantine,
)
from shelfrank.plans.report import build_report_sections
from shelfrank.plans.stages import QualityGateError, Run, Workspace
from shelfrank.queries import all_queries
from shelfrank.runtime import build_session
from shelfrank.sources.datasets import Dataset, FilmFiles, ShopExports
from shelfrank.sources.endpoints import FeedClient
from shelfrank.sources.tables import create_small_dataframe
from shelfrank.store.feature_store import LATEST
from shelfrank.streaming.feed import POLL_INTERVAL, FeedCycle, FeedPoller

log = logging.getLogger("shelfrank")

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data or the workspace is not fit for it."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (QualityGateError, UnfinishedStageError, FileNotFoundError) as problem:
        log.error("%s", problem)
        return 1
    return 0


def daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily job from raw files to a trained model, or one of its stages."""
    workspace = Workspace(spark, options.workspace)
    continues = options.resume or options.stage not in (None, "ingest")
    run_time = options.run_time or (
        workspace.raw.newest_batch()[0] if continues else utc_now()
    )
    quarantine = options.quarantine
    if quarantine is None:
        quarantine = options.stage == "quarantine" or (
            continues and passed_with_quarantine(workspace)
        )

    requests = _build_endpoints_df(spark, options.feed_url).withColumn(
        "polled_at", time_literal(run_time)
    )
    responses = FeedClient().fetch(requests) if options.feed_url else None
    job = DailyJob(
        Run(
            workspace,
            run_time,
            _select_datasets(options),
            responses,
            quarantine,
            NmfSettings(options.rank),
        )
    )
    for result in [job.run_stage(options.stage)] if options.stage else job.progress():
        print(json.dumps(result._asdict()))


def poll(spark: SparkSession, options: argparse.Namespace) -> None:
    """Call the product endpoints every five minutes, and land and validate what they return."""
    poller = FeedPoller(
        spark, f"{options.workspace}/feed", _build_endpoints_df(spark, options.feed_url)
    )
    if options.once:
        poller.poll(utc_now())
        _deliver(
            poller.cycle.polls().orderBy("polled_at", ascending=False), options.output
        )
    else:
        poller.start(options.every).awaitTermination()


def catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give the products that the polled endpoints list now, or what changed at one of them from poll to poll."""
    cycle = FeedCycle(spark, f"{options.workspace}/feed")
    rows = (
        detect_snapshot_changes(cycle.snapshots(options.changes))
        if options.changes
        else cycle.current_catalog()
    )
    _deliver(rows, options.output)


def recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recommend products from a trained model, for some users or for a table of requests."""
    recommender = Workspace(spark, options.workspace).training.recommender(
        options.run_id
    )
    asked = [(user_id, options.k) for user_id in options.user_id or ()]
    _deliver(
        format_responses(
            recommender.answer(
                _build_requests_df(spark, options, asked, "user_id string, k int")
            )
        ),
        options.output,
    )


def features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up the features of a user and a product, or of a table of requests."""
    asked = [(*pair, options.version) for pair in options.pair or ()]
    requests = _build_requests_df(
        spark, options, asked, "user_id string, product_id string, version_label string"
    )
    _deliver(
        Workspace(spark, options.workspace).features.lookup(requests), options.output
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report a workspace's quality results, data profile, feature versions and training runs."""
    for title, table in build_report_sections(Workspace(spark, options.workspace)):
        if options.output:
            table.write.parquet(f"{options.output}/{title.lower().replace(' ', '_')}")
        else:
            print(title)
            table.show(_MAX_DISPLAY_ROWS, truncate=False)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a folder of Parquet tables."""
    _deliver(all_queries()[options.name](spark, options.data_dir), options.output)


def _select_datasets(options: argparse.Namespace) -> list[Dataset]:
    datasets: list[Dataset] = []
    if options.film_files:
        datasets.append(FilmFiles(*options.film_files))
    if options.shop_exports:
        arrays = not options.json_lines
        datasets.append(
            ShopExports(
                *options.shop_exports, json_arrays=arrays, missing_tokens=MISSING_TOKENS
            )
        )
    return datasets


def _build_endpoints_df(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    return create_small_dataframe(
        spark, [(url,) for url in dict.fromkeys(urls)], "url string"
    )


def _build_requests_df(
    spark: SparkSession,
    options: argparse.Namespace,
    asked: Sequence[tuple],
    schema: str,
) -> DataFrame:
    if options.requests:
        return spark.read.parquet(options.requests)
    return create_small_dataframe(
        spark,
        [(number, *row) for number, row in enumerate(asked, 1)],
        f"request_id bigint, {schema}",
    )


def _deliver(rows: DataFrame, output: str | None) -> None:
    """Write all rows to ``output``, or else print the first ones as JSON lines."""
    if output:
        rows.write.parquet(output)
        return
    shown = rows.take(_MAX_DISPLAY_ROWS + 1)
    for row in shown[:_MAX_DISPLAY_ROWS]:
        print(json.dumps(row.asDict(recursive=True), default=str))
    if len(shown) > _MAX_DISPLAY_ROWS:
        log.warning(
            "These are the first %d rows; --output writes all of them",
            _MAX_DISPLAY_ROWS,
        )


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfrank")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, workspace: bool = True, output: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        if workspace:
            sub.add_argument(
                "--workspace",
                required=True,
                help="the folder that holds everything the jobs store",
            )
        if output:
            sub.add_argument(
                "--output",
                help="a new folder to write the result to as Parquet, instead of printing it",
            )
        return sub

    sub = add(daily)
    sub.add_argument(
        "--film-files",
        nargs=2,
        metavar=("RATINGS", "FILMS"),
        help="the source to use if it is present",
    )
    sub.add_argument(
        "--shop-exports",
        nargs=2,
        metavar=("CSV", "JSON"),
        help="the source to use otherwise",
    )
    sub.add_argument(
        "--json-lines",
        action="store_true",
        help="the JSON has one record per line, not one array",
    )
    sub.add_argument(
        "--feed-url",
        nargs="+",
        default=[],
        help="product endpoints to land beside the batch",
    )
    sub.add_argument(
        "--quarantine",
        action=argparse.BooleanOptionalAction,
        help="set bad rows aside instead of stopping; a continued run does what was done when the gate last passed",
    )
    sub.add_argument(
        "--rank", type=int, default=DEFAULT_RANK, help="the number of factors"
    )
    sub.add_argument(
        "--run-time",
        type=_utc_time,
        help="the time of the run, in UTC unless it has a zone",
    )
    sub.add_argument(
        "--resume",
        action="store_true",
        help="continue the newest run instead of starting one",
    )
    sub.add_argument(
        "--stage", choices=[stage.name for stage in STAGES], help="run this stage alone"
    )

    sub = add(poll, output=True)
    sub.add_argument("--feed-url", nargs="+", required=True)
    sub.add_argument("--every", default=POLL_INTERVAL)
    sub.add_argument(
        "--once",
        action="store_true",
        help="run one cycle and give the verdicts, newest first",
    )

    sub = add(catalog, output=True)
    sub.add_argument(
        "--changes", metavar="URL", help="list this endpoint's changes instead"
    )

    sub = add(recommend, output=True)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--user-id", nargs="+")
    source.add_argument(
        "--requests", help="a Parquet table of request_id, user_id and k"
    )
    sub.add_argument(
        "--k",
        type=int,
        default=DEFAULT_K,
        help="the number of products for each --user-id",
    )
    sub.add_argument(
        "--run-id", help="the training run to serve; the last one by default"
    )

    sub = add(features, output=True)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--pair", nargs=2, action="append", metavar=("USER", "PRODUCT"))
    source.add_argument(
        "--requests",
        help="a Parquet table of request_id, user_id, product_id and version_label",
    )
    sub.add_argument(
        "--version", default=LATEST, help="the version to read for each --pair"
    )

    add(report, output=True)

    sub = add(query, workspace=False, output=True)
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    sub.add_argument("--data-dir", required=True)
    return parser
