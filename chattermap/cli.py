"""Command-line interface for running the full analysis, a batch job, or a streaming job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chattermap import plans
from chattermap.operators.encoders import (
    Encoder,
    HashingEncoder,
    build_pretrained_encoder,
)
from chattermap.plans.analysis import STAGES, Options, TopicAnalysis
from chattermap.plans.embeddings import resolve_encoder
from chattermap.plans.labels import (
    MODEL_NAME_SETTING,
    MODEL_URL_SETTING,
    get_configured_client,
)
from chattermap.plans.saved_clusters import compute_saved_centers
from chattermap.session import build_session
from chattermap.sources.inputs import Dataset, InputError, Period
from chattermap.sources.tables import Output
from chattermap.streaming import engagement, posts, reactions
from chattermap.streaming.inputs import FILES_PER_BATCH, stream_posts, stream_reactions

STREAMING_JOBS = {
    "ingest_posts": posts.PostIngest,
    "user_embeddings": posts.LiveUserEmbeddings,
    "post_clusters": posts.PostTagger,
    "cluster_centers": posts.DriftingCenters,
    "reactions_per_post": reactions.LiveReactionCounts,
    "trending_posts": reactions.TrendingPosts,
    "top_users": engagement.LiveTopUsers,
    "early_engagement": engagement.EarlyEngagement,
}

_STREAM_READERS = {"posts": stream_posts, "reactions": stream_reactions}
_ENCODER_HELP = (
    "'hashing' or the name of a sentence model, in place of token_vectors.parquet"
)


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``plans`` functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(_get_parameters(function))[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chattermap").setLevel(logging.INFO)
    try:
        args.command(build_session(dict(args.conf)), args)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    TopicAnalysis(
        _build_dataset(spark, args),
        Output(spark, args.output_dir),
        Options(**_get_job_kwargs(Options, args)),
        encoder=args.encoder,
        client=get_configured_client(spark),
        reuse=STAGES if "all" in args.reuse else args.reuse,
    ).run()


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    restored = Output(spark, args.output_dir).recover()
    print(
        f"Restored {', '.join(restored)}"
        if restored
        else "No publication was interrupted"
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.job(spark, **_get_job_kwargs(args.job, args))
    Output(spark, args.output_dir).table(f"{args.job.__name__}_result").replace(
        result_df
    ).show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    dataset = _build_dataset(spark, args)
    job_kwargs = _get_job_kwargs(args.job, args)
    if "encoder" in job_kwargs:
        job_kwargs["encoder"] = resolve_encoder(dataset, args.encoder)
    if "centers" in _get_parameters(args.job):
        job_kwargs["centers"] = compute_saved_centers(dataset)
    job = args.job(Output(spark, args.output_dir), **job_kwargs)
    streams = (
        _STREAM_READERS[table](spark, dataset.path(table), args.files_per_batch)
        for table in _get_parameters(job.changes)
    )
    job.start(*streams, every=args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chattermap",
        description="Find a network's popular authors and what they talk about.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    summary = (
        "Rank authors, embed, cluster and map them, pick posts and label the clusters."
    )
    analyse_parser = subparsers.add_parser(
        "analyse", **{**_get_help_kwargs(Options), "help": summary}
    )
    analyse_parser.epilog = (
        f"Labelling needs the settings {MODEL_URL_SETTING} and {MODEL_NAME_SETTING}."
    )
    _add_arguments(analyse_parser, Options, _analyse)
    _add_input_paths(analyse_parser)
    analyse_parser.add_argument("--encoder", type=_encoder, help=_ENCODER_HELP)
    analyse_parser.add_argument(
        "--reuse",
        nargs="+",
        default=(),
        choices=(*STAGES, "all"),
        help="load these if saved",
    )

    analyse_parser.add_argument(
        "--since", type=int, help="read rows from this timestamp_s on"
    )
    analyse_parser.add_argument(
        "--before", type=int, help="read rows before this timestamp_s"
    )

    recover_parser = subparsers.add_parser(
        "recover", **_get_help_kwargs(Output.recover)
    )
    recover_parser.set_defaults(command=_recover)
    _add_output_arguments(recover_parser)

    run_parser = subparsers.add_parser(
        "run", help="Run one batch job and store its result."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_batch_jobs().items():
        _add_arguments(
            job_subparsers.add_parser(name, **_get_help_kwargs(job)), job, _run_job
        )

    stream_parser = subparsers.add_parser(
        "stream", help="Keep one result current as files arrive."
    )
    job_subparsers = stream_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in STREAMING_JOBS.items():
        job_parser = job_subparsers.add_parser(name, **_get_help_kwargs(job))
        _add_arguments(job_parser, job, _run_stream)
        _add_input_paths(job_parser)
        job_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        job_parser.add_argument(
            "--every", help="such as '1 minute'; default: stop when caught up"
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable, command: Callable
) -> None:
    """Add the data and output directories, plus a flag for each supported job parameter."""
    parser.set_defaults(job=job, command=command)
    parser.add_argument(
        "data_dir", help="folder with posts.parquet, reactions.parquet and so on"
    )
    _add_output_arguments(parser)
    converters = {int: int, int | None: int, float: float, str | None: str}
    for name, parameter in _get_parameters(job).items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "encoder":
            parser.add_argument(flag, type=_encoder, help=_ENCODER_HELP)
        elif parameter.annotation == Sequence[str] | None:
            parser.add_argument(flag, nargs="+", help="default: automatic")
        elif name != "output_dir" and (
            converter := converters.get(parameter.annotation)
        ):
            label = "automatic" if default is None else default
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {label}"
            )


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("output_dir", help="folder for tables, reports and saved state")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )


def _add_input_paths(parser: argparse.ArgumentParser) -> None:
    for table in _STREAM_READERS:
        parser.add_argument(
            f"--{table}", metavar="PATH", help=f"read {table} from here instead"
        )


def _build_dataset(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    paths = {table: path for table in _STREAM_READERS if (path := getattr(args, table))}
    return Dataset(
        spark, args.data_dir, Period(**_get_job_kwargs(Period, args)), **paths
    )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _encoder(name: str) -> Encoder:
    return HashingEncoder() if name == "hashing" else build_pretrained_encoder(name)


def _get_help_kwargs(job: Callable) -> dict[str, str]:
    text = inspect.getdoc(job).replace("``", "")
    return {"help": text.splitlines()[0], "description": text}


def _get_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)


def _get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name, value in vars(args).items()
        if name in _get_parameters(job)
    }
