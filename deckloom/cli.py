"""Command-line interface: `deckloom JOB --input FOLDER [--output FOLDER] [job options]`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from deckloom.plans import (
    catalog,
    classify,
    crawl,
    datasets,
    decks,
    explore,
    features,
    imports,
    names,
    neural,
    quality,
    refresh,
    stats,
    tags,
    warehouse,
    winrate,
    workflows,
)
from deckloom.session import build_session
from deckloom.sources.store import Store
from deckloom.streaming import crawl as crawl_streams
from deckloom.streaming import decks as deck_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(imports, crawl, catalog, names, decks, tags, stats, quality, warehouse, refresh),
    *(
        features,
        classify,
        neural,
        winrate,
        explore,
        workflows,
        crawl_streams,
        deck_streams,
    ),
)
_DATASET_JOBS = (
    datasets.card_traits,
    datasets.card_name_index,
    datasets.deck_label_choice,
    datasets.deck_feature_frame,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the dataset jobs and the job modules' public `(spark, input_dir, ...)` functions."""
    module_jobs = [
        function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    ]
    return {job.__name__: job for job in (*module_jobs, *_DATASET_JOBS)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its first rows. With `--save`, also write the full result to the `results/<job>` table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("deckloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = discover_jobs()[args.job]
    if args.stats:
        spark.conf.set(datasets.STATS_DIR_SETTING, args.stats)
    store = Store(spark, args.output)
    job_dirs = [
        args.input,
        *([store.root] if "output_dir" in inspect.signature(job).parameters else []),
    ]
    result_df = job(spark, *job_dirs, **_build_kwargs(job, args))
    if args.save:
        result_df = store.replace(f"results/{args.job}", result_df)
    result_df.show(args.show, truncate=40)
    if args.save or store.root in job_dirs[1:]:
        print(f"Outputs are in {store.root}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deckloom", description="Deck-list ingestion and modelling on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables or files"
        )
        subparser.add_argument(
            "--output",
            help="folder of the store (default: a new one under spark.checkpoint.dir)",
        )
        subparser.add_argument(
            "--stats",
            help="store whose deck statistics models read (default: compute them)",
        )
        subparser.add_argument(
            "--master", help="Spark master (default: as spark-submit sets it)"
        )
        subparser.add_argument(
            "--save", action="store_true", help="also write the result to the store"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        _add_options(subparser, job)
    return parser


def _get_parameter_specs(target: Callable) -> dict[str, tuple[Any, Any]]:
    """Return the type and default of each keyword-only job parameter, or of each dataclass field."""
    type_hints = typing.get_type_hints(target)
    is_dataclass = dataclasses.is_dataclass(target)
    parameters = inspect.signature(target).parameters.values()
    return {
        p.name: (type_hints[p.name], p.default)
        for p in parameters
        if is_dataclass or p.kind is p.KEYWORD_ONLY
    }


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, (hint, default) in _get_parameter_specs(target).items():
        if dataclasses.is_dataclass(hint):
            _add_options(parser, hint)
            continue
        value_type, *_ = typing.get_args(hint) or (hint,)
        if dataclasses.is_dataclass(value_type):
            parser.set_defaults(**{name: default})
            continue
        is_required = default is inspect.Parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=value_type,
            nargs="+" if typing.get_origin(hint) in (Sequence, tuple) else None,
            required=is_required,
            default=default,
            help=None if is_required else f"default: {default}",
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        name: (
            hint(**_build_kwargs(hint, args))
            if dataclasses.is_dataclass(hint)
            else getattr(args, name)
        )
        for name, (hint, _) in _get_parameter_specs(target).items()
    }
