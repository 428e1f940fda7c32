"""Run a job by name from the command line: ``python -m kinrank JOB --option value ...``.

Options are derived from the job function's parameters. A DataFrame parameter takes a path, and a settings dataclass is
expanded into one option per field.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from types import NoneType, UnionType
from typing import Any, NamedTuple, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from kinrank.plans import (
    decompose,
    experiments,
    factors,
    ingest,
    membership,
    neighbours,
    ratings,
    similar_users,
    slope_one,
)
from kinrank.session import build_session, temporary_scratch
from kinrank.sources import store, tables, text
from kinrank.streaming import maintain, scoring

BATCH_JOBS = (
    ingest.first_lines,
    ingest.load_rating_files,
    ingest.validate_rating_files,
    ingest.split_rating_files,
    ingest.load_preference_files,
    ingest.load_catalog,
    ingest.merge_catalog,
    ratings.split_by_fold,
    ratings.export_rating_matrix,
    ratings.merge_ratings,
    slope_one.slope_one_titles_from_files,
    slope_one.slope_one_fit,
    slope_one.slope_one_pair,
    slope_one.slope_one_lookup_items,
    slope_one.slope_one_predict,
    slope_one.slope_one_explain,
    slope_one.slope_one_recommend,
    slope_one.slope_one_recommend_profiles,
    slope_one.slope_one_add_users,
    slope_one.slope_one_apply_updates,
    slope_one.refresh_recommendations,
    neighbours.user_cf_titles_from_files,
    neighbours.nearest_users,
    neighbours.user_cf_serve_users,
    neighbours.user_cf_recommend,
    neighbours.boolean_cf_recommend,
    factors.als_titles_from_files,
    factors.als_fit,
    factors.als_fold_in_users,
    factors.als_predict,
    factors.als_serve_users,
    factors.als_recommend,
    factors.sweep_als_rank,
    factors.sweep_als_iterations,
    experiments.user_cf_rmse,
    experiments.user_cf_leak_check,
    experiments.user_cf_retrieval,
    experiments.sweep_neighbours_rmse,
    experiments.sweep_neighbours_retrieval,
    experiments.slope_one_retrieval,
    experiments.compare_recommenders_rmse,
    experiments.compare_recommenders_retrieval,
    experiments.lsh_retrieval_loss,
    membership.bloom_build,
    membership.bloom_add,
    membership.bloom_contains,
    membership.bloom_build_rated,
    membership.bloom_screen_rated,
    similar_users.lsh_candidates_from_files,
    similar_users.minhash_signatures,
    similar_users.minhash_merge,
    similar_users.lsh_index,
    similar_users.lsh_index_update,
    similar_users.lsh_query,
    similar_users.lsh_lookup_users,
    similar_users.lsh_neighbour_recommend,
    decompose.assemble_features,
    decompose.pca_fit,
    decompose.pca_project,
    decompose.svd_truncated,
    decompose.pca_rating_matrix,
    decompose.svd_rating_matrix,
)

STREAMING_JOBS = (
    maintain.stream_load_rating_files,
    maintain.stream_current_ratings,
    maintain.stream_slope_one_model,
    maintain.stream_bloom_add,
    maintain.stream_minhash_signatures,
    maintain.stream_lsh_candidates,
    scoring.stream_slope_one_scoring,
    scoring.stream_als_scoring,
)

JOBS = {
    "show_table": store.load,
    **{job.__name__: job for job in BATCH_JOBS + STREAMING_JOBS},
}


class _Parameter(NamedTuple):
    name: str
    kind: Any
    default: Any


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and, for batch jobs, print the first rows of the result."""
    options = build_parser().parse_args(argv)
    job = JOBS[options.job]
    spark = build_session(options.master)
    with temporary_scratch(spark):
        result = job(**_build_arguments(job, options, spark))
        if job in STREAMING_JOBS:
            return
        if options.save_as:
            result = store.save(result, options.save_as)
        if options.show:
            result.show(options.show, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="kinrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _add_options(subparser, job)
        if any(_is_text_input(parameter.name) for parameter in _get_parameters(job)):
            subparser.add_argument(
                "--encoding",
                default="UTF-8",
                choices=text.ENCODINGS,
                help="of the text files",
            )
        if job in STREAMING_JOBS:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all that have arrived"
            )
        else:
            subparser.add_argument(
                "--show", type=int, default=20, help="result rows to print; default: 20"
            )
            subparser.add_argument(
                "--save-as",
                metavar="PATH",
                help="also store the returned rows as a table",
            )
        subparser.add_argument("--master", help="default: that of spark-submit")
    return parser


def _get_parameters(function: Callable) -> list[_Parameter]:
    type_hints = get_type_hints(function)
    params = inspect.signature(function).parameters.values()
    return [
        _Parameter(param.name, _unwrap_optional(type_hints[param.name]), param.default)
        for param in params
    ]


def _unwrap_optional(kind: Any) -> Any:
    return (
        next(arg for arg in get_args(kind) if arg is not NoneType)
        if get_origin(kind) is UnionType
        else kind
    )


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, defaults: object = None
) -> None:
    for name, kind, default in _get_parameters(function):
        default = getattr(defaults, name, default)
        flag = "--" + name.replace("_", "-")
        required = default is inspect.Parameter.empty
        kwargs = (
            {"required": True}
            if required
            else {"default": default, "help": f"default: {default}"}
        )
        if is_dataclass(kind):
            _add_options(parser, kind, default)
        elif kind is bool:
            parser.add_argument(flag, action="store_true")
        elif kind is DataFrame:
            parser.add_argument(flag, metavar="PATH", **kwargs)
        elif get_origin(kind) is Sequence:
            parser.add_argument(
                flag,
                nargs="+",
                type=int if get_args(kind) == (int,) else _name_or_position,
                **kwargs,
            )
        elif kind is not SparkSession:
            parser.add_argument(flag, type=kind, **kwargs)


def _build_arguments(
    function: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict[str, Any]:
    def resolve_argument(name: str, kind: Any) -> Any:
        if kind is SparkSession:
            return spark
        if is_dataclass(kind):
            return kind(**_build_arguments(kind, options, spark))
        value = getattr(options, name)
        return (
            _read_input(spark, name, value, options)
            if kind is DataFrame and value is not None
            else value
        )

    return {
        name: resolve_argument(name, kind)
        for name, kind, _ in _get_parameters(function)
    }


def _read_input(
    spark: SparkSession, name: str, path: str, options: argparse.Namespace
) -> DataFrame:
    """Read text files, Parquet files or a table saved by another job, which allows jobs to be chained."""
    if JOBS[options.job] in STREAMING_JOBS:
        if _is_text_input(name):
            return text.stream_lines(
                spark, path, options.encoding, options.files_per_batch
            )
        return tables.stream_parquet(spark, path, name, options.files_per_batch)
    if _is_text_input(name):
        return text.read_lines(spark, path, options.encoding)
    if store.AppendOnlyTable(spark, path).exists():
        return (
            tables.conform_to_schema(store.load(spark, path), name)
            if name in tables.SCHEMAS
            else store.load(spark, path)
        )
    return (
        tables.read_parquet(spark, path, name)
        if name in tables.SCHEMAS
        else spark.read.parquet(path)
    )


def _is_text_input(name: str) -> bool:
    return name.endswith("lines")


def _name_or_position(column: str) -> str | int:
    return int(column) if column.isdigit() else column
