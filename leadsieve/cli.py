"""Command-line interface that exposes each job as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from leadsieve.models.recipes import Boosted
from leadsieve.plans import (
    association,
    audits,
    calls,
    conversion,
    duplicates,
    evaluation,
    exploration,
    imported_model,
    model_inputs,
    order_table,
    preparation,
    profiling,
    releases,
    scoring,
    service,
    training,
)
from leadsieve.session import create_session
from leadsieve.streaming import calls as call_streams
from leadsieve.streaming import labels as label_streams
from leadsieve.streaming import metrics as metric_streams
from leadsieve.streaming import orders as order_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    preparation,
    duplicates,
    audits,
    order_table,
    calls,
    profiling,
    association,
    conversion,
    exploration,
    model_inputs,
    training,
    releases,
    scoring,
    service,
    imported_model,
    evaluation,
    order_streams,
    label_streams,
    call_streams,
    metric_streams,
)

_HYPERPARAMETERS = (
    "trees",
    "depth",
    "bins",
    "learning_rate",
    "fewest_leaf_rows",
    "term_buckets",
)


class _RecipeSetting(argparse.Action):
    """Argparse action that overrides the hyperparameter named by `const` in the job's model config."""

    def __call__(self, parser, namespace, value, option_string=None):
        setattr(
            namespace,
            self.dest,
            replace(getattr(namespace, self.dest), **{self.const: value}),
        )


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job modules that take a session and return a DataFrame, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="leadsieve",
        description="Lead scoring for a tutoring marketplace, on Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            # Keyword-only parameters are for DataFrames passed between jobs, so they are not exposed as options.
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the returned rows; without it, some are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leadsieve").setLevel(logging.INFO)
    result_df = job(create_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def _is_job(func: Job) -> bool:
    signature = inspect.signature(func)
    is_public = not func.__name__.startswith("_")
    return (
        is_public
        and "spark" in signature.parameters
        and signature.return_annotation is DataFrame
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument based on the parameter's default type. A `Boosted` config gets one per hyperparameter."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, (int, float)):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif isinstance(default, Boosted):
        for name in _HYPERPARAMETERS:
            value = getattr(default, name)
            parser.add_argument(
                "--" + name.replace("_", "-"),
                action=_RecipeSetting,
                dest=parameter.name,
                const=name,
                default=default,
                type=type(value),
                metavar="N",
                help=f"default: {value}",
            )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]),
            default=default,
            help="default: %(default)s",
        )
    elif parameter.annotation == str | None:
        parser.add_argument(flag)
