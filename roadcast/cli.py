"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from roadcast import jobs, streaming

JobFunction = Callable[..., DataFrame]


def find_jobs() -> dict[str, JobFunction]:
    """Discover the public functions in the job packages that take a `spark` parameter."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            if module_info.name.startswith("_"):
                continue
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_exported = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_exported and "spark" in inspect.signature(function).parameters:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a dataclass."""
    if dataclasses.is_dataclass(arg_type):
        for field in dataclasses.fields(arg_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    value_type = next(
        (arg for arg in get_args(arg_type) if arg is not NoneType), arg_type
    )
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": date.fromisoformat if value_type is date else value_type}
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"] = "+"
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": default, "help": "default: %(default)s"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _read_option(args: argparse.Namespace, name: str, arg_type: Any) -> Any:
    if dataclasses.is_dataclass(arg_type):
        return arg_type(
            *[
                _read_option(args, field.name, field.type)
                for field in dataclasses.fields(arg_type)
            ]
        )
    return getattr(args, name)


def _get_job_parameters(job: JobFunction) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def parse_command(
    argv: Sequence[str] | None,
) -> tuple[JobFunction, dict[str, Any], str | None]:
    """Return the selected job, its keyword arguments (excluding `spark`) and the result path."""
    parser = argparse.ArgumentParser(
        "roadcast", description="Road accident and weather analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        input_param, *option_params = _get_job_parameters(job)
        subparser.add_argument(input_param.name, help="folder that holds the input")
        subparser.add_argument(
            "--result", help="new folder for the result as Parquet; else a preview"
        )
        for param in option_params:
            _add_option(subparser, param.name, param.annotation, param.default)
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = {
        param.name: _read_option(args, param.name, param.annotation)
        for param in _get_job_parameters(args.job)
    }
    return args.job, job_kwargs, args.result


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. The master, sizing and shared directory come from the Spark configuration."""
    job, job_kwargs, result_path = parse_command(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(job.__name__).config(
        "spark.ui.enabled", False
    )
    result_df = job(builder.getOrCreate(), **job_kwargs)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
