"""The command line: ``python -m marketlens JOB DATA_DIR [--output-dir DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from decimal import Decimal

from marketlens.catalog import get_all_jobs
from marketlens.functions.dates import Period
from marketlens.session import build_session
from marketlens.sources.stored import replace_table


def _parse_period(text: str) -> Period:
    return Period.of_days(*map(date.fromisoformat, text.split("..")))


def _texts(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _parse_floats(text: str) -> tuple[float, ...]:
    return tuple(map(float, _texts(text)))


# Maps each parameter type to its (parser, metavar). Other types can only be passed from Python.
_OPTION_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    int | Decimal: (Decimal, "AMOUNT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Period: (_parse_period, "FIRST..LAST"),
    Sequence[str]: (_texts, "A,B"),
    Sequence[float]: (_parse_floats, "X,Y"),
}
_OPTION_PARSERS |= {
    option_type | None: spec for option_type, spec in _OPTION_PARSERS.items()
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _is_option_group(parameter: inspect.Parameter) -> bool:
    """Check whether a parameter is a config dataclass whose fields become separate CLI options."""
    return (
        is_dataclass(parameter.default) and parameter.annotation not in _OPTION_PARSERS
    )


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    option_types = {"output_dir": str}
    for parameter in _get_job_parameters(job):
        if _is_option_group(parameter):
            option_types |= {
                field.name: field.type for field in fields(parameter.default)
            }
        else:
            option_types[parameter.name] = parameter.annotation
    parser.add_argument("data_dir", help="the folder of the input tables")
    for name, option_type in option_types.items():
        flag = "--" + name.replace("_", "-")
        if option_type is bool:
            parser.add_argument(flag, action="store_true")
        elif option_type in _OPTION_PARSERS:
            parse, metavar = _OPTION_PARSERS[option_type]
            parser.add_argument(
                flag, type=parse, metavar=metavar, default=argparse.SUPPRESS
            )


def _build_job_arguments(job: Callable, options: dict) -> dict:
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if _is_option_group(parameter):
            provided = options.keys() & {
                field.name for field in fields(parameter.default)
            }
            kwargs[parameter.name] = replace(
                parameter.default, **{n: options[n] for n in provided}
            )
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def main(
    command_line: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] | None = None,
) -> None:
    """Run one job and show its first rows. With ``--output-dir``, its result is stored there."""
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(prog="marketlens", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_options(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    options = vars(parser.parse_args(command_line))
    name = options["job"]
    kwargs = _build_job_arguments(jobs[name], options)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    result_df = jobs[name](
        build_session(f"marketlens {name}"), options["data_dir"], **kwargs
    )
    if "output_dir" in options and "output_dir" not in kwargs:
        result_df = replace_table(result_df, f"{options['output_dir']}/{name}")
    result_df.show(truncate=60)
