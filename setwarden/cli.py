"""Run any job from the command line: `python -m setwarden <job> --source DIR [--output DIR]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

import setwarden.jobs
from setwarden.jobs._inputs import MEMBERS_STORE_SETTING
from setwarden.session import build_session, build_local_session
from setwarden.sources.store import Store

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the modules in `setwarden.jobs`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(setwarden.jobs.__path__):
        if module_info.ispkg or module_info.name.startswith("_"):
            continue
        module = importlib.import_module(f"setwarden.jobs.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and save or display its result."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    cores = options.pop("local")
    result_root = options.pop("result")
    settings = dict(setting.split("=", 1) for setting in options.pop("conf") or [])
    if members_store := options.pop("members_from"):
        settings[MEMBERS_STORE_SETTING] = members_store
    spark = (
        build_local_session(cores, settings=settings)
        if cores
        else build_session(settings)
    )
    result_df = jobs[job_name](spark, **options)
    if result_root:
        Store(spark, result_root).save(job_name, result_df)
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="setwarden", description=setwarden.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(command, parameter)
        command.add_argument(
            "--members-from", metavar="DIR", help="take members from this store"
        )
        command.add_argument(
            "--result", metavar="DIR", help="save the returned rows in this store"
        )
        command.add_argument(
            "--local", metavar="CORES", type=int, help="run on this machine"
        )
        command.add_argument(
            "--conf", metavar="KEY=VALUE", action="append", help="a Spark setting"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        arg_type = int if parameter.annotation == "int" else str
        command.add_argument(flag, required=True, type=arg_type)
    elif default is None:
        command.add_argument(flag)
    else:
        command.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
