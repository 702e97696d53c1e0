"""Command-line interface with one subcommand per query or job. Options come from the function's signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from types import UnionType

from clausegrid.operators.models.calls import Model
from clausegrid.plans.registry import discover_plans
from clausegrid.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clausegrid").setLevel(logging.INFO)
    plan = options.pop("plan")
    result_dir = options.pop("result_dir")
    result_df = plan(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clausegrid", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, plan in discover_plans().items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(plan=plan)
        _, *parameters = inspect.signature(plan).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_argparse_options(parameter.annotation),
            )
        subparser.add_argument(
            "--result-dir",
            help="write the result there as Parquet instead of showing its start",
        )
    return parser


def _argparse_options(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    arg_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )
    if arg_type is bool:
        return {"action": "store_true"}
    if arg_type is datetime:
        return {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    if arg_type is timedelta:
        return {
            "type": lambda seconds: timedelta(seconds=float(seconds)),
            "metavar": "SECONDS",
        }
    if arg_type == Model:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if typing.get_origin(arg_type) in (Sequence, Mapping):
        return {
            "type": _json_file_loader(typing.get_args(arg_type)[0]),
            "metavar": "JSON_FILE",
        }
    return {"type": arg_type}


def _json_file_loader(item_type: type) -> Callable[[str], object]:
    def load(path: str) -> object:
        data = json.loads(Path(path).read_text("utf-8"))
        return (
            [item_type(**fields) for fields in data]
            if dataclasses.is_dataclass(item_type)
            else data
        )

    return load
