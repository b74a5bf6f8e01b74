"""The command line: list the queries and jobs, or run one."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from spendline.catalog import Query, all_queries
from spendline.session import build_session
from spendline.sources.store import write_table

# Value parsers keyed by type annotation. "none" sets an optional parameter to None.
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: lambda text: Decimal(str(float(text))),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int | None: lambda text: None if text == "none" else int(text),
    datetime
    | None: lambda text: None if text == "none" else datetime.fromisoformat(text),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="name every query and job with its purpose and parameters"
    )
    run = subparsers.add_parser(
        "run", help="run one query or job and show its first rows"
    )
    run.add_argument("name", help="the query or job")
    run.add_argument("folder", help="the folder of input tables")
    run.add_argument(
        "--target", help="the folder for a job's tables or a query's result"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as listed",
    )
    run.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to show"
    )
    return parser


def _get_cli_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return the optional parameters that can be set from the command line."""
    return {
        name: parameter
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _PARAMETER_PARSERS
    }


def _parse_parameters(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    cli_parameters = _get_cli_parameters(query)
    values = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in cli_parameters:
            raise ValueError(f"{query.__name__} has no parameter {name!r}")
        values[name] = _PARAMETER_PARSERS[cli_parameters[name].annotation](text)
    return values


def _describe(query: Query) -> str:
    summary = inspect.getdoc(query).splitlines()[0]
    defaults = [
        f"[{name}={parameter.default}]"
        for name, parameter in _get_cli_parameters(query).items()
    ]
    return " ".join([f"{query.__name__:31}", summary, *defaults])


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    queries = all_queries()
    if args.command == "list":
        print(*(_describe(queries[name]) for name in sorted(queries)), sep="\n")
        return
    if args.name not in queries:
        parser.error(f"there is no query or job {args.name!r}; see 'spendline list'")
    query = queries[args.name]
    try:
        parameters = _parse_parameters(query, args.set)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.master)
    if "target" in inspect.signature(query).parameters:
        result = query(spark, args.folder, args.target, **parameters)
    else:
        result = query(spark, args.folder, **parameters)
        if args.target:
            result = write_table(result, f"{args.target}/{args.name}")
    result.show(args.show, truncate=40)
