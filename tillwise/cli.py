"""Command-line interface: ``python -m tillwise <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tillwise.analysis import Method
from tillwise.clustering.kmeans import KMeansSettings
from tillwise.ingest.warehouse import Warehouse
from tillwise.jobs.segmentation import segment_files
from tillwise.jobs.warehouse import load_and_report
from tillwise.plans.catalog import named_queries
from tillwise.rfm.rules import RULES
from tillwise.session import build_session
from tillwise.sources.exports import export_parquet

# Query parameters that are built from multiple CLI options.
_OPTION_GROUPS = {
    "method": ("rule", "ks", "seed", "starts"),
    "kmeans": ("seed", "starts"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Customer segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    segment = add_command("segment", _run_segment)
    segment.add_argument("input", help="folder with the three CSV exports")
    segment.add_argument(
        "output", help="folder for exports, reports and dashboard data"
    )
    segment.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    _add_method_options(segment)

    warehouse = add_command("warehouse", _run_warehouse)
    warehouse.add_argument("input", help="folder with the three CSV exports")
    warehouse.add_argument("location", help="folder for the tables and reports")
    warehouse.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    warehouse.add_argument(
        "--database", help="also declare the tables in this Spark SQL database"
    )
    warehouse.add_argument(
        "--rule", choices=RULES, default="tile", help="default: tile"
    )
    warehouse.add_argument(
        "--recent-is-best",
        action="store_const",
        dest="rule",
        const="corrected-tile",
        help="the same as --rule corrected-tile",
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument("folder", help="folder with the Parquet tables")
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="default: the query's own"
    )
    query.add_argument(
        "--workspace", help="folder for what it stores; required if it does"
    )
    query.add_argument("--output", help="write the result as Parquet under this folder")
    _add_method_options(query)

    add_command("list", _list_queries)
    return parser


def _add_method_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rule", choices=RULES, help="how buyers are scored")
    parser.add_argument(
        "--ks", type=int, nargs="+", help="numbers of clusters; default: 2 to 7"
    )
    parser.add_argument(
        "--seed", type=int, help="seed of the K-Means starts; default: 42"
    )
    parser.add_argument(
        "--starts", type=int, help="K-Means starts for each k; default: 10"
    )


def _get_provided_options(options: argparse.Namespace, *names: str) -> dict:
    """Return the named options that were set, resolving ``rule`` to its scoring rule."""
    provided = {
        name: value for name in names if (value := getattr(options, name)) is not None
    }
    return {
        name: RULES[value] if name == "rule" else value
        for name, value in provided.items()
    }


def _method(options: argparse.Namespace) -> Method:
    kmeans = KMeansSettings(**_get_provided_options(options, *_OPTION_GROUPS["kmeans"]))
    return Method(**_get_provided_options(options, "rule", "ks"), kmeans=kmeans)


def _run_segment(options: argparse.Namespace) -> None:
    """Score, cluster and label customers from CSV exports."""
    segment_files(
        build_session(), options.input, options.output, options.as_of, _method(options)
    )


def _run_warehouse(options: argparse.Namespace) -> None:
    """Load CSV exports into typed tables and store seven reports."""
    spark, rule = build_session(), RULES[options.rule]
    totals_df = load_and_report(
        spark, options.input, options.location, options.as_of, rule
    )
    if options.database:
        Warehouse(spark, options.location).declare(options.database)
    totals_df.show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query and show its first rows."""
    query = named_queries()[options.name]
    parameters = inspect.signature(query).parameters
    method = _method(options)
    provided = _get_provided_options(
        options, "as_of", "workspace", *_OPTION_GROUPS["method"]
    )
    supported = {
        option for name in parameters for option in _OPTION_GROUPS.get(name, [name])
    }
    if unsupported := provided.keys() - supported:
        raise SystemExit(
            f"{options.name} takes no --{min(unsupported).replace('_', '-')}"
        )
    if "workspace" in parameters and not options.workspace:
        raise SystemExit(f"{options.name} stores results, so it needs a --workspace")
    provided |= {"method": method, "kmeans": method.kmeans}
    query_kwargs = {
        name: value for name, value in provided.items() if name in parameters
    }
    result_df = query(build_session(), options.folder, **query_kwargs)
    if options.output:
        result_df = export_parquet(result_df, options.output, options.name)
    result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
