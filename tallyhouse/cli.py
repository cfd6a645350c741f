"""Command-line interface for ``python -m tallyhouse`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from tallyhouse.catalog import discover_queries
from tallyhouse.feeds import FEEDS, InputError
from tallyhouse.operators.summaries import preview_flagged_orders
from tallyhouse.options import OptionError, RunOptions
from tallyhouse.plans import inspection
from tallyhouse.plans.outputs import MissingOutputs, RunFolder
from tallyhouse.plans.run import reconcile
from tallyhouse.session import get_session
from tallyhouse.sources.inputs import FORMATS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a user error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(args)
    except (FileExistsError, InputError, MissingOutputs, OptionError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="reconcile three feeds and save the outputs"
    )
    run_parser.set_defaults(action=_handle_run)
    for feed in FEEDS:
        run_parser.add_argument(
            f"--{feed.kind}", required=True, help="a file, a folder or a glob"
        )
    run_parser.add_argument(
        "--format", choices=FORMATS, help="needed if the paths have no extension"
    )
    run_parser.add_argument(
        "--outdir", default="outputs", help="where the three outputs go"
    )
    run_parser.add_argument(
        "--date-from", metavar="DATE", help="first order, YYYY-MM-DD [HH:MM[:SS]]"
    )
    run_parser.add_argument(
        "--date-to", metavar="DATE", help="latest order; a bare date means 00:00"
    )
    run_parser.add_argument(
        "--offhours", metavar="HH:MM-HH:MM", help="flag orders in this daily span"
    )
    run_parser.add_argument(
        "--weekend", action="store_true", help="flag Saturday and Sunday orders"
    )

    inspect_parser = subparsers.add_parser(
        "inspect", help="preview and profile the outputs of a run"
    )
    inspect_parser.set_defaults(action=_handle_inspect)
    inspect_parser.add_argument(
        "--outdir", default="outputs", help="the folder of a finished run"
    )

    subparsers.add_parser("list", help="name the ready-made queries").set_defaults(
        action=_handle_list
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_parser.set_defaults(action=_handle_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--save", metavar="PATH", help="write the rows as a new Parquet table"
    )
    return parser


def _handle_run(chosen: argparse.Namespace) -> None:
    options = RunOptions(
        chosen.date_from, chosen.date_to, chosen.offhours, chosen.weekend
    )
    input_paths = (getattr(chosen, feed.kind) for feed in FEEDS)
    reconcile(get_session(), *input_paths, chosen.outdir, options, chosen.format)


def _handle_inspect(chosen: argparse.Namespace) -> None:
    run_folder = RunFolder(get_session(), chosen.outdir)
    profile = inspection.profile_summary(run_folder)
    sections = {
        "Earliest days": profile.preview,
        "First flagged orders": preview_flagged_orders(run_folder.flagged_orders()),
        "Daily statistics": profile.statistics,
        "Flag totals": inspection.count_saved_flags(run_folder),
    }
    for title, df in sections.items():
        print(title)
        df.show(truncate=False)


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _handle_query(chosen: argparse.Namespace) -> None:
    result_df = discover_queries()[chosen.name](get_session(), chosen.folder)
    if chosen.save:
        result_df.write.parquet(chosen.save)
    else:
        result_df.show()
