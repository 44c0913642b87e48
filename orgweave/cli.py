"""The command line: build a master from CSV files, or run any named job on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from orgweave.catalog import get_all_jobs
from orgweave.functions.us_rules import build_us_rules
from orgweave.model import MATCH_THRESHOLD
from orgweave.operators.first_pairs import keep_longer, keep_second
from orgweave.plans.building.master import BuildPaths, build_master
from orgweave.runtime import start_session
from orgweave.sources.files import FORMATS, write_records
from orgweave.sources.source_files import SourceFiles
from orgweave.sources.tables import Tables

MERGE_POLICIES = {"second": keep_second, "longer": keep_longer}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job_fn in get_all_jobs().items():
        print(f"{name:30}{job_fn.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job_fn = get_all_jobs()[options.job]
    if options.folder:
        if "folder" not in inspect.signature(job_fn).parameters:
            raise SystemExit(f"{options.job} stores nothing, so it takes no --folder.")
        job_fn = partial(job_fn, folder=options.folder)
    result_df = job_fn(start_session(f"orgweave {options.job}"), options.tables)
    if options.output:
        write_records(result_df, options.output, options.format)
    else:
        result_df.show(truncate=40)


def _build(options: argparse.Namespace) -> None:
    spark = start_session("orgweave build")
    rules = Tables(spark, options.rules).rules() if options.rules else build_us_rules()
    paths = BuildPaths(options.stage, options.batches, options.master)
    sources = SourceFiles(options.sources, options.multi_line)
    master_df = build_master(
        spark, sources, rules, paths, MERGE_POLICIES[options.keep], options.threshold
    )
    print(f"Wrote {master_df.count()} master rows to {paths.master}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orgweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "tables", help="the folder that holds the input tables as <name>.parquet"
    )
    run_parser.add_argument(
        "--folder",
        help="where a job keeps what it stores; name the same folder again to resume",
    )
    run_parser.add_argument(
        "--output",
        help="the folder to replace with the result; without it, a few rows are shown",
    )
    run_parser.add_argument("--format", choices=FORMATS, default="parquet")

    build_parser = subparsers.add_parser(
        "build", help="build a master from one CSV file or folder per source"
    )
    build_parser.set_defaults(command=_build)
    build_parser.add_argument(
        "sources", nargs="+", help="header CSV with name, address, city and zip"
    )
    build_parser.add_argument(
        "--stage", required=True, help="the folder to replace with the cleaned records"
    )
    build_parser.add_argument(
        "--batches", required=True, help="the folder to replace with the four batches"
    )
    build_parser.add_argument(
        "--master", required=True, help="the folder to replace with the master"
    )
    build_parser.add_argument(
        "--rules",
        help="a folder with the two rule tables; by default the built-in US rules apply",
    )
    build_parser.add_argument(
        "--multi-line", action="store_true", help="quoted values may hold line breaks"
    )
    build_parser.add_argument(
        "--keep",
        choices=MERGE_POLICIES,
        default="second",
        help="which of two similar names survives",
    )
    build_parser.add_argument(
        "--threshold",
        type=int,
        default=MATCH_THRESHOLD,
        help="the score from which names are similar",
    )
    return parser
