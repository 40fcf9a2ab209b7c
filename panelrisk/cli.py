"""Relate county air quality to changes in mortality."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from panelrisk.defaults import COPD, NUM_FOLDS
from panelrisk.operators.forest import LARGE_FOREST, SMALL_FOREST
from panelrisk.operators.study import StudySettings
from panelrisk.operators.tuning import curve_sizes, build_param_grid
from panelrisk.plans import (
    audits,
    evaluation,
    experiments,
    exploration,
    landing,
    loads,
    preparation,
    preprocessing,
    run_log,
    saved_forests,
    studies,
)
from panelrisk.session import build_session
from panelrisk.sources.csv_files import scan_csv
from panelrisk.streaming import air, labels, monitors

JOB_MODULES = (
    preprocessing,
    landing,
    loads,
    audits,
    exploration,
    preparation,
    studies,
    experiments,
    run_log,
    saved_forests,
    evaluation,
    air,
    labels,
    monitors,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _preprocess(args: argparse.Namespace) -> None:
    """Convert the source files into the series, air-quality and labelled panel files."""
    preprocessing.preprocess(
        build_session(), args.mortality, args.air, args.out_dir, args.cause
    )


def _merge(args: argparse.Namespace) -> None:
    """Build the panel from existing series and air-quality files."""
    preprocessing.merge_exports(build_session(), args.out_dir)


def _analyse(args: argparse.Namespace) -> None:
    """Fit a random forest to a labelled panel; write its feature ranking, ROC curve and report."""
    settings = StudySettings(
        grid=(
            [LARGE_FOREST]
            if args.direct
            else build_param_grid(SMALL_FOREST, **args.grid)
        ),
        folds=None if args.direct else args.folds,
        rebalanced=not args.unbalanced,
        categorical=args.categorical,
        curve_sizes=(
            partial(curve_sizes, steps=args.curve_steps) if args.curve_steps else None
        ),
    )
    output_dirs = (args.ranking_dir, args.roc_dir, args.report_dir)
    studies.analyse(build_session(), args.panel, *output_dirs, args.lines_dir, settings)


def _intake(args: argparse.Namespace) -> None:
    """Load per-state CSV files into typed and quarantine tables, and count rows by status."""
    records_df = landing.intake_mortality(build_session(), args.mortality, args.out_dir)
    records_df.groupBy("status").count().show()


def _infer(args: argparse.Namespace) -> None:
    """Ingest a CSV file or folder with an inferred schema, and describe its columns."""
    columns_df = landing.load_inferred(build_session(), args.path, args.out_dir)
    columns_df.show(1_000, truncate=False)


def _land(args: argparse.Namespace) -> None:
    """Convert the source files into the Parquet tables that the jobs read."""
    landing.land_deliveries(
        build_session(), args.mortality, args.air, args.data_dir, args.panel
    )


def _run(args: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables."""
    job = get_jobs()[args.job]
    options = args.options | ({"out_dir": args.out_dir} if args.out_dir else {})
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown := [name for name in options if name not in valid_options]:
        raise SystemExit(
            f"{args.job} does not take {unknown}; its options are {valid_options}"
        )
    result_df = job(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _show(args: argparse.Namespace) -> None:
    """Print the inferred schema and the first rows of a CSV file or folder."""
    df = scan_csv(build_session(), args.path)
    df.printSchema()
    df.show()


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    preprocess = add_command("preprocess", _preprocess)
    preprocess.add_argument("mortality", help="folder of per-state *.CSV files")
    preprocess.add_argument("air", help="air-quality CSV file")
    preprocess.add_argument(
        "out_dir", help="output folder; run again with it to resume"
    )
    preprocess.add_argument(
        "--cause", default=COPD, help="cause of death (default: %(default)s)"
    )

    add_command("merge", _merge).add_argument(
        "out_dir", help="output folder of 'preprocess'"
    )

    analyse = add_command("analyse", _analyse)
    analyse.add_argument(
        "panel", help="labelled CSV file, or the panel folder of 'preprocess'"
    )
    for output in ("ranking_dir", "roc_dir", "report_dir"):
        analyse.add_argument(output, help="new output folder")
    analyse.add_argument(
        "--lines-dir", help="new folder for the valid and the rejected lines"
    )
    analyse.add_argument(
        "--folds", type=int, default=NUM_FOLDS, help="default: %(default)s"
    )
    fit_group = analyse.add_mutually_exclusive_group()
    fit_group.add_argument(
        "--grid", type=json.loads, default={}, help='like {"max_bins": [2, 32]}'
    )
    fit_group.add_argument(
        "--direct", action="store_true", help="one large forest and no folds"
    )
    analyse.add_argument(
        "--curve-steps", type=int, help="add a learning curve of this many fits"
    )
    analyse.add_argument(
        "--unbalanced", action="store_true", help="use each training row once"
    )
    analyse.add_argument(
        "--categorical", action="store_true", help="index two-valued features"
    )

    intake = add_command("intake", _intake)
    intake.add_argument("mortality", help="folder of per-state *.CSV files")
    intake.add_argument("out_dir", help="output folder")

    infer = add_command("infer", _infer)
    infer.add_argument("path", help="CSV file or folder, with a header")
    infer.add_argument("out_dir", help="output folder")

    land = add_command("land", _land)
    land.add_argument("mortality", help="folder of per-state *.CSV files")
    land.add_argument("air", help="air-quality CSV file")
    land.add_argument("data_dir", help="folder for the tables")
    land.add_argument(
        "--panel", help="labelled CSV file or folder, to be landed as panel_lines"
    )

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name listed by 'jobs'"
    )
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument("--out-dir", help="folder for the job's own files and tables")
    run.add_argument(
        "--options", type=json.loads, default={}, help='like {"causes": ["Asthma"]}'
    )
    run.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )

    add_command("show", _show).add_argument(
        "path", help="CSV file or folder, with a header"
    )
    add_command("jobs", _jobs)
    return parser
