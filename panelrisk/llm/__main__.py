"""Run one corpus job on a folder of Parquet tables and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from panelrisk.llm import jobs
from panelrisk.session import build_session

JOBS = (
    jobs.nearest_embeddings,
    jobs.personal_data_report,
    jobs.domain_mixing_rates,
    jobs.benchmark_leaks,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.simhash_groups,
)

# Jobs that need arguments besides the input tables. Each extra parameter becomes a CLI option.
JOBS_WITH_OPTIONS = (jobs.url_verdicts, jobs.secret_report, jobs.document_lengths)

_OPTION_HELP = {
    "block_list": "text files with one domain or page on each line",
    "findings": "Parquet table of value, path, before, after and label (1 for a secret)",
    "separator": "the token id that ends a document",
    "token_bytes": "bytes per token id (default: 2)",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelrisk.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, *JOBS_WITH_OPTIONS):
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("data_dir", help="folder of the input")
        subparser.add_argument("result", help="new folder for the result, as Parquet")
        for name, param in list(inspect.signature(job).parameters.items())[2:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=param.annotation,
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                help=_OPTION_HELP[name],
            )
        subparser.set_defaults(job=job)
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result")
    job(build_session(), **args).write.parquet(result_dir)


if __name__ == "__main__":
    main()
