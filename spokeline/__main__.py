"""Command-line entry point: ``python -m spokeline --system TAG --config config.json``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from spokeline.functions.sql import exprs
from spokeline.jobs.configured import JobConfig, run_job
from spokeline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="spokeline",
        description="Collect and enrich the new ride history of one system.",
    )
    parser.add_argument(
        "--system", required=True, metavar="TAG", help="the system to collect"
    )
    parser.add_argument(
        "--config", metavar="FILE", help="JSON configuration; see the README"
    )
    args = parser.parse_args(argv)
    try:
        config = JobConfig.load(args.config) if args.config else JobConfig()
        run_report = run_job(build_session(), args.system, config)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))
    summary = run_report.groupBy("status").agg(
        *exprs("count(*) AS n_urls", "sum(n_rows) AS n_rows")
    )
    summary.orderBy("status").show(truncate=False)


if __name__ == "__main__":
    main()
