"""Run a corpus job on a data folder and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quartermill.llm.queries import JOBS
from quartermill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="quartermill.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs[arguments.job](spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
