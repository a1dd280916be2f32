"""Run a built-in corpus report on a dataset directory and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from netsluice.llm import plans
from netsluice.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a report, building a Spark session if `spark` is not provided."""
    reports = {
        name: function
        for name, function in inspect.getmembers(plans, inspect.isfunction)
        if function.__module__ == plans.__name__ and function is not plans.read
    }
    parser = argparse.ArgumentParser(prog="netsluice.llm", description=__doc__)
    parser.add_argument("report", choices=list(reports))
    parser.add_argument(
        "dataset",
        help="folder with the table documents, and labels or benchmark where needed",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    reports[args.report](spark or build_session(), args.dataset).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
