"""Run a corpus operator from the command line: ``python -m tallyfit.llm --help``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit import cli
from tallyfit.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected query."""
    queries_by_name = cli.get_module_queries(queries)
    commands = {
        name.replace("_", "-"): _make_command(query)
        for name, query in queries_by_name.items()
    }
    cli.run_command(**vars(cli.build_parser("tallyfit.llm", commands).parse_args(argv)))


def _make_command(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
        return cli.query_result(spark, query, data_dir, output)

    run.__doc__ = query.__doc__
    return run


if __name__ == "__main__":
    main()
