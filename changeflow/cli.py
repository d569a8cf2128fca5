"""Command-line interface: run a deployment stage, or a predefined query on a data directory."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.analytics import dashboard
from changeflow.analytics.quality import gold_audit
from changeflow.deployment import MONITORS, Deployment, SettingsError
from changeflow.plans.gold import repair_gold
from changeflow.queries.catalog import all_queries
from changeflow.session import build_session
from changeflow.sources.partitioned import PartitionedTable

_REPORTS = {
    "activity_over_time": dashboard.activity_over_time,
    "top_wikis": dashboard.top_wikis,
    "bot_vs_human": dashboard.bot_vs_human,
    "all": dashboard.all_reports,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on any failure."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(arguments)
    except SettingsError as error:
        parser.error(str(error))


def _relay(arguments: Namespace) -> None:
    """Publish newly captured feed data to the message log."""
    deployment, spark = _init_deployment(arguments)
    job = deployment.relay_job(spark)
    job.start(deployment.relay_input(spark), arguments.every).awaitTermination()


def _captures(arguments: Namespace) -> None:
    """Parse new raw capture files into a table of events."""
    deployment, spark = _init_deployment(arguments)
    job = deployment.capture_job(spark)
    job.start(deployment.capture_text(spark), arguments.every).awaitTermination()


def _ingest(arguments: Namespace) -> None:
    """Append new messages to silver."""
    deployment, spark = _init_deployment(arguments)
    job = deployment.warehouse(spark).ingest_job()
    job.start(
        deployment.message_log(spark).stream(), arguments.every
    ).awaitTermination()


def _gold(arguments: Namespace) -> None:
    """Update the gold table from silver."""
    deployment, spark = _init_deployment(arguments)
    deployment.warehouse(spark).update_gold()


def _refresh(arguments: Namespace) -> None:
    """Run ingestion and, if it succeeds, update the gold table."""
    deployment, spark = _init_deployment(arguments)
    deployment.warehouse(spark).refresh(deployment.message_log(spark).stream())


def _revalidate(arguments: Namespace) -> None:
    """Refetch expired entity cache entries and show counts by outcome."""
    deployment, spark = _init_deployment(arguments)
    now = datetime.now(UTC)
    max_age = deployment.entities.max_age_seconds
    batch_id = f"revalidation-{now:%Y%m%dT%H%M%S.%f}"
    revalidated_df = deployment.dimension(spark).revalidate(
        F.lit(now), batch_id, max_age
    )
    revalidated_df.groupBy("outcome").count().show()


def _monitor(arguments: Namespace) -> None:
    """Run a monitor on the messages it has not yet processed."""
    deployment, spark = _init_deployment(arguments)
    job = deployment.monitor(spark, arguments.monitor)
    messages_df = deployment.monitor_input(spark, arguments.monitor)
    job.start(messages_df, arguments.every).awaitTermination()


def _report(arguments: Namespace) -> None:
    """Build a dashboard report from the gold table, or output a monitor's stored results."""
    deployment, spark = _init_deployment(arguments)
    if arguments.report in MONITORS:
        report_df = deployment.monitor(spark, arguments.report).read()
    else:
        report_df = _REPORTS[arguments.report](deployment.warehouse(spark).gold.read())
    _write_or_show(report_df, arguments)


def _audit(arguments: Namespace) -> None:
    """Reconcile the gold table against counts recomputed from silver, by date."""
    deployment, spark = _init_deployment(arguments)
    warehouse = deployment.warehouse(spark)
    audit_df = gold_audit(
        warehouse.gold.read(), warehouse.silver.read(), warehouse.windows
    )
    _write_or_show(audit_df.orderBy("window_date", ascending=False), arguments)


def _repair(arguments: Namespace) -> None:
    """Recompute the gold partitions that do not match silver, and print their dates."""
    deployment, spark = _init_deployment(arguments)
    warehouse = deployment.warehouse(spark)
    if not isinstance(warehouse.gold, PartitionedTable):
        raise SettingsError(
            "only gold that is a folder and not incremental is repaired by day"
        )
    for date in repair_gold(warehouse.gold, warehouse.silver.read(), warehouse.windows):
        print(date)


def _query(arguments: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(
        all_queries()[arguments.name](build_session(), arguments.data_dir), arguments
    )


def _list(_: Namespace) -> None:
    """List the predefined queries."""
    for module, queries in groupby(all_queries().values(), key=inspect.getmodule):
        print(f"\n{inspect.getdoc(module)}")
        for query in queries:
            print(f"  {query.__name__:28}{inspect.getdoc(query)}")


def _init_deployment(arguments: Namespace) -> tuple[Deployment, SparkSession]:
    deployment = Deployment.from_file(arguments.settings)
    return deployment, build_session(deployment.spark)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "settings": {"help": "the deployment's TOML file"},
        "monitor": {"choices": MONITORS},
        "report": {"choices": [*_REPORTS, *MONITORS]},
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "as shown by list",
        },
        "data_dir": {"help": "the folder of input tables"},
        "--every": {"help": 'keep running at an interval such as "30 seconds"'},
        "--output": {"help": "write the whole result as Parquet to this new folder"},
        "--rows": {
            "type": int,
            "default": 20,
            "help": "how many rows to show otherwise",
        },
    }
    parser = ArgumentParser(prog="changeflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, arguments in [
        ("relay", _relay, ["settings", "--every"]),
        ("captures", _captures, ["settings", "--every"]),
        ("ingest", _ingest, ["settings", "--every"]),
        ("gold", _gold, ["settings"]),
        ("refresh", _refresh, ["settings"]),
        ("revalidate", _revalidate, ["settings"]),
        ("monitor", _monitor, ["settings", "monitor", "--every"]),
        ("report", _report, ["settings", "report", "--output", "--rows"]),
        ("audit", _audit, ["settings", "--output", "--rows"]),
        ("repair", _repair, ["settings"]),
        ("query", _query, ["name", "data_dir", "--output", "--rows"]),
        ("list", _list, []),
    ]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
