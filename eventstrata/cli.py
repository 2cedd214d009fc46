"""Keep a lake of events current, or run a query. A failed job ends with a non-zero exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from eventstrata.installation import (
    OPTIONAL_SETTINGS,
    PATH_SETTINGS,
    Site,
    read_settings,
)
from eventstrata.jobs import consistency, medallion, removal, repair
from eventstrata.operators.compaction import compact
from eventstrata.plans.catalogue import discover_queries
from eventstrata.runtime import temporary_data
from eventstrata.session import build_session
from eventstrata.sources.events import EventFormat, parse_lines, stream_lines
from eventstrata.sources.inference import infer_event_schema
from eventstrata.streaming.layers import medallion_stream

Options = argparse.Namespace


def _run(site: Site, options: Options) -> None:
    """Ingest the event files and update every layer."""
    form = site.event_format()
    if options.infer_schema:
        schema = infer_event_schema(site.spark, site.raw_events)
        form = EventFormat(schema, site.zone, quoted_numbers=True)
    paths = (site.raw_events, site.users, site.output, site.quarantine)
    medallion.run(
        site.spark,
        *paths,
        form=form,
        users_schema=site.users_schema(),
        metrics=site.metrics,
        max_corrupt_share=options.max_corrupt_share,
    )


def _follow(site: Site, options: Options) -> None:
    """Update every layer from just the event files that no earlier `follow` has read."""
    lake = site.lake()
    records = parse_lines(
        stream_lines(site.spark, site.raw_events), site.event_format()
    )
    checkpoint = f"{lake.root}/checkpoint"
    job = medallion_stream(
        records, site.load_users, lake, site.rejects(), checkpoint, site.zone
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.drain()


def _backfill(site: Site, options: Options) -> None:
    """Rebuild silver and gold from bronze for a range of days."""
    repair.backfill(site.lake(), site.load_users(), options.first, options.last)


def _reenrich(site: Site, _: Options) -> None:
    """Carry a corrected users file into silver and gold, on the days that it changes."""
    lake = site.lake()
    repair.reenrich(lake.silver, site.load_users(), lake.publish)


def _replay(site: Site, _: Options) -> None:
    """Win back quarantined records whose amount was sent in quotes."""
    lake, form = site.lake(), site.event_format()
    dates = repair.replay_quarantine(site.rejects(), lake, form=form)
    lake.promote(dates, site.load_users())


def _repair(site: Site, _: Options) -> None:
    """Rebuild the days on which silver or gold no longer follow from bronze, and list them."""
    repaired = consistency.repair_layers(site.lake(), site.load_users())
    for row in sorted(repaired.collect()):
        print(*(f"{name}={value}" for name, value in row.asDict().items()))


def _expire(site: Site, options: Options) -> None:
    """Delete the events before a day, keep their gold, and refuse late events of those days."""
    removal.expire(site.lake(), options.first_kept)


def _sweep(site: Site, _: Options) -> None:
    """Remove the copies that events left behind when they moved to another day."""
    removal.remove_stale_duplicates(site.lake())


def _erase(site: Site, options: Options) -> None:
    """Remove all events of some users from the quarantine and every layer."""
    user_ids = (
        site.spark.read.text(options.user_ids).toDF("user_id").filter("user_id <> ''")
    )
    removal.erase_users(site.lake(), site.rejects(), user_ids)


def _compact(site: Site, _: Options) -> None:
    """Merge the small files of quarantine, bronze and silver."""
    lake = site.lake()
    for table in (site.rejects(), lake.bronze, lake.silver):
        compact(table)


def _list(_: Options) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _query(options: Options) -> None:
    """Run a ready-made query on a dataset folder."""
    result = discover_queries()[options.name](_create_session(options), options.dataset)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _create_session(options: Options) -> SparkSession:
    return build_session(local_cores=options.local)


def _load_deployment_settings(options: Options) -> dict[str, Any]:
    settings = read_settings(options.config) if options.config else {}
    settings |= {
        name: value
        for name in (*PATH_SETTINGS, *OPTIONAL_SETTINGS)
        if (value := getattr(options, name))
    }
    if missing := [name for name in PATH_SETTINGS if name not in settings]:
        raise ValueError(f"no path is given for {', '.join(missing)}")
    return settings


def _build_parser() -> argparse.ArgumentParser:
    with_spark = argparse.ArgumentParser(add_help=False)
    with_spark.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    with_site = argparse.ArgumentParser(add_help=False, parents=[with_spark])
    with_site.add_argument(
        "--config", metavar="FILE", help="a YAML file of settings and metrics"
    )
    for name, content in PATH_SETTINGS.items():
        with_site.add_argument(
            f"--{name.replace('_', '-')}", metavar="PATH", help=content
        )
    for name, meaning in OPTIONAL_SETTINGS.items():
        with_site.add_argument(f"--{name.replace('_', '-')}", help=meaning)

    parser = argparse.ArgumentParser(prog="eventstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("_")
        purpose = action.__doc__
        arguments = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        arguments.set_defaults(action=action, needs_site=with_site in parents)
        return arguments

    run = command(_run, with_site)
    run.add_argument(
        "--infer-schema", action="store_true", help="keep every field found"
    )
    run.add_argument(
        "--max-corrupt-share",
        type=float,
        default=1.0,
        metavar="SHARE",
        help="change no layer and fail if more than this share of the records is corrupt",
    )
    follow = command(_follow, with_site)
    follow.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "5 minutes"'
    )
    backfill = command(_backfill, with_site)
    backfill.add_argument(
        "first", type=date.fromisoformat, help="the first day, as yyyy-mm-dd"
    )
    backfill.add_argument(
        "last", type=date.fromisoformat, help="the last day, included"
    )
    expire = command(_expire, with_site)
    expire.add_argument(
        "first_kept", type=date.fromisoformat, help="the first day that stays"
    )
    for action in (_reenrich, _replay, _repair, _sweep, _compact):
        command(action, with_site)
    command(_erase, with_site).add_argument(
        "user_ids", help="a text file with one id per line"
    )
    command(_list)
    query = command(_query, with_spark)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `list`"
    )
    query.add_argument("dataset", help="the folder of input tables")
    query.add_argument(
        "--save", metavar="PATH", help="store the whole result in this new folder"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Do what the command line says."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventstrata").setLevel(logging.INFO)
    if not options.needs_site:
        options.action(options)
        return
    try:
        settings = _load_deployment_settings(options)
    except ValueError as error:
        parser.error(str(error))
    site = Site(_create_session(options), **settings)
    with temporary_data(site.spark):
        options.action(site, options)
