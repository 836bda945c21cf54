"""Procurement cost analytics on Spark. Without a command, shows the exposure aging summary."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from spendloom.errors import LoadStopped, SpendloomError
from spendloom.plans import (
    books,
    catalog,
    ingestion,
    loading,
    mappings,
    partial,
    preparation,
    publishing,
    refresh,
    stages,
    suggestions,
    tracking,
    views,
)
from spendloom.plans.datasets import Datasets
from spendloom.plans.loaders import LoadOptions
from spendloom.plans.streams import STREAMS, start_stream
from spendloom.schemas import PREPARED_SCHEMAS, RULE_ACTIONS_SCHEMA, TEXT, build_schema
from spendloom.session import build_session
from spendloom.sources.database import Database
from spendloom.sources.exports import EXPORTS, RESERVATIONS
from spendloom.sources.store import TableStore

DEFAULT_JOB = "exposure_aging_summary"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A job that refuses its input ends with a message and status 1."""
    words = list(sys.argv[1:] if argv is None else argv)
    if words and words[0].startswith("--") and words[0] != "--help":
        words.insert(0, "run")
    args = _build_parser().parse_args(words)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except SpendloomError as refusal:
        print(f"error: {refusal}", file=sys.stderr)
        return 1
    return 0


def _land(args: argparse.Namespace) -> None:
    """Turn a folder of raw CSV and XLSX exports into input tables."""
    reservations = replace(RESERVATIONS, newest_only=not args.every_workbook)
    exports = [reservations if export is RESERVATIONS else export for export in EXPORTS]
    inputs = args.raw, args.data, args.lookups
    ingestion.land_exports(build_session(), *inputs, args.strict, exports, args.force)


def _prepare(args: argparse.Namespace) -> None:
    """Clean, transform and prepare the five load-ready tables."""
    preparation.prepare_all_tables(
        build_session(),
        args.data,
        args.output,
        args.now.date(),
        args.last_stage,
        args.strict,
    ).show()


def _load(args: argparse.Namespace) -> None:
    """Upsert one prepared table into the store."""
    options = {"force": args.force, "strict": args.strict, "dry_run": args.dry_run}
    batch = args.data, args.output, args.table, args.now, args.csv
    loading.load_prepared(
        build_session(), *batch, sound_only=args.sound_only, **options
    )


def _refresh(args: argparse.Namespace) -> None:
    """Do the whole weekly run: prepare, load, match rules and audit."""
    options = {"force": args.force, "strict": args.strict, "dry_run": args.dry_run}
    run = args.data, args.output, args.now
    refresh.weekly_refresh(build_session(), *run, retire=args.retire, **options).show()


def _update(args: argparse.Namespace) -> None:
    """Do a partial run for the exports that arrived, and list the rows that it changed."""
    folders = (args.data, args.output)
    options = (args.now, args.force, args.strict, args.retire)
    _save_or_show(
        partial.refresh_exports(build_session(), *folders, args.exports, *options), args
    )


def _sync(args: argparse.Namespace) -> None:
    """Carry the dump of mappings into the store, with users' deletions."""
    dump = Datasets(build_session(), args.data).table(mappings.MAPPINGS)
    if (report := mappings.sync_mappings(dump, args.output, args.force))["refused"]:
        raise LoadStopped(
            "the dump lacks {missing} of {expected} mappings".format(**report)
        )


def _statement(args: argparse.Namespace) -> None:
    """State one month's recognised cost per line and project, from the store alone."""
    month = args.month or views.last_closed_month(args.now.date())
    _save_or_show(views.month_statement(build_session(), args.output, month), args)


def _reopened(args: argparse.Namespace) -> None:
    """Restate, from the store, the closed months that have had late postings since a day."""
    arrivals = Datasets(build_session(), args.data).postings.where(
        f"first_seen > '{args.since}'"
    )
    closed = views.last_closed_month(args.since)
    _save_or_show(views.reopened_months(arrivals, args.output, closed), args)


def _changes(args: argparse.Namespace) -> None:
    """List the postings that each delivery added, dropped or brought back."""
    _save_or_show(tracking.read_posting_changes(build_session(), args.data), args)


def _corrections(args: argparse.Namespace) -> None:
    """Tell which of the dropped postings were deleted, and which got another date or quantity."""
    _save_or_show(
        tracking.classify_posting_corrections(build_session(), args.data), args
    )


def _postings(args: argparse.Namespace) -> None:
    """List the postings as they stood on an earlier day, to retrace a report of that time."""
    _save_or_show(
        tracking.read_postings_as_of(build_session(), args.data, args.on), args
    )


def _reconcile(args: argparse.Namespace) -> None:
    """Make the incremental ledger follow deleted and corrected postings, and list the effects."""
    data = Datasets(build_session(), args.data)
    store = TableStore(build_session(), args.output)
    _save_or_show(books.reconcile(data, store, args.force), args)


def _compact(args: argparse.Namespace) -> None:
    """Fold the amendments and appended parts of the store's tables, to make reads cheaper."""
    refresh.compact_store(build_session(), args.output)


def _verify(args: argparse.Namespace) -> None:
    """Run the after-load checklist on the store."""
    refresh.verify_store(build_session(), args.data, args.output, args.now.date()).show(
        truncate=0
    )


def _rules(args: argparse.Namespace) -> None:
    """Cancel, close or edit pre-mapping rules, or confirm all their matches."""
    schema = build_schema(RULE_ACTIONS_SCHEMA, request_id=TEXT)
    actions = build_session().read.json(args.actions, schema, mode="FAILFAST")
    _save_or_show(
        mappings.apply_rule_actions(actions, args.data, args.output, args.now), args
    )


def _score(args: argparse.Namespace) -> None:
    """Score the exported lines with the store's saved models."""
    _save_or_show(
        suggestions.score_export(build_session(), args.data, args.output), args
    )


def _publish(args: argparse.Namespace) -> None:
    """Upsert the store's prepared tables into a database."""
    spark = build_session()
    properties = json.loads(args.connection.read_text(encoding="utf-8"))
    database = Database(
        spark, properties.pop("url"), properties, key_length=args.key_length
    )
    store = TableStore(spark, args.output).current()
    prepared = {table: store.read(f"prepared/{table}") for table in PREPARED_SCHEMAS}
    options = LoadOptions(args.force, args.strict)
    publishing.publish_tables(database, prepared, args.now, options).show()


def _stream(args: argparse.Namespace) -> None:
    """Keep a result current as files of new rows arrive."""
    folders = args.arrivals, args.data, args.output
    start_stream(
        build_session(), args.name, *folders, args.now, args.every
    ).awaitTermination()


def _sql(args: argparse.Namespace) -> None:
    """Query the stored tables and the two reporting views with Spark SQL."""
    spark = build_session()
    views.open_store(spark, args.output)
    _save_or_show(spark.sql(args.query), args)


def _run(args: argparse.Namespace) -> None:
    """Run any job by name."""
    job = catalog.discover_jobs()[args.job]
    today = args.now.date()
    parameters = inspect.signature(job).parameters
    if args.output and "output_dir" not in parameters:
        raise SpendloomError(
            f"{args.job} neither reads nor writes a store, so leave out --output"
        )
    dates = {"now": args.now, "as_of": today, "snapshot_date": today}
    implied = {**dates, "output_dir": args.output, "force": False}
    options = {name: value for name, value in implied.items() if name in parameters}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise SpendloomError(f"{args.job} has no option {name}")
        options[name] = _parse_option_value(parameters[name].default, text)
    _save_or_show(job(build_session(), args.data, **options), args)


def _status(args: argparse.Namespace) -> None:
    """Show where the store's current tables lie, its reports, and the folders not in use."""
    store = TableStore(build_session(), args.output)
    commit = store.current().commit
    state = {
        name: getattr(commit, name)
        for name in ("number", "tables", "exports", "reports")
    }
    unused = {
        "superseded": store.superseded_folders(),
        "uncommitted": store.uncommitted_folders(),
    }
    print(json.dumps(state | unused, indent=2))


def _list(_args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in catalog.discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_option_value(example: Any, text: str) -> Any:
    """Read an option's value as the type of its default."""
    match example:
        case bool():
            return text.lower() in ("true", "yes", "1")
        case datetime():
            return _moment(text)
        case date():
            return date.fromisoformat(text)
        case int() | float():
            return type(example)(text)
        case tuple():
            return tuple(
                _parse_option_value(example[0], item) for item in text.split(",")
            )
    return text


def _build_parser() -> argparse.ArgumentParser:
    flag = {"action": "store_true"}
    shared = {
        "data": {"required": True, "help": "folder of the input tables"},
        "output": {"required": True, "help": "folder of the table store"},
        "now": {
            "type": _moment,
            "default": datetime.now(UTC),
            "help": "ISO time of the run",
        },
        "force": {**flag, "help": "load even if a guard fails"},
        "strict": {**flag, "help": "stop if any data rule is broken"},
        "dry-run": {**flag, "help": "validate and report, but change nothing"},
        "retire": {
            **flag,
            "help": "retire the transactions of deleted and redated postings",
        },
        "save": {"help": "write the whole result to this new Parquet folder"},
        "rows": {
            "type": int,
            "default": 50,
            "help": "rows to show if the result isn't saved",
        },
    }
    parser = argparse.ArgumentParser(prog="spendloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *options: str) -> Callable:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        subparser.set_defaults(command=action)
        for option in options:
            subparser.add_argument(f"--{option}", **shared[option])
        return subparser.add_argument

    argument = command(_land, "data", "force", "strict")
    argument("--raw", required=True, help="folder of the export files")
    argument(
        "--lookups", help="JSON file of the code lookups; needed for the first delivery"
    )
    argument(
        "--every-workbook",
        **flag,
        help="land all reservation workbooks, for a backfill",
    )

    argument = command(_prepare, "data", "output", "now", "strict")
    argument("--last-stage", choices=stages.STAGES, default=stages.STAGES[-1])

    argument = command(_load, "data", "output", "now", "force", "strict", "dry-run")
    argument("table", choices=PREPARED_SCHEMAS)
    argument(
        "--csv", help="prepared CSV files to load instead of the store's prepared table"
    )
    argument(
        "--sound-only",
        **flag,
        help="load only the rows that the last quarantine let pass",
    )

    loading_options = "data", "output", "now", "force", "strict", "retire"
    command(_refresh, *loading_options, "dry-run")

    argument = command(_update, *loading_options, "save", "rows")
    argument("exports", nargs="+", choices=partial.DEPENDENTS)

    argument = command(_statement, "output", "now", "save", "rows")
    argument("--month", type=_month, help="yyyy-MM; by default the last closed month")

    argument = command(_reopened, "data", "output", "save", "rows")
    argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="the day of the last report",
    )

    argument = command(_postings, "data", "save", "rows")
    argument(
        "--on", type=date.fromisoformat, required=True, help="the day, as yyyy-MM-dd"
    )

    command(_reconcile, "data", "output", "force", "save", "rows")
    command(_changes, "data", "save", "rows")
    command(_corrections, "data", "save", "rows")
    command(_sync, "data", "output", "force")
    command(_compact, "output")
    command(_verify, "data", "output", "now")
    command(_score, "data", "output", "save", "rows")

    argument = command(_rules, "data", "output", "now", "save", "rows")
    argument(
        "actions",
        help="JSON lines: rule_id, rule_action, the new values, and a request_id",
    )

    argument = command(_publish, "output", "now", "force", "strict")
    argument(
        "--key-length",
        type=int,
        default=Database.key_length,
        help="the longest text key",
    )
    argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file: url and JDBC properties",
    )

    argument = command(_stream, "data", "output", "now")
    argument("name", choices=STREAMS)
    argument(
        "--arrivals",
        required=True,
        help="folder with a subfolder of new files per table",
    )
    argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    argument = command(_sql, "output", "save", "rows")
    argument("query")

    argument = command(_run, "data", "now", "save", "rows")
    argument(
        "job",
        nargs="?",
        choices=catalog.discover_jobs(),
        default=DEFAULT_JOB,
        metavar="job",
    )
    argument(
        "--output", help="folder of the table store, for jobs that read or write it"
    )
    argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option",
    )

    command(_status, "output")
    command(_list)
    return parser
