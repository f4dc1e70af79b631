"""Load monthly emergency-care releases into a store, and report on them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from care_trends.jobs import load, repair, report
from care_trends.operators.series import filter_by_org_code
from care_trends.plans.catalog import named_queries
from care_trends.session import build_session
from care_trends.sources.release_folder import ReleaseFolder, write_release_files
from care_trends.sources.releases import FIRST_RELEASE, Release
from care_trends.sources.store import Store
from care_trends.sources.tables import TableReader
from care_trends.storage import Folder
from care_trends.streaming.alerts import alert_on_record_waits
from care_trends.streaming.boards import maintain_leaderboards
from care_trends.streaming.ingest import ingest_landed_files
from care_trends.streaming.requests import serve_requests
from care_trends.streaming.runner import FileStreamSource
from care_trends.streaming.totals import maintain_period_totals


class JobFailedError(Exception):
    """Raised when a job fails and requires user action."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("care_trends").setLevel(logging.INFO)
    try:
        args.command(args)
    except (JobFailedError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _load(args: argparse.Namespace) -> None:
    """Load the CSV releases that are due, and export the code list."""
    store, source = _open_store_and_releases(args)
    if not args.strict:
        code_list = load.load_due_releases(store, source, args.run_date, args.start)
        print(f"code list: {code_list.location.path}")
        return
    outcomes = load.load_until_malformed(store, source, args.run_date, args.start)
    if failed := outcomes.filter("outcome = 'failed'").first():
        month = failed.release_month
        line_no = failed.first_bad_line
        raise JobFailedError(f"release {month} is malformed at line {line_no}")


def _report(args: argparse.Namespace) -> None:
    """Save both top-five trends, and both trends of one organisation if a code is given."""
    store = _open_store(args)
    if (
        args.org_code is not None
        and filter_by_org_code(store.organisation, args.org_code).isEmpty()
    ):
        location = load.export_code_list(store).location
        raise JobFailedError(
            f"unknown code {args.org_code!r}; see the list in {location.path}"
        )
    _show(report.save_trend_reports(store, args.org_code))


def _watch(args: argparse.Namespace) -> None:
    """Ingest CSV files from a landing folder as they arrive, and warn about other files."""
    store = _open_store(args)
    source = FileStreamSource(
        _require_existing_folder(store.spark, args.landing), args.every
    )
    ingest_landed_files(source, store, store.folder / "landing_stream")


def _revise(args: argparse.Namespace) -> None:
    """Upsert the latest published figures into the store."""
    store, source = _open_store_and_releases(args)
    due_releases = _register_new_codes(store, source, args)
    _show(
        repair.apply_revisions(store, source, due_releases).groupBy("outcome").count()
    )


def _reload(args: argparse.Namespace) -> None:
    """Overwrite a range of periods with data from the current releases."""
    store, source = _open_store_and_releases(args)
    due_releases = _register_new_codes(store, source, args)
    repair.reload_periods(
        store, source, due_releases, f"{args.first:%Y-%m}", f"{args.last:%Y-%m}"
    )


def _mirror(args: argparse.Namespace) -> None:
    """Export the archived releases that are due to a new release folder as CSV files."""
    archive = _open_tables(args).archive
    folder = Folder(build_session(), args.releases)
    write_release_files(archive.lines, archive.due(args.run_date, args.start), folder)


def _stream(args: argparse.Namespace) -> None:
    """Update totals, leaderboards, alerts or request results from a stream of Parquet files."""
    tables = _open_tables(args)
    source = FileStreamSource(
        _require_existing_folder(tables.spark, args.feed), args.every
    )
    work_dir = Folder(tables.spark, args.work)

    def get_usable_versions() -> DataFrame:
        return tables.archive.usable_versions()

    match args.job:
        case "totals":
            _show(maintain_period_totals(source, get_usable_versions, work_dir))
        case "boards":
            _show(maintain_leaderboards(source, tables.organisation, work_dir))
        case "alerts":
            _show(alert_on_record_waits(source, work_dir))
        case "answers":
            _show(serve_requests(source, tables.monthly, tables.organisation, work_dir))


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    query = named_queries()[args.name]
    parameters = _parse_parameters(query, args.set)
    tables = _open_tables(args)
    result = query(tables.spark, tables.data_dir, **parameters)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def _queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    store_opts = argparse.ArgumentParser(add_help=False)
    store_opts.add_argument(
        "--database", required=True, help="created if it doesn't exist"
    )
    store_opts.add_argument(
        "--location", help="its folder; by default in Spark's warehouse"
    )

    release_opts = argparse.ArgumentParser(add_help=False)
    release_opts.add_argument(
        "--releases", required=True, help="folder of <yyyy>/<MM>/*.csv releases"
    )
    release_opts.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    release_opts.add_argument(
        "--start", type=year_month, default=FIRST_RELEASE, help="YYYY-MM"
    )

    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument("--data", required=True, help="folder of <table>.parquet")

    poll_opts = argparse.ArgumentParser(add_help=False)
    poll_opts.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep looking for new files"
    )

    parser = argparse.ArgumentParser(prog="care_trends", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("load", _load, store_opts, release_opts).add_argument(
        "--strict",
        action="store_true",
        help="stop at a malformed line, not set it aside",
    )
    add_command("report", _report, store_opts).add_argument("--org-code")
    add_command("watch", _watch, store_opts, poll_opts).add_argument(
        "--landing", required=True
    )
    add_command("revise", _revise, store_opts, release_opts)
    reload_parser = add_command("reload", _reload, store_opts, release_opts)
    reload_parser.add_argument(
        "--first", type=year_month, required=True, help="YYYY-MM"
    )
    reload_parser.add_argument(
        "--last", type=year_month, required=True, help="YYYY-MM, included"
    )
    add_command("mirror", _mirror, data_opts, release_opts)
    stream_parser = add_command("stream", _stream, data_opts, poll_opts)
    stream_parser.add_argument("job", choices=["totals", "boards", "alerts", "answers"])
    stream_parser.add_argument(
        "--feed", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--work", required=True, help="folder for the progress and the results"
    )
    query_parser = add_command("query", _query, data_opts)
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    add_command("queries", _queries)
    return parser


def year_month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def _parse_parameters(query, assignments: Sequence[str]) -> dict[str, object]:
    """Convert each ``name=value`` to the type of that parameter's default."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    converters = {int: int, date: date.fromisoformat}
    param_converters = {
        p.name: converters.get(type(p.default), str) for p in optional_params
    }
    values = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        try:
            values[name] = param_converters[name](value)
        except (KeyError, ValueError) as error:
            allowed = ", ".join(param_converters) or "no parameters"
            raise JobFailedError(
                f"can't set {assignment!r}: the query takes {allowed}"
            ) from error
    return values


def _open_tables(args: argparse.Namespace) -> TableReader:
    folder = _require_existing_folder(build_session(), args.data)
    return TableReader(folder.spark, folder.path)


def _open_store(args: argparse.Namespace) -> Store:
    return Store.open(build_session(), args.database, args.location)


def _open_store_and_releases(args: argparse.Namespace) -> tuple[Store, ReleaseFolder]:
    source = ReleaseFolder(_require_existing_folder(build_session(), args.releases))
    return _open_store(args), source


def _register_new_codes(
    store: Store, source: ReleaseFolder, args: argparse.Namespace
) -> list[Release]:
    """Load new organisations before a repair to avoid orphan rows, and return the due releases."""
    due_releases = source.due(args.run_date, args.start)
    load.load_organisations(store, source, due_releases)
    load.export_code_list(store)
    return due_releases


def _require_existing_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise JobFailedError(f"no such folder: {path}")
    return folder


def _show(df: DataFrame) -> None:
    df.show(20, truncate=40)
