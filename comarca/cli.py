"""Command-line interface. See `python -m comarca --help`."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from comarca.jobs import ingest, load, typed, validate
from comarca.plans.income import YEARS
from comarca.queries.catalog import QUERIES
from comarca.session import build_session
from comarca.sources.folders import read_folder
from comarca.sources.formats import FORMATS, TextFormat
from comarca.storage.tables import Table
from comarca.streaming.crime import update_crime_totals


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return
    try:
        args.formats = {
            source: _resolve_format(args, source)
            for source in FORMATS
            if source in args
        }
    except (LookupError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("comarca").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    dataset = load.build_final_dataset(
        spark,
        args.crime,
        args.contact,
        args.income,
        args.output,
        crime_format=args.formats["crime"],
        contact_format=args.formats["contact"],
        income_format=args.formats["income"],
        years=tuple(args.years),
    )
    print(dataset.folder())


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    documents = [
        read_folder(spark, getattr(args, source), args.formats[source])
        for source in ("contact", "income", "crime")
    ]
    report = validate.validate_source_files(*documents, args.output).read()
    report.groupBy("source", "status").count().orderBy("source", "status").show()


def _run_load_typed(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = {source: getattr(args, source) for source in FORMATS}
    declared_types = typed.CODE_COLUMN_TYPES | dict(args.declare)
    schemas = typed.load_typed_sources(
        spark, folders, args.output, args.formats, declared_types
    ).read()
    schemas.select("source", "header", "source_type").distinct().sort(
        "source", "header"
    ).show(200)


def _run_ingest_contacts(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.ingest_contact_files(
        spark, args.contact, args.output, args.formats["contact"]
    )


def _run_ingest_income(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.ingest_income_files(spark, args.income, args.output, args.formats["income"])


def _run_update_crime(spark: SparkSession, args: argparse.Namespace) -> None:
    update_crime_totals(spark, args.crime, args.output, args.formats["crime"])


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show()


def _resolve_format(args: argparse.Namespace, source: str) -> TextFormat:
    source_options = ("encoding", "skip_rows", "skip_footer")
    overrides = {
        option: getattr(args, f"{source}_{option}") for option in source_options
    }
    shared_options = ("sep", "thousands", "decimal", "decimal_measures")
    return replace(
        FORMATS[source],
        **{name: getattr(args, name) for name in shared_options},
        **overrides,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="comarca")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, handler, sources, help_text in (
        (
            "build",
            _run_build,
            FORMATS,
            "build the final dataset from three files or folders",
        ),
        (
            "validate",
            _run_validate,
            FORMATS,
            "check delivered files without loading them",
        ),
        (
            "load-typed",
            _run_load_typed,
            FORMATS,
            "load every column with the type of its values",
        ),
        (
            "ingest-contacts",
            _run_ingest_contacts,
            ["contact"],
            "add new contact exports to a table",
        ),
        (
            "ingest-income",
            _run_ingest_income,
            ["income"],
            "add new income downloads to a table",
        ),
        (
            "update-crime",
            _run_update_crime,
            ["crime"],
            "merge new crime reports into the totals",
        ),
    ):
        command = commands.add_parser(name, help=help_text)
        command.set_defaults(run=handler)
        command.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        command.add_argument("--sep", default=TextFormat.sep, help="field separator")
        command.add_argument(
            "--thousands", help="mark between groups of digits, if any"
        )
        command.add_argument(
            "--decimal", default=TextFormat.decimal, help="decimal mark"
        )
        command.add_argument(
            "--decimal-measures", action="store_true", help="reports hold rates"
        )
        for source in sources:
            _add_source_options(command, source)
    commands.choices["build"].add_argument(
        "--years", type=int, nargs="+", default=YEARS
    )
    commands.choices["load-typed"].add_argument(
        "--declare", nargs=2, action="append", default=[], metavar=("HEADER", "TYPE")
    )

    query = commands.add_parser(
        "query", help="run a query on a folder of landed tables"
    )
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--data", required=True, help="folder of the landed Parquet tables"
    )
    query.add_argument(
        "--output", help="table to store the result in, instead of showing it"
    )
    commands.add_parser("list", help="list the queries")
    return parser


def _add_source_options(command: argparse.ArgumentParser, source: str) -> None:
    defaults = FORMATS[source]
    command.add_argument(
        f"--{source}", required=True, help=f"file or folder of {source} data"
    )
    command.add_argument(
        f"--{source}-encoding", default=defaults.encoding, metavar="NAME"
    )
    command.add_argument(
        f"--{source}-skip-rows", type=int, default=defaults.skip_rows, metavar="N"
    )
    command.add_argument(
        f"--{source}-skip-footer", type=int, default=defaults.skip_footer, metavar="N"
    )
