"""Command-line interface with one subcommand per job. Inputs and outputs are passed as arguments."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recordferry.functions.conversions import STANDARD_CONVERSIONS
from recordferry.operators import contract_loads, proposals
from recordferry.operators.sequence_loads import SequencedStore
from recordferry.operators.trees import PAGE_SIZE
from recordferry.plans.catalog import contract as catalog
from recordferry.plans.dictionary import publishing, stage_contract
from recordferry.plans.dictionary.entities import Release
from recordferry.plans.dictionary.model import RecordModel
from recordferry.plans.dictionary.vocabulary import DEFAULT_ENVIRONMENT, DEFAULT_VERSION
from recordferry.plans.records import (
    assembly,
    feed,
    staging,
    tables,
    upgrades,
    values,
    warehouse,
)
from recordferry.plans.records.layouts import layout_columns
from recordferry.plans.sales import loads
from recordferry.plans.workbooks import sheets
from recordferry.session import build_session
from recordferry.sources.datasets import Dataset, Folder
from recordferry.sources.files import list_files_recursive
from recordferry.sources.inputs import InputFolder
from recordferry.sources.jdbc import DatabaseTables
from recordferry.sources.keyed import KeyedStore, KeyedTable
from recordferry.sources.sequences import Sequences
from recordferry.sources.table_sets import StoredTables, TableSet
from recordferry.streaming import messages, orders, records, workbooks
from recordferry.streaming.arrivals import Run, read_table_stream
from recordferry.streaming.warehouse import LiveWarehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

OPTIONS = {
    "input": {"required": True, "help": "folder of input tables"},
    "store": {"required": True, "help": "folder of the keyed store"},
    "output": {"required": True, "help": "folder to write to"},
    "tables": {
        "required": True,
        "help": "folder of tables that an earlier command wrote",
    },
    "path": {"required": True, "help": "folder of one output or keyed table"},
    "folder": {"required": True, "help": "folder in which the files arrive"},
    "progress": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "version": {
        "type": int,
        "default": DEFAULT_VERSION,
        "help": "dictionary version (default: %(default)s)",
    },
    "old-version": {
        "type": int,
        "required": True,
        "help": "dictionary version that the tables follow now",
    },
    "environment": {
        "default": DEFAULT_ENVIRONMENT,
        "help": "store environment (default: %(default)s)",
    },
    "all-versions": {
        "action": "store_true",
        "help": "take every version instead of one",
    },
    "single-table": {
        "action": "store_true",
        "help": "also publish the folded stage tables",
    },
    "mode": {
        "required": True,
        "choices": publishing.DELETE_MODES,
        "help": "only this version, or all from it on",
    },
    "file": {"required": True, "help": "name of a source file"},
    "table": {"required": True, "help": "name of a table"},
    "exclude": {"nargs": "+", "default": (), "help": "source files to leave out"},
    "databases": {"nargs": "+", "help": "databases to describe (default: all)"},
    "loads": {
        "nargs": "+",
        "choices": loads.LOAD_SPECS,
        "default": list(loads.LOAD_SPECS),
        "help": "default: all",
    },
    "conversions": {
        "type": pkgutil.resolve_name,
        "default": {},
        "help": "further conversions, as module:mapping",
    },
    "strict": {
        "action": "store_true",
        "help": "stop if the dictionary names an unknown conversion",
    },
    "migrate": {
        "action": "store_true",
        "help": "also keep the warehouse tables, decoded and converted",
    },
    "raw": {
        "action": "store_true",
        "help": "keep values as raw text, so that records come back exactly",
    },
    "stage": {"action": "store_true", "help": "the tables are stage tables"},
    "streamed": {
        "action": "store_true",
        "help": "the tables are in a store that a stream keeps",
    },
    "settings": {
        "required": True,
        "type": Path,
        "help": "JSON file with JDBC 'options' and 'queries' per table",
    },
    "contract": {
        "required": True,
        "help": "folder of a stored contract, such as the rules of describe-catalog",
    },
    "where": {
        "default": "true",
        "help": "SQL condition that picks the contract's datastore and schema",
    },
    "items": {
        "required": True,
        "nargs": "+",
        "help": "tables to load, named like their items in the contract",
    },
    "run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time for defaults; keep it in a rerun",
    },
    "run-id": {"required": True, "help": "name of this run; keep it in a rerun"},
    "latest-by": {
        "nargs": "+",
        "default": (),
        "help": "columns that tell a later edit of a row from an earlier one",
    },
    "sequences": {
        "help": "folder of sequences that several loads share (default: one inside the output)"
    },
    "page-size": {
        "type": int,
        "default": PAGE_SIZE,
        "help": "most rows in a nested list (default: %(default)s)",
    },
    "share": {
        "type": float,
        "default": 0.9,
        "help": "least share of rows with a parent (default: %(default)s)",
    },
    "query": {
        "required": True,
        "help": "subject and name of a query, such as records.record_feed_audit",
    },
}
COMMANDS: dict[Command, Sequence[str]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, accepting the given ``OPTIONS``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@register_command("settings", "output")
def extract_database(spark: SparkSession, args: Namespace) -> None:
    """Extract tables from a relational database into a new input directory."""
    DatabaseTables(spark, **json.loads(args.settings.read_text())).extract(args.output)


@register_command(
    "input", "store", "version", "all-versions", "environment", "single-table"
)
def publish_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Publish a dictionary version and the conversion rules, and rebuild the version index."""
    inputs = InputFolder(spark, args.input)
    store = KeyedStore(spark, args.store)
    release = Release(
        inputs, None if args.all_versions else args.version, args.environment
    )
    publishing.publish_rules(inputs["conversion_rules"], store, args.environment)
    publishing.publish(
        release,
        store,
        (
            list(publishing.TABLE_BUILDERS)
            if args.single_table
            else publishing.RELEASE_TABLES
        ),
    )
    log.info(
        "The highest published version is %s",
        publishing.highest_version(store, args.environment),
    )


@register_command("store", "version!", "mode", "environment")
def delete_version(spark: SparkSession, args: Namespace) -> None:
    """Delete a published version and, optionally, all later versions."""
    publishing.delete_version(
        KeyedStore(spark, args.store), args.version, args.mode, args.environment
    )


@register_command("store", "environment")
def list_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the published versions in ascending order."""
    index_df = KeyedStore(spark, args.store)[publishing.VERSION_INDEX].read(
        args.environment
    )
    for version in sorted(int(row.row_key) for row in index_df.collect()):
        print(version)


@register_command("store", "file", "version", "environment")
def show_file(spark: SparkSession, args: Namespace) -> None:
    """Count the stored entities for a source file and show the first 100."""
    entities_df = publishing.file_entities(
        KeyedStore(spark, args.store), args.version, args.file, args.environment
    )
    entities_df.orderBy("store_table", "row_key").show(100, truncate=False)


@register_command("store", "output", "version", "environment", "exclude")
def build_model(spark: SparkSession, args: Namespace) -> None:
    """Write the columns, tables, fields and routes of all active source files."""
    store = KeyedStore(spark, args.store)
    RecordModel.from_store(store, args.version, args.environment, args.exclude).write(
        args.output
    )


@register_command("store", "output", "version", "environment")
def describe_stage(spark: SparkSession, args: Namespace) -> None:
    """Write the schema contract of the staging tables, as a table and as text."""
    store = KeyedStore(spark, args.store)
    target = Dataset(spark, f"{args.output}/contract")
    contract_df = stage_contract.write_stage_contract(
        store, target, args.version, args.environment
    )
    schema_texts = stage_contract.stage_schema_texts(contract_df)
    schema_dir = stage_contract.export_stage_schema(
        schema_texts, args.version, Folder(spark, f"{args.output}/text")
    )
    log.info("The schema text is in %s", schema_dir)


@register_command("input", "output", "databases")
def describe_catalog(spark: SparkSession, args: Namespace) -> None:
    """Write the schema contracts of catalogued databases: as a table, as load rules and as one text file each."""
    columns_df = InputFolder(spark, args.input)["catalog_columns"]
    contract_df = catalog.write_contract(
        columns_df, Dataset(spark, f"{args.output}/contract"), args.databases
    )
    catalog.write_contract(
        columns_df,
        Dataset(spark, f"{args.output}/rules"),
        args.databases,
        catalog.load_rules,
    )
    schema_dir = catalog.export_schemas(
        catalog.render_item_schemas(contract_df), Folder(spark, f"{args.output}/text")
    )
    log.info("The schema files are in %s", schema_dir)


def _read_input_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    return {
        item: spark.read.parquet(f"{args.input}/{item}.parquet") for item in args.items
    }


def _read_contract(spark: SparkSession, args: Namespace) -> DataFrame:
    return Dataset(spark, args.contract).read().filter(args.where)


@register_command("input", "items", "contract")
def discover_keys(spark: SparkSession, args: Namespace) -> None:
    """Discover candidate keys in user-supplied tables and write each table's shortest key to a contract."""
    proposals.propose_keys(
        _read_input_tables(spark, args), Dataset(spark, args.contract)
    ).keys.show(100, truncate=False)


@register_command("input", "items", "contract", "share")
def discover_parents(spark: SparkSession, args: Namespace) -> None:
    """Infer foreign keys between user-supplied tables and write each table's parent to a contract."""
    foreign_keys_df = proposals.propose_parents(
        _read_input_tables(spark, args), Dataset(spark, args.contract), args.share
    ).links
    foreign_keys_df.orderBy(
        ~foreign_keys_df.is_proposed, *foreign_keys_df.columns
    ).show(100, truncate=False)


@register_command(
    "input",
    "items",
    "contract",
    "where",
    "run-time",
    "output",
    "page-size",
    "sequences",
)
def load_tables(spark: SparkSession, args: Namespace) -> None:
    """Load user-supplied tables using a stored contract: fill defaults, quarantine invalid rows and nest the rest."""
    input_tables = _read_input_tables(spark, args)
    contract_df = _read_contract(spark, args)
    run_args = (args.run_time, args.run_time.isoformat())
    sequences = args.sequences and Sequences(spark, args.sequences)
    result = contract_loads.load_with_contract(
        input_tables, contract_df, args.output, *run_args, args.page_size, sequences
    )
    log.info(
        "Quarantined rows: %s",
        {item: df.count() for item, df in result.quarantine.items()},
    )


@register_command("input", "items", "contract", "where", "output", "page-size")
def nest_tables(spark: SparkSession, args: Namespace) -> None:
    """Nest user-supplied rows unchanged into paginated documents by a contract's hierarchy, and quarantine orphans."""
    input_tables = _read_input_tables(spark, args)
    contract_df = _read_contract(spark, args)
    result = contract_loads.nest_with_contract(
        input_tables, contract_df, args.output, args.page_size
    )
    log.info(
        "Orphans: %s", {item: df.count() for item, df in result.quarantine.items()}
    )


@register_command("tables", "items", "contract", "where", "table", "output")
def unnest_table(spark: SparkSession, args: Namespace) -> None:
    """Unnest one table from nested documents and write it to a new directory as plain Parquet."""
    result = contract_loads.read_load_result(
        _read_contract(spark, args), args.items, args.tables
    )
    result.rows(args.table).select("row.*").write.parquet(args.output)


@register_command(
    "input", "items", "contract", "where", "store", "run-id", "latest-by", "sequences"
)
def merge_tables(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of user-supplied tables into a store, assigning the contract's sequence values to new keys."""
    store = SequencedStore(
        KeyedStore(spark, args.store),
        args.sequences and Sequences(spark, args.sequences),
    )
    store.load(
        _read_input_tables(spark, args),
        _read_contract(spark, args),
        args.run_id,
        args.latest_by,
    )


@register_command("input", "store", "loads")
def load_sales(spark: SparkSession, args: Namespace) -> None:
    """Load the sales schema into keyed tables."""
    loads.load_sales(
        InputFolder(spark, args.input), KeyedStore(spark, args.store), args.loads
    )


@register_command("input", "store")
def merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge a newer orders extract into the stored orders."""
    extract_df = InputFolder(spark, args.input)["trade_orders"]
    loads.merge_order_extract(
        extract_df, KeyedStore(spark, args.store)["orders"]
    ).groupBy("action").count().show()


@register_command("input", "store")
def merge_records(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed batch into the stored records."""
    feed.merge_changes(
        InputFolder(spark, args.input)["legacy_records"], KeyedStore(spark, args.store)
    )


@register_command("input", "output", "version")
def land_records(spark: SparkSession, args: Namespace) -> None:
    """Load the records into their staging tables."""
    inputs = InputFolder(spark, args.input)
    target = TableSet(spark, args.output)
    staging.land_records(
        inputs["legacy_records"], inputs["data_dictionary"], args.version, target
    )


@register_command("input", "output", "version")
def validate_records(spark: SparkSession, args: Namespace) -> None:
    """Validate records against the dictionary, writing violations, valid records and quarantined records separately."""
    inputs = InputFolder(spark, args.input)
    layouts = layout_columns(inputs["data_dictionary"], args.version)
    result = values.screen_records(inputs["legacy_records"], layouts, args.output)
    log.info(
        "%d records passed and %d were quarantined",
        result.passed.count(),
        result.quarantined.count(),
    )


@register_command("input", "output", "version", "raw")
def split_records(spark: SparkSession, args: Namespace) -> None:
    """Split the records into base, child and history tables."""
    inputs = InputFolder(spark, args.input)
    target = TableSet(spark, args.output)
    split_fn = assembly.store_raw_tables if args.raw else tables.split_records
    split_fn(
        inputs["legacy_records"],
        layout_columns(inputs["data_dictionary"], args.version),
        target,
        args.version,
    )
    log.info("%d records were quarantined", tables.rejected_records(target).count())


@register_command("input", "output", "version", "conversions", "strict")
def migrate_records(spark: SparkSession, args: Namespace) -> None:
    """Split the records into typed tables, decoding and converting each value first."""
    inputs = InputFolder(spark, args.input)
    target = TableSet(spark, args.output)
    layouts = layout_columns(inputs["data_dictionary"], args.version)
    rules_df = inputs["conversion_rules"]
    conversions = {**STANDARD_CONVERSIONS, **args.conversions}
    values.check_conversions(layouts, rules_df, conversions, args.strict)
    tables.migrate_records(
        inputs["legacy_records"], layouts, rules_df, conversions, target, args.version
    )
    log.info("%d values could not be stored", tables.failed_values(target).count())


def _open_stored_tables(
    spark: SparkSession, args: Namespace, layer: str
) -> StoredTables:
    if args.streamed:
        return records.StreamedTables(KeyedStore(spark, args.tables), layer)
    return TableSet(spark, args.tables)


@register_command(
    "tables", "streamed", "input", "version", "conversions", "strict", "output"
)
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load typed tables from stored staging tables, decoding and converting each value."""
    inputs = InputFolder(spark, args.input)
    staging_tables = _open_stored_tables(spark, args, records.STAGE)
    target = TableSet(spark, args.output)
    rules_df = inputs["conversion_rules"]
    conversions = {**STANDARD_CONVERSIONS, **args.conversions}
    warehouse.load_warehouse(
        staging_tables,
        inputs["data_dictionary"],
        args.version,
        rules_df,
        conversions,
        target,
        args.strict,
    )
    log.info("%d records were quarantined", tables.rejected_records(target).count())
    log.info("%d values could not be stored", tables.failed_values(target).count())


@register_command("tables", "table", "output", "stage", "streamed")
def export_table(spark: SparkSession, args: Namespace) -> None:
    """Export one table, with its own schema, to a new directory as plain Parquet."""
    layer = records.STAGE if args.stage else records.WAREHOUSE
    read_fn = staging.read_stage_table if args.stage else tables.read_typed_table
    read_fn(_open_stored_tables(spark, args, layer), args.table).write.parquet(
        args.output
    )


@register_command("tables", "input", "old-version", "version!")
def upgrade_tables(spark: SparkSession, args: Namespace) -> None:
    """Migrate stored typed tables to another dictionary version and show value counts by outcome."""
    table_set = TableSet(spark, args.tables)
    dictionary_df = InputFolder(spark, args.input)["data_dictionary"]
    upgrades.upgrade_tables(
        table_set, dictionary_df, args.old_version, args.version, table_set
    ).groupBy("outcome").count().show()


@register_command("tables", "output")
def rebuild_records(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the records from their tables."""
    Dataset(spark, args.output).replace(
        assembly.rebuild_records(TableSet(spark, args.tables))
    )


@register_command("folder", "output")
def scan_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Scan a directory recursively and load each workbook's dictionary sheet into a single table."""
    sheets.store_scan(
        sheets.scan_by_header(list_files_recursive(spark, args.folder)),
        Dataset(spark, args.output),
    )


@register_command("query", "input", "output")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a query, such as an audit or a data profile, and write its result."""
    subject, _, name = args.query.rpartition(".")
    module = subject if "." in subject else f"{subject}.queries"
    query = pkgutil.resolve_name(f"recordferry.plans.{module}:{name}")
    Dataset(spark, args.output).replace(query(spark, args.input)).show()


@register_command("path")
def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table's changes into its snapshot, so reads don't require a join."""
    KeyedTable(spark, args.path).compact()


@register_command("path")
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the unused subdirectories that superseded or incomplete writes left in an output or keyed table."""
    for unused_dir in Folder(spark, args.path).unused_folders():
        print(unused_dir)


@register_command("folder", "store", "progress", "interval")
def stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of order extracts into the stored orders."""
    extracts_df = read_table_stream(spark, args.folder, "trade_orders")
    table = KeyedStore(spark, args.store)["orders"]
    orders.upsert_orders(
        extracts_df, table, Run(args.progress, args.interval)
    ).awaitTermination()


@register_command("folder", "store", "progress", "interval")
def stream_order_lines(spark: SparkSession, args: Namespace) -> None:
    """Match order lines streamed from the trade_order_lines subdirectory to orders from trade_orders."""
    streams = [
        read_table_stream(spark, f"{args.folder}/{name}", name)
        for name in ("trade_orders", "trade_order_lines")
    ]
    store = KeyedStore(spark, args.store)
    orders.match_order_lines(
        *streams, store, Run(args.progress, args.interval)
    ).awaitTermination()


@register_command("folder", "input", "store", "version", "progress", "interval")
def stream_records(spark: SparkSession, args: Namespace) -> None:
    """Apply the streaming change feed to the base, child and history tables."""
    changes_df = read_table_stream(spark, args.folder, "legacy_records")
    store = KeyedStore(spark, args.store)
    layouts = layout_columns(
        InputFolder(spark, args.input)["data_dictionary"], args.version
    )
    records.maintain_record_tables(
        changes_df, layouts, store, Run(args.progress, args.interval)
    ).awaitTermination()


def _open_live_warehouse(spark: SparkSession, args: Namespace) -> LiveWarehouse:
    inputs = InputFolder(spark, args.input)
    conversions = {**STANDARD_CONVERSIONS, **args.conversions}
    layouts = layout_columns(inputs["data_dictionary"], args.version)
    return LiveWarehouse(
        KeyedStore(spark, args.store),
        layouts,
        inputs["conversion_rules"],
        conversions,
        args.strict,
    )


@register_command(
    "folder",
    "input",
    "store",
    "version",
    "conversions",
    "strict",
    "progress",
    "interval",
)
def stream_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Apply the streaming change feed to the typed tables, decoding and converting each value."""
    changes_df = read_table_stream(spark, args.folder, "legacy_records")
    _open_live_warehouse(spark, args).follow(
        changes_df, Run(args.progress, args.interval)
    ).awaitTermination()


@register_command("folder", "store", "progress", "interval")
def stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the streaming change feed into daily counts."""
    changes_df = read_table_stream(spark, args.folder, "legacy_records")
    store = KeyedStore(spark, args.store)
    records.count_changes(
        changes_df, store["daily_changes"], Run(args.progress, args.interval)
    ).awaitTermination()


@register_command(
    "folder",
    "input",
    "store",
    "version",
    "migrate",
    "conversions",
    "strict",
    "progress",
    "interval",
)
def stream_messages(spark: SparkSession, args: Namespace) -> None:
    """Parse a stream of XML change messages into staging rows."""
    messages_df = read_table_stream(spark, args.folder, "stage_messages")
    store = KeyedStore(spark, args.store)
    dictionary_df = InputFolder(spark, args.input)["data_dictionary"]
    stream_config = Run(args.progress, args.interval)
    streaming_warehouse = _open_live_warehouse(spark, args) if args.migrate else None
    messages.shred_messages(
        messages_df,
        dictionary_df,
        args.version,
        store,
        stream_config,
        warehouse=streaming_warehouse,
    ).awaitTermination()


@register_command("folder", "store", "progress", "interval")
def stream_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Ingest workbooks as they arrive and record them in an ingestion log."""
    store = KeyedStore(spark, args.store)
    workbooks.ingest_workbooks(
        args.folder, store, Run(args.progress, args.interval)
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. A ``!`` suffix makes an option required for that subcommand."""
    parser = argparse.ArgumentParser(prog="recordferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            overrides = (
                {"required": True, "default": None} if option.endswith("!") else {}
            )
            subparser.add_argument(
                f"--{option.rstrip('!')}", **OPTIONS[option.rstrip("!")] | overrides
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Job exceptions propagate and terminate the process."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recordferry").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession()
        or build_session(f"recordferry {args.run.__name__}"),
        args,
    )
