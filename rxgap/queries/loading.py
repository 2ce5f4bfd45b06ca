"""Queries for ingesting, cleaning and loading the exports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from rxgap.operators.joins import lookup_join
from rxgap.operators.profile import content_profile
from rxgap.operators.reshape import (
    serialize_string_arrays,
    create_small_df,
    union_with_label,
)
from rxgap.plans import ingest, publish, sharing, staged_database, staging
from rxgap.plans.database import load_database
from rxgap.plans.refresh import refresh, refresh_from_archives
from rxgap.queries.common import (
    build_enriched_warehouse,
    get_output_warehouse,
    read_raw_records,
)
from rxgap.schemas import BASE_TABLES, PRODUCT_DATASET, SHORTAGE_DATASET, STAGED_SCHEMAS
from rxgap.sources import archives
from rxgap.sources.jdbc import (
    Database,
    embedded_database,
    execute,
    query_jdbc,
    read_jdbc,
)
from rxgap.sources.scratch import materialize
from rxgap.sources.tables import read_base_tables, read_table
from rxgap.sources.warehouse import Warehouse
from rxgap.transforms import normalize

# DDL for the base tables as a database owner would define them, in the embedded database's SQL dialect.
TABLE_DDL_STATEMENTS = [
    """CREATE TABLE products (product_ndc VARCHAR(32000) NOT NULL, generic_name CLOB, labeler_name CLOB,
        brand_name CLOB, finished BOOLEAN, marketing_category CLOB, dosage_form CLOB, route CLOB, product_type CLOB,
        marketing_start_date CLOB, application_number CLOB)""",
    """CREATE TABLE packages (package_ndc VARCHAR(32000) NOT NULL, product_ndc VARCHAR(32000), description CLOB,
        marketing_start_date CLOB)""",
    """CREATE TABLE shortages (shortage_id BIGINT PRIMARY KEY, package_ndc VARCHAR(32000), generic_name CLOB,
        company_name CLOB, status CLOB, therapeutic_category CLOB, initial_posting_date CLOB, update_date CLOB,
        dosage_form CLOB, reason CLOB)""",
    "CREATE TABLE contacts (contact_id BIGINT PRIMARY KEY, shortage_id BIGINT NOT NULL, contact_info CLOB)",
]

_CONTACTS_WITH_PACKAGES = """
SELECT contact_id, contact_info, package_ndc
FROM contacts JOIN shortages ON contacts.shortage_id = shortages.shortage_id
"""


def full_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables and views from the zipped exports and return the stored enriched table."""
    warehouse = get_output_warehouse(spark, output_dir)
    export_files = read_table(spark, data_dir, "export_files")
    return refresh_from_archives(
        warehouse, export_files, allow_missing_dataset=True
    ).read(publish.ENRICHED)


def enrich_shortages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the enriched table and its four views from the base tables and return the enriched table."""
    return build_enriched_warehouse(spark, data_dir, output_dir).read(publish.ENRICHED)


def unpack_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the archives to a directory of JSON documents and report which are readable or corrupt."""
    return ingest.unpack_exports(
        get_output_warehouse(spark, output_dir),
        read_table(spark, data_dir, "export_files"),
    )


def read_product_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the zipped product exports and return flattened records with package counts."""
    export_files = read_table(spark, data_dir, "export_files")
    records = ingest.store_records(
        get_output_warehouse(spark, output_dir), export_files, PRODUCT_DATASET
    )
    return (
        serialize_string_arrays(records)
        .withColumn("package_count", array_size("packaging"))
        .drop("packaging")
    )


def read_shortage_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the zipped shortage exports and return the notices with category arrays serialized as strings."""
    export_files = read_table(spark, data_dir, "export_files")
    return serialize_string_arrays(
        ingest.store_records(
            get_output_warehouse(spark, output_dir), export_files, SHORTAGE_DATASET
        )
    )


def read_json_envelope(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the shortage archives and read the notices from the uncompressed JSON documents."""
    warehouse = get_output_warehouse(spark, output_dir)
    export_files = read_table(spark, data_dir, "export_files").filter(
        col("dataset") == SHORTAGE_DATASET
    )
    ingest.unpack_exports(warehouse, export_files)
    documents_dir = ingest.documents_folder(warehouse.snapshot(), SHORTAGE_DATASET)
    return serialize_string_arrays(
        archives.shortage_records(
            archives.read_documents(spark, documents_dir, SHORTAGE_DATASET)
        )
    )


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products table from the new export, keeping the first record per cleaned NDC."""
    return normalize.normalize_products(read_table(spark, data_dir, "product_records"))


def explode_packaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packages table from the new export by exploding each product's packaging array."""
    return normalize.explode_packaging(read_table(spark, data_dir, "product_records"))


def normalize_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shortages table from the new export, cleaning package NDCs and assigning IDs in export order."""
    return normalize.normalize_shortages(
        read_table(spark, data_dir, "shortage_records")
    )


def extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct contacts for each package in the new export."""
    return normalize.extract_contacts(
        read_table(spark, data_dir, "shortage_records")
    ).drop("record_no")


def resolve_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contacts table from the new export, linking each contact to its package's first notice."""
    records = read_table(spark, data_dir, "shortage_records")
    return normalize.resolve_contacts(
        normalize.extract_contacts(records), normalize.normalize_shortages(records)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the new export's row counts before and after cleaning."""
    return normalize.build_cleaning_audit(*read_raw_records(spark, data_dir))


def stage_csv_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned export as four CSV datasets and profile their contents."""
    return staging.stage_csv_files(
        get_output_warehouse(spark, output_dir), *read_raw_records(spark, data_dir)
    )


def read_staged_csv(
    spark: SparkSession, data_dir: str, *, kind: str = "ndc_core"
) -> DataFrame:
    """Read the staged CSV files of the given ``kind`` from all runs as typed rows."""
    return staging.read_staged(read_table(spark, data_dir, "staged_files"), kind)


def load_staged_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load each staged run atomically and return the table row counts after each run."""
    warehouse = get_output_warehouse(spark, output_dir)
    return staging.load_staged_runs(
        warehouse, read_table(spark, data_dir, "staged_files")
    )


def refresh_through_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage the new export as CSV files, load them and return the resulting enriched table."""
    warehouse = get_output_warehouse(spark, output_dir)
    staging.stage_csv_files(warehouse, *read_raw_records(spark, data_dir))
    staged_tables = warehouse.snapshot().tables
    staging.load_csv_files(
        warehouse, {kind: staged_tables[kind].folders[0] for kind in STAGED_SCHEMAS}
    )
    return publish.publish_enriched(warehouse).read(publish.ENRICHED)


def database_round_trip(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Load the base tables into a database (embedded by default), then read them back and profile them."""
    if database is None:
        with embedded_database(spark) as embedded_db:
            return materialize(
                database_round_trip(spark, data_dir, database=embedded_db)
            )
    load_database(read_base_tables(spark, data_dir), database)
    tables = {
        name: read_jdbc(spark, database, name, split_by=schema.names[0])
        for name, schema in BASE_TABLES.items()
    }
    return union_with_label(
        {name: content_profile(df) for name, df in tables.items()}, "table_name"
    )


def load_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load database tables created with explicit DDL and return each contact's package and product.

    The contacts-to-shortages join is pushed down to the database, and Spark joins the result to packages.
    """
    with embedded_database(spark) as database:
        execute(spark, database, *TABLE_DDL_STATEMENTS)
        load_database(read_base_tables(spark, data_dir), database)
        contacts = query_jdbc(
            spark, database, _CONTACTS_WITH_PACKAGES, split_by="contact_id"
        )
        contacts, packages = map(
            materialize, (contacts, read_jdbc(spark, database, "packages"))
        )
    columns = ["contact_id", "contact_info", "package_ndc", "product_ndc"]
    return (
        lookup_join(contacts, packages, "package_ndc").select(*columns).toDF(*columns)
    )


def load_existing_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Load the staged runs into existing database tables and return the notices stored after the last run.

    If ``database`` is omitted, an embedded one is created. Rejected runs and quarantined rows go to the warehouse.
    """
    if database is None:
        with embedded_database(spark) as embedded_db:
            staged_database.declare_tables(spark, embedded_db)
            return load_existing_database(
                spark, data_dir, database=embedded_db, output_dir=output_dir
            )
    staged_files = read_table(spark, data_dir, "staged_files")
    staged_database.load_staged_runs(
        get_output_warehouse(spark, output_dir), staged_files, database
    )
    return staged_database.loaded_notices(spark, database)


def publish_shared_views(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = "rxgap",
    output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched table and its views to the catalog before and after a refresh.

    Return the view totals for each phase, queried by name from a new Spark session.
    """
    warehouse = build_enriched_warehouse(spark, data_dir, output_dir)

    def publish_and_collect_totals(phase: str) -> list[tuple]:
        sharing.publish_to_catalog(warehouse, namespace)
        return [
            (phase, *row)
            for row in sharing.compute_view_totals(
                spark.newSession(), namespace
            ).collect()
        ]

    view_totals = publish_and_collect_totals("loaded")
    normalizers = {
        "shortages": normalize_shortages,
        "packages": explode_packaging,
        "products": normalize_products,
    }
    publish.copy_tables(
        warehouse,
        {name: normalizer(spark, data_dir) for name, normalizer in normalizers.items()},
    )
    publish.publish_enriched(warehouse)
    view_totals += publish_and_collect_totals("refreshed")
    return create_small_df(
        spark,
        view_totals,
        "phase string, view_name string, row_count bigint, total bigint",
    )


class SimulatedInterruption(Exception):
    """Failure injected into a refresh to test recovery."""


def refresh_restart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Interrupt, restart and rerun a refresh, returning the row counts visible to readers after each attempt."""
    warehouse = get_output_warehouse(spark, output_dir)
    publish.copy_tables(warehouse, read_base_tables(spark, data_dir))
    publish.publish_enriched(warehouse)

    def fail_after_catalog_load(step: str) -> None:
        if step == "load catalog":
            raise SimulatedInterruption("stopped before the notices were written")

    row_counts = []
    for phase, after_step in {
        "stopped": fail_after_catalog_load,
        "restarted": None,
        "repeated": None,
    }.items():
        # Reopen the warehouse so each attempt relies only on persisted state.
        reopened_warehouse = Warehouse(spark, warehouse.root.location)
        with suppress(SimulatedInterruption):
            refresh(
                reopened_warehouse,
                *read_raw_records(spark, data_dir),
                run_id="drill",
                after_step=after_step
            )
        row_counts += [
            (phase, name, count)
            for name, count in publish.count_objects(warehouse.snapshot()).items()
        ]
    return create_small_df(
        spark, row_counts, "phase string, object_name string, row_count bigint"
    )
