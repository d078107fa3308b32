"""Data quality checks that run on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.ranking import stratified_sample
from tallylake.plans.dimensions import snapshot_dimensions
from tallylake.quality import dimension_checks, gates, layers, profiles
from tallylake.schemas import BUSINESS_KEY, REPORT_COLUMNS
from tallylake.scratch import create_scratch_folder
from tallylake.sources.snapshot import Snapshot, read_table, read_tables


def bronze_quality_gate(
    spark: SparkSession, snapshot: Snapshot, max_bad_share: float = 0.01
) -> DataFrame:
    """Run the quality gate on bronze and return each load's metrics and pass/fail result."""
    bronze = read_table(spark, snapshot, "bronze_rows")
    return gates.run_gate(bronze, create_scratch_folder(spark), max_bad_share).findings


def bronze_quarantine(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Quarantine invalid bronze rows and return them with their failure reasons."""
    bronze = read_table(spark, snapshot, "bronze_rows")
    return gates.run_quarantine(bronze, create_scratch_folder(spark)).findings


def load_audit_counts(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Return audit counts for each nightly run, per brand folder and in total."""
    return profiles.audit_counts(read_table(spark, snapshot, "bronze_rows"))


def bronze_column_profile(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Profile every report column in each brand's bronze data."""
    bronze = read_table(spark, snapshot, "bronze_rows")
    return profiles.column_profile(
        bronze, "brand_folder", [*REPORT_COLUMNS, "date_reported"]
    )


def approx_dominant_keys(
    spark: SparkSession, snapshot: Snapshot, share: float = 0.01
) -> DataFrame:
    """Find hot keys among silver's markets, distributors, retailers, stores, products and dates."""
    silver = read_table(spark, snapshot, "silver_rows")
    return profiles.find_heavy_hitters(silver, ["market_code", *BUSINESS_KEY], share)


def store_code_hierarchy(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Parse store codes and validate them against the reported distributor and retailer codes."""
    return profiles.code_hierarchy(read_table(spark, snapshot, "silver_rows"))


def sales_outliers(
    spark: SparkSession, snapshot: Snapshot, threshold: float = 6
) -> DataFrame:
    """Find sales outliers per store and product that are likely data entry errors."""
    return profiles.sales_outliers(
        read_table(spark, snapshot, "silver_rows"), threshold
    )


def distributor_audit_sample(
    spark: SparkSession, snapshot: Snapshot, size: int = 50, seed: int = 1
) -> DataFrame:
    """Return a reproducible sample of each distributor's rows to audit against its source files."""
    silver = read_table(spark, snapshot, "silver_rows")
    return stratified_sample(silver, ["distributor_code"], BUSINESS_KEY, size, seed)


def dimension_key_check(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Find duplicate and null dimension keys that would cause fan-out or unmatched rows in gold."""
    silver = read_table(spark, snapshot, "silver_rows")
    return dimension_checks.find_invalid_keys(
        snapshot_dimensions(spark, snapshot), silver
    )


def dimension_misses(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Find market, date, product and store keys in silver with no matching dimension row."""
    silver = read_table(spark, snapshot, "silver_rows")
    return dimension_checks.find_unmatched_keys(
        silver, snapshot_dimensions(spark, snapshot)
    )


def product_identity_groups(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Group model names and barcodes that are linked by shared codes or spelling variants."""
    tables = read_tables(spark, snapshot, "catalogue", "silver_rows", "bronze_rows")
    return dimension_checks.product_identity_groups(*tables)


def shared_ean_losses(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Report the rows and sales that silver drops because two brands share a barcode."""
    return layers.shared_barcode_losses(read_table(spark, snapshot, "bronze_rows"))


def layer_reconciliation(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Reconcile row counts and units per date across bronze, silver and gold."""
    bronze = read_table(spark, snapshot, "bronze_rows")
    return layers.reconcile_layers(bronze, snapshot_dimensions(spark, snapshot))
