"""Export silver to distributor workbooks, for data correction or to seed a test store."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tallylake.functions.codes import is_distributor_code, market_of
from tallylake.functions.dates import date_key
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.joins import lookup_join
from tallylake.operators.layout import estimate_task_count
from tallylake.operators.tasks import flat_map
from tallylake.plans.file_report import FAILED, FileReport, finalize_report
from tallylake.schemas import (
    BUSINESS_KEY,
    BINARY,
    INT,
    LONG,
    REPORT_COLUMNS,
    REPORT_HEADER,
    STRING,
    make_schema,
)
from tallylake.scratch import materialize
from tallylake.settings import BrandSheets
from tallylake.sources import xlsx_writer
from tallylake.sources.store import FileStore
from tallylake.sources.tables import publish

WORKBOOK_ROWS = 50_000

_DELIVERY_KEY = ["distributor_code", "date_reported"]
# Barcodes are written as text, since a spreadsheet would round their last digit.
_NUMERIC_COLUMNS = ("price", "stock_units", "sale_units")
# Memory expansion factor of a row once rendered as XML and aggregated into sheets and workbooks.
_MARKUP_WEIGHT = 10
_WORKBOOK_SCHEMA = make_schema(
    file_path=STRING, content=BINARY, sheet_count=INT, row_count=LONG
)


def export_workbooks(
    silver: DataFrame,
    market_rates: DataFrame,
    sheets: BrandSheets,
    store_root: str,
    unplaced_path: str,
    workbook_rows: int = WORKBOOK_ROWS,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> FileReport:
    """Write ``landing/<country>/<distributor>_<yyyymmdd>.xlsx``, with one sheet per brand.

    To bound task memory, large deliveries are split into workbooks of about ``workbook_rows`` rows,
    tagged ``_P1``, ``_P2`` and so on. The tag changes the file name, so set the limit above the
    largest delivery if corrected workbooks must fully replace their originals.

    Rows that cannot be mapped to a workbook or sheet are published to ``unplaced_path`` with a
    ``reason``. The report has one row per workbook, with its sheet_count and row_count.
    """
    validated_df = _with_skip_reason(silver, market_rates, sheets)
    skipped_df = publish(
        validated_df.filter(col("reason").isNotNull()).drop("folder"), unplaced_path
    )
    exportable_df = validated_df.filter(col("reason").isNull())
    part_count = ceil(count("*") / workbook_rows).alias("parts")
    deliveries = materialize(
        exportable_df.groupBy(*_DELIVERY_KEY, "folder").agg(part_count)
    )
    report_rows = exportable_df.select(*REPORT_COLUMNS, "date_reported")
    part_number = pmod(xxhash64(*BUSINESS_KEY), "parts") + 1
    header_xml = xlsx_writer.build_header_xml(REPORT_HEADER)
    sheet_xml = concat(header_xml, array_join(sort_array(collect_list("markup")), ""))
    brand_sheets = collect_list(array("brand", "markup"))
    workbook_key = [*deliveries.columns, "part"]
    skipped_count = skipped_df.count()
    num_partitions = estimate_task_count(
        silver.sparkSession, (silver.count() - skipped_count) * _MARKUP_WEIGHT
    )
    workbooks = (
        lookup_join(report_rows, deliveries, _DELIVERY_KEY, "inner")
        .withColumn("part", part_number)
        # Shuffle once, before XML rendering increases the row size.
        .repartition(num_partitions, *workbook_key)
        .withColumn(
            "markup", xlsx_writer.build_row_xml(*map(_render_cell, REPORT_COLUMNS))
        )
        .groupBy(*workbook_key, "brand")
        .agg(sheet_xml.alias("markup"), count("*").alias("rows"))
        .groupBy(workbook_key)
        .agg(brand_sheets.alias("sheets"), F.sum("rows").alias("rows"))
        .select(_file_path(layout), "sheets", "rows")
    )

    def serialize_workbook(
        path: str, sheet_entries: list[list[str]], row_count: int
    ) -> Iterator[tuple]:
        yield path, xlsx_writer.pack_workbook(dict(sorted(sheet_entries))), len(
            sheet_entries
        ), row_count

    store = FileStore(silver.sparkSession, store_root)
    write_results = store.write(
        flat_map(workbooks, serialize_workbook, _WORKBOOK_SCHEMA)
    )
    has_error = col("error").isNotNull()
    counts = write_results.agg(
        count_if(~has_error).alias("written"),
        count_if(has_error).alias(FAILED),
        lit(skipped_count).alias("unplaced_rows"),
    ).first()
    outcomes = write_results.withColumn(
        "status", when(has_error, FAILED).otherwise("written")
    )
    return finalize_report(
        "export", outcomes.withColumnRenamed("error", "detail"), counts.asDict()
    )


def _with_skip_reason(
    silver: DataFrame, market_rates: DataFrame, sheets: BrandSheets
) -> DataFrame:
    """Add each row's landing folder and the first export check it fails, if any."""
    folders = market_rates.groupBy("prefix").agg(F.min("folder").alias("folder"))
    checks = {
        "bad_distributor": is_distributor_code("distributor_code"),
        "unknown_market": col("folder").isNotNull(),
        "unknown_brand": col("brand").isin(sheets.names),
        "no_date": col("date_reported").isNotNull(),
    }
    reason = coalesce(
        *[when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items()]
    )
    joined_df = lookup_join(
        silver.withColumn("prefix", market_of("distributor_code")), folders, ["prefix"]
    )
    return joined_df.drop("prefix").withColumn("reason", reason)


def _render_cell(name: str) -> Column:
    render = (
        xlsx_writer.number_cell if name in _NUMERIC_COLUMNS else xlsx_writer.text_cell
    )
    return render(col(name).cast(STRING))


def _file_path(layout: StoreLayout) -> Column:
    part_tag = when(col("parts") > 1, concat(lit("P"), col("part").cast(STRING)))
    name = concat_ws("_", "distributor_code", part_tag, date_key("date_reported"))
    path = format_string("%s/%s/%s.xlsx", lit(layout.landing), "folder", name)
    return path.alias("file_path")
