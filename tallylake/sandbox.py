"""An isolated working copy of a snapshot, for dry runs of jobs that write or move files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tallylake.errors import JobError
from tallylake.functions.paths import DEFAULT_LAYOUT, StoreLayout
from tallylake.operators.conform import union_by_name, filter_not_null
from tallylake.operators.joins import null_safe_join
from tallylake.operators.layout import (
    as_they_are,
    has_enough_rows_for_files,
    bounded_partitioner,
    count_rows_per_date,
    estimate_task_count,
)
from tallylake.plans.compaction import repartition_by_file_number
from tallylake.plans.lake import Lake
from tallylake.plans.silver import with_market_code
from tallylake.scratch import create_scratch_folder, materialize
from tallylake.session import clone_session
from tallylake.sources.snapshot import Snapshot, read_table
from tallylake.sources.store import FileStore

# Each open writer buffers rows, so this limit and the input split size bound a task's memory use.
_MAX_OPEN_FILES = 100
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
    "spark.sql.files.maxPartitionBytes": "32m",
}


class Sandbox:
    """An empty file store and lake in shared scratch storage, to be populated from a snapshot.

    The snapshot is never modified, and the sandbox is deleted when the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot: Snapshot,
        layout: StoreLayout = DEFAULT_LAYOUT,
    ):
        self.spark = spark
        self.snapshot = snapshot
        self.root = create_scratch_folder(spark)
        self.store = FileStore(spark, self.path("store"), layout)
        self.lake = Lake(spark, self.path("lake"))

    def path(self, name: str) -> str:
        """Return a path in the sandbox for an additional table or checkpoint."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table from the snapshot."""
        return read_table(self.spark, self.snapshot, name)

    def restore_files(self, *table_names: str) -> None:
        """Restore files from the given snapshot tables to the file store."""
        self.upload(*map(self.table, table_names))

    def upload(self, *file_dfs: DataFrame) -> None:
        """Write (file_path, content) rows to the file store."""
        contents = union_by_name(
            *[df.select("file_path", col("content").cast("binary")) for df in file_dfs]
        )
        write_results = self.store.write(
            contents.filter(~col("file_path").endswith("/"))
        )
        if failures := filter_not_null(write_results, "error").take(1):
            raise JobError(
                f"cannot restore {failures[0].file_path}: {failures[0].error}"
            )

    def restore_bronze(self) -> None:
        """Restore the lake's bronze table from the snapshot."""
        bronze = self.table("bronze_rows")
        self.lake.bronze.append(
            bronze, bounded_partitioner(count_rows_per_date(bronze))
        )

    def restore_bronze_loads(self) -> None:
        """Restore the bronze table in its uncompacted layout: one file per partition and load."""
        bronze = self.table("bronze_rows")
        partition_cols = list(self.lake.bronze.partition_by)
        load_keys = [*partition_cols, "load_timestamp"]
        load_number = row_number().over(
            Window.partitionBy(partition_cols).orderBy("load_timestamp")
        )
        loads = materialize(
            bronze.select(load_keys).distinct().withColumn("number", load_number)
        )
        max_loads = loads.agg(F.max("number")).first()[0] or 0
        # Allow for skew: files are hash-partitioned, so the largest task gets a few times the average.
        num_tasks = max(max_loads, estimate_task_count(self.spark, 4 * bronze.count()))
        self.lake.bronze.append(
            null_safe_join(bronze, loads, load_keys),
            lambda df: repartition_by_file_number(
                df, partition_cols, col("number") - 1, num_tasks
            ),
        )

    def restore_silver(self, derive_market: bool = False) -> None:
        """Restore the lake's silver table from the snapshot.

        A merge derives market_code for the dates it rewrites; ``derive_market`` applies the same
        rule to all other dates. If each task reads enough rows to fill a file for every date,
        the rows are written directly, without a shuffle or sort.
        """
        row_counts = count_rows_per_date(self.table("silver_rows"))
        silver = read_table(
            clone_session(self.spark, _UNSORTED_WRITE_CONF),
            self.snapshot,
            "silver_rows",
        )
        partitioner = as_they_are
        num_files = silver.rdd.getNumPartitions() * len(row_counts)
        if len(row_counts) >= _MAX_OPEN_FILES or not has_enough_rows_for_files(
            row_counts.total(), num_files
        ):
            silver = self.table("silver_rows")
            partitioner = bounded_partitioner(row_counts)
        silver = with_market_code(silver) if derive_market else silver
        Lake(silver.sparkSession, self.lake.root).silver.append(silver, partitioner)
