"""File and table locations for a deployment environment, such as production."""

import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallylake.errors import JobError
from tallylake.functions.paths import StoreLayout
from tallylake.operators.conform import conform_to_schema
from tallylake.plans.lake import Lake
from tallylake.plans.silver import SilverRules
from tallylake.schemas import DIMENSION_SCHEMAS
from tallylake.scratch import create_scratch_folder
from tallylake.settings import BrandSheets
from tallylake.sources.snapshot import TABLE_SCHEMAS, Snapshot
from tallylake.sources.store import FileStore
from tallylake.sources.warehouse import (
    PARQUET,
    CatalogWarehouse,
    ConnectorWarehouse,
    Warehouse,
)

_SETTINGS = (
    "store",
    "lake",
    "folders",
    "brands",
    "silver",
    "gate",
    "tables",
    "warehouse",
    "spark",
)


def read_settings(path: str) -> dict[str, Any]:
    """The settings in a TOML file; ``examples/production.toml`` explains each."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    if unknown_keys := sorted(set(settings) - set(_SETTINGS)):
        raise JobError(f"{path} has the unknown settings {unknown_keys}")
    return settings


@dataclass(frozen=True)
class Deployment:
    """Builds job dependencies from an environment's settings. Only settings in use are required."""

    spark: SparkSession
    settings: Mapping[str, Any]

    @property
    def store(self) -> FileStore:
        """The file store that distributors upload to."""
        return FileStore(self.spark, self._required("store"), self.layout)

    @property
    def layout(self) -> StoreLayout:
        """The store's folder names and file extensions."""
        return self._section("folders", StoreLayout)

    @property
    def silver_rules(self) -> SilverRules:
        """The rules shared by all jobs and streams that write to silver."""
        return self._section("silver", SilverRules)

    @property
    def max_bad_share(self) -> float | None:
        """The nightly quality gate threshold, or None if the gate is disabled."""
        return self._section("gate", lambda max_bad_share=None: max_bad_share)

    @property
    def lake(self) -> Lake:
        """The data lake containing the bronze and silver layers."""
        return Lake(self.spark, self._required("lake"))

    @property
    def sheets(self) -> BrandSheets:
        """The brand sheets, loaded in the order they appear in the settings."""
        return BrandSheets.of(self._brand_entries())

    @property
    def warehouse(self) -> Warehouse:
        """The backend for named tables: a connector, the Spark catalog or Parquet (the default)."""
        config = self.settings.get("warehouse")
        if not config:
            return PARQUET
        return (
            ConnectorWarehouse(**config)
            if "format" in config
            else CatalogWarehouse(**config)
        )

    @property
    def dimension_tables(self) -> dict[str, str]:
        """The warehouse identifiers of the four dimension tables."""
        return {name: self.table(name) for name in DIMENSION_SCHEMAS}

    def table(self, name: str) -> str:
        """Return the warehouse identifier of a table such as gold or dim_date."""
        if name not in self.settings.get("tables", {}):
            raise JobError(f"the setting tables.{name} is missing")
        return self.settings["tables"][name]

    def snapshot(self) -> Snapshot:
        """Return the live tables for reports. Non-Parquet sources are exported on first access."""
        return _LazyDict(self._parquet_path)

    def _parquet_path(self, name: str) -> str:
        if name in ("bronze_rows", "silver_rows"):
            layer = self.lake.bronze if name == "bronze_rows" else self.lake.silver
            layer.require_whole()
            return layer.path
        if self.warehouse is PARQUET and name in self.settings.get("tables", {}):
            return self.table(name)
        path = f"{create_scratch_folder(self.spark)}/{name}"
        conform_to_schema(self._rows(name), TABLE_SCHEMAS[name]).write.parquet(path)
        return path

    def _rows(self, name: str) -> DataFrame:
        if name == "sheet_folders":
            return self.spark.createDataFrame(
                self._brand_entries(), TABLE_SCHEMAS[name]
            )
        areas = {
            "landing_files": self.layout.landing,
            "csv_files": self.layout.transformed,
        }
        if name in areas:
            listing_df = self.store.listing(areas[name])
            return self.store.contents(listing_df).join(listing_df, "file_path")
        # Prefer a configured inventory table over a listing, as it also includes the upload tags.
        if name == "bucket_objects" and name not in self.settings.get("tables", {}):
            return self.store.listing(*self.layout.areas)
        return self.warehouse.read(self.spark, self.table(name))

    def _brand_entries(self) -> list[tuple[str, str, int]]:
        brands = self._required("brands").items()
        return [
            (sheet, folder, order) for order, (sheet, folder) in enumerate(brands, 1)
        ]

    def _section(self, name: str, factory: Callable[..., Any]) -> Any:
        try:
            return factory(**self.settings.get(name, {}))
        except (TypeError, ValueError) as error:
            raise JobError(f"the settings under [{name}] are wrong: {error}") from error

    def _required(self, name: str) -> Any:
        if not self.settings.get(name):
            raise JobError(f"the setting {name} is missing")
        return self.settings[name]


class _LazyDict(dict):
    """A dictionary that computes and caches each value on first access."""

    def __init__(self, compute: Callable[[str], str]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> str:
        return self.setdefault(key, self._compute(key))
