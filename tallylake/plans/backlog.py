"""Detect which bronze dates the nightly run still needs to merge, based on bronze file names."""

import datetime as dt
import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnull,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from tallylake.functions.dates import timestamp_literal
from tallylake.plans.lake import Lake


class Backlog:
    """Track changes to bronze since the last successful nightly run.

    Each run writes a checkpoint with a hash of each date's bronze and silver file names, and the
    latest load timestamp as a watermark. Checkpoints are stored in the silver folder, so they are
    deleted with it. If the checkpoint has different ``settings``, every date is merged again.
    """

    def __init__(self, lake: Lake, settings: str):
        self._lake, self._settings = lake, settings
        self._folder = lake.silver.folder / "_merged"
        latest_path = max(self._folder.glob("*.json"), key=str, default=None)
        self._number = (
            int(latest_path.name.removesuffix(".json")) + 1 if latest_path else 1
        )
        self._note = json.loads(latest_path.read_text()) if latest_path else {}
        self._merged = (
            self._note["dates"] if self._note.get("settings") == settings else {}
        )
        self._seen: dict[str, int] = {}

    def changed_dates(self) -> list[dt.date | None]:
        """Return the dates with added or removed files, without opening any file."""
        self._seen = _hash_file_names(self._lake.bronze.files())
        return _parse_dates(
            {day for day, _ in self._seen.items() ^ self._merged.items()}
        )

    def unmerged_rows(self, dates: Collection[dt.date | None]) -> DataFrame:
        """Return the bronze rows for ``dates``, excluding those known to be merged already.

        A date's earlier loads are skipped only if its bronze and silver files match the checkpoint.
        """
        bronze = self._lake.bronze
        df = self._lake.bronze.read(dates)
        if not self._merged or not bronze.date_folders(dates):
            return df
        watermark = timestamp_literal(
            dt.datetime.fromisoformat(self._note["newest_load"])
        )
        is_prior_load = (col("load_timestamp") <= watermark) | isnull("load_timestamp")
        files = (
            df.filter(is_prior_load)
            .select("date_reported", "_metadata.file_path")
            .distinct()
        )
        # file_path is a URI in which "+" is literal, so escape it before decoding.
        path = url_decode(replace("file_path", lit("+"), lit("%2B")))
        silver_hashes = _hash_file_names(self._lake.silver.files())
        saved_silver_hashes = self._note.get("silver", {})
        invalidated_dates = [
            day
            for day, bronze_hash in _hash_file_names(
                files.withColumn("path", path)
            ).items()
            if (bronze_hash, silver_hashes.get(day, 0))
            != (self._merged.get(day), saved_silver_hashes.get(day))
        ]
        return df.filter(~is_prior_load).union(
            bronze.read(_parse_dates(invalidated_dates)).filter(is_prior_load)
        )

    def newest_load(self) -> dt.datetime:
        """Return an upper bound on stored load timestamps. Only the first run scans full tables."""
        if self._note:
            watermark = dt.datetime.fromisoformat(self._note["newest_load"])
            loads_df = self._lake.bronze.read(self.changed_dates())
        else:
            watermark = dt.datetime.min
            tables = (self._lake.bronze, self._lake.silver)
            bronze_df, silver_df = (
                table.read().select("load_timestamp") for table in tables
            )
            loads_df = bronze_df.union(silver_df)
        return max(
            watermark, loads_df.agg(F.max("load_timestamp")).first()[0] or watermark
        )

    def settle(self, watermark: dt.datetime) -> None:
        """Record that bronze, as of the last ``changed_dates`` call, is merged and published."""
        checkpoint = {
            "settings": self._settings,
            "newest_load": str(watermark),
            "dates": self._seen,
        }
        checkpoint["silver"] = _hash_file_names(self._lake.silver.files())
        with self._folder.work_folder() as staging_dir:
            (staging_dir / "note").create(json.dumps(checkpoint))
            (staging_dir / "note").move_to(self._folder / f"{self._number:08}.json")


def _hash_file_names(files: DataFrame) -> dict[str, int]:
    names_hash = bit_xor(xxhash64(substring_index("path", "/", -3)))
    hashes = files.groupBy("date_reported").agg(names_hash).collect()
    return {str(day or ""): value for day, value in hashes}


def _parse_dates(days: Collection[str]) -> list[dt.date | None]:
    return [dt.date.fromisoformat(day) if day else None for day in sorted(days)]
