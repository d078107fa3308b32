"""The layout of the file store. Paths are relative to its root, and by default are:

landing/<country>/<workbook>
transformed/<brand folder>/<workbook name>.csv
archive_landing/<day>/<country>/<workbook>
archive_transformed/<day>/<brand folder>/<workbook name>.csv
"""

import datetime as dt
import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    upper,
    when,
)

from tallylake.functions import ColumnLike, as_column


def file_name(path: ColumnLike = "file_path") -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def is_under(*folders: str, path: ColumnLike = "file_path") -> Column:
    """Check if the path is under any of the given folders."""
    return as_column(path).rlike(rf"\A{_alternation_pattern(folders)}/")


def file_name_contains_date(day: dt.date, path: ColumnLike = "file_path") -> Column:
    """Check if the file name contains the given date in yyyyMMdd format."""
    return file_name(path).contains(f"{day:%Y%m%d}")


@dataclass(frozen=True)
class StoreLayout:
    """The store's four areas, which may be several levels deep, and its file extensions."""

    landing: str = "landing"
    transformed: str = "transformed"
    landing_archive: str = "archive_landing"
    transformed_archive: str = "archive_transformed"
    workbook_extensions: Sequence[str] = (".xlsx", ".xls", ".xlsm")
    csv_extension: str = ".csv"

    def __post_init__(self):
        for inner, outer in itertools.permutations(self.areas, 2):
            if f"{inner}/".startswith(f"{outer}/") or not all(inner.split("/")):
                raise ValueError(
                    f"{inner!r} must be a plain folder name outside {outer!r}"
                )

    @property
    def areas(self) -> tuple[str, str, str, str]:
        """The landing and transformed areas, followed by their archives."""
        return (
            self.landing,
            self.transformed,
            self.landing_archive,
            self.transformed_archive,
        )

    def area(self, path: ColumnLike = "file_path") -> Column:
        """Return the area containing the path, or an empty string if there is none."""
        return regexp_extract(path, rf"\A{_alternation_pattern(self.areas)}/", 1)

    def part(self, index: int, path: ColumnLike = "file_path") -> Column:
        """Return the path segment at a zero-based index below the area; null if out of range."""
        return get(self._parts(path), index)

    def depth(self, path: ColumnLike = "file_path") -> Column:
        """Return the number of path segments below the area."""
        return size(self._parts(path))

    def is_filed(self, path: ColumnLike = "file_path") -> Column:
        """Check if the file is in a subfolder of an area."""
        return as_column(path).rlike(rf"\A{_alternation_pattern(self.areas)}/[^/]*/")

    def is_workbook(self, path: ColumnLike = "file_path") -> Column:
        """Check if the path has a workbook extension (case-insensitive)."""
        return as_column(path).rlike(_extension_pattern(*self.workbook_extensions))

    def is_csv(self, path: ColumnLike = "file_path") -> Column:
        """Check if the path has the CSV extension (case-insensitive)."""
        return as_column(path).rlike(_extension_pattern(self.csv_extension))

    def is_run_input(self, path: ColumnLike = "file_path") -> Column:
        """Check if the path is a landed workbook or a CSV file in the transformed area."""
        is_landed_workbook = is_under(self.landing, path=path) & self.is_workbook(path)
        return is_landed_workbook | (
            is_under(self.transformed, path=path) & self.is_csv(path)
        )

    def is_convertible(self, path: ColumnLike = "file_path") -> Column:
        """Check if the file is eligible for conversion: a workbook in a country's landing folder."""
        return (
            is_under(self.landing, path=path)
            & self.is_filed(path)
            & self.is_workbook(path)
        )

    def is_loadable(
        self, folders: Sequence[str], path: ColumnLike = "file_path"
    ) -> Column:
        """Check if the file is eligible for the bronze load: a CSV directly in a brand folder."""
        pattern = rf"\A{re.escape(self.transformed)}/[^/]+/[^/]*{re.escape(self.csv_extension)}\z"
        return as_column(path).rlike(pattern) & self.part(0, path).isin(list(folders))

    def is_of_country(self, country: str, path: ColumnLike = "file_path") -> Column:
        """Check if the path is in the given country's landing folder (case-insensitive)."""
        matches_country = upper(self.part(0, path)) == upper(lit(country))
        return is_under(self.landing, path=path) & matches_country

    def csv_name(self, workbook_path: ColumnLike = "file_path") -> Column:
        """Return the file name shared by all CSV files converted from a workbook."""
        stem = regexp_replace(
            file_name(workbook_path), _extension_pattern(*self.workbook_extensions), ""
        )
        return concat(stem, lit(self.csv_extension))

    def csv_path(self, folder: ColumnLike, name: ColumnLike) -> Column:
        """Return a CSV file's staging path for the bronze load; null if the folder is null."""
        return concat(lit(f"{self.transformed}/"), folder, lit("/"), name)

    def day_archives(self, day: dt.date) -> tuple[str, str]:
        """Return the workbook and CSV archive folders for a date."""
        return f"{self.landing_archive}/{day}", f"{self.transformed_archive}/{day}"

    def archive_path(self, day: dt.date, path: ColumnLike = "file_path") -> Column:
        """Return a processed file's archive path for a date; null if it is not in a subfolder."""
        workbook_dir, csv_dir = self.day_archives(day)
        archive_dir = when(is_under(self.landing, path=path), workbook_dir).otherwise(
            csv_dir
        )
        target_path = concat_ws("/", archive_dir, self.part(0, path), file_name(path))
        return when(self.is_filed(path), target_path)

    def _parts(self, path: ColumnLike) -> Column:
        return split(
            regexp_replace(path, rf"\A{_alternation_pattern(self.areas)}/", ""), "/"
        )


DEFAULT_LAYOUT = StoreLayout()


def _alternation_pattern(literals: Sequence[str]) -> str:
    return f"({'|'.join(map(re.escape, literals))})"


def _extension_pattern(*extensions: str) -> str:
    return rf"(?i){_alternation_pattern(extensions)}\z"
