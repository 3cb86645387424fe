"""Data sources read by month label: raw trip files, labelled tables and lake layers (via ``Layer``)."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbcast.errors import MissingMonthError, require_columns
from curbcast.functions.months import normalize_month_label
from curbcast.operators.layouts import union_layouts
from curbcast.operators.relational import union_all
from curbcast.runtime import collect_small
from curbcast.sources.files import Folder

# One month, several months, or None for all. Both YYYY_MM and YYYY-MM are accepted.
MonthSelection = str | Sequence[str] | None

MONTHLY_FILE_PATTERN = re.compile(r"(?![_.])(?:.*\D)?(\d{4}[-_]\d{2})\.parquet")


def to_month_list(selection: str | Sequence[str]) -> list[str]:
    """Convert a single month or a sequence of months to a list."""
    return [selection] if isinstance(selection, str) else list(selection)


def resolve_month_labels(
    selection: MonthSelection, known_labels: Sequence[str] = ()
) -> list[str] | None:
    """Return the distinct normalized month labels, or None for all. Labels in ``known_labels`` are used as is."""
    if selection is None:
        return None
    return sorted(
        {
            month if month in known_labels else normalize_month_label(month)
            for month in to_month_list(selection)
        }
    )


@dataclass(frozen=True, eq=False)
class Layout:
    """The data for a group of months that share a schema."""

    name: str
    months: tuple[str, ...]
    rows: DataFrame


class MonthlyData(ABC):
    """A data source with a ``month`` column, whose schema may vary by month."""

    name: str
    # Whether the data is materialized, so that rereading it is a scan with no recomputation.
    is_stored = True

    @abstractmethod
    def months(self) -> list[str]:
        """Return all available month labels, sorted."""

    @abstractmethod
    def layouts(self, months: Sequence[str]) -> list[Layout]:
        """Return the layouts for the given months, each read with its own schema."""

    def months_among(self, labels: Sequence[str]) -> list[str]:
        """Return the available subset of ``labels``. This may be cheaper than listing all months."""
        return [month for month in self.months() if month in labels]

    def interrupted_months(self) -> list[str]:
        """Return the months left unreadable by an interrupted job."""
        return []

    def resolve(self, selection: MonthSelection = None) -> list[str]:
        """Resolve a month selection to a list of labels.

        Raises ``MissingMonthError`` if a requested month is missing, or if all are selected and any is incomplete.
        """
        if selection is None:
            if interrupted := self.interrupted_months():
                raise MissingMonthError(
                    f"{self.name} was left unfinished in {', '.join(interrupted)}; build it again"
                )
            return self.months()
        available = self.months_among(
            [*to_month_list(selection), *resolve_month_labels(selection)]
        )
        labels = resolve_month_labels(selection, available)
        if missing := [label for label in labels if label not in available]:
            existing_months = ", ".join(self.months()) or "none"
            raise MissingMonthError(
                f"{self.name} has no month {', '.join(missing)}; it has {existing_months}"
            )
        return labels

    def required_layouts(self, months: Sequence[str]) -> list[Layout]:
        """Return ``layouts`` for jobs that need at least one schema, raising ``MissingMonthError`` if there are none."""
        layouts = self.layouts(months)
        if not layouts:
            raise MissingMonthError(f"{self.name} has no month to read")
        return layouts

    def whole_months(self, months: Sequence[str]) -> list[Layout]:
        """Regroup ``required_layouts`` so that each month is in a single DataFrame, as months are written in full."""
        layouts = self.required_layouts(months)
        months_by_layouts = defaultdict(list)
        for month in months:
            months_by_layouts[
                tuple(layout for layout in layouts if month in layout.months)
            ].append(month)
        return [
            Layout(
                " + ".join(layout.name for layout in source_layouts),
                tuple(group),
                union_layouts(
                    [
                        layout.rows.where(col("month").isin(group))
                        for layout in source_layouts
                    ]
                ),
            )
            for source_layouts, group in months_by_layouts.items()
        ] or layouts

    def read(self, months: MonthSelection = None) -> DataFrame:
        """Read the selected months into one DataFrame. Columns missing from a month are filled with nulls."""
        return union_all(
            layout.rows for layout in self.required_layouts(self.resolve(months))
        )


class LabelledTables(MonthlyData):
    """Named tables labelled by a ``month`` column. A month may span multiple tables."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        for name, df in tables.items():
            require_columns(df.columns, ["month"], name)
        self.name = " + ".join(tables)
        self.tables = dict(tables)
        # Cache of the table names for each month looked up so far, and whether it covers all months.
        self._holders: dict[str, set[str]] = {}
        self._knows_all = False

    def months(self) -> list[str]:
        if not self._knows_all:
            self._look_for(None)
            self._knows_all = True
        return sorted(
            month for month, table_names in self._holders.items() if table_names
        )

    def months_among(self, labels: Sequence[str]) -> list[str]:
        if not self._knows_all and (
            uncached_labels := sorted(set(labels) - self._holders.keys())
        ):
            self._look_for(uncached_labels)
        return sorted({label for label in labels if self._holders.get(label)})

    def layouts(self, months: Sequence[str]) -> list[Layout]:
        available, layouts = self.months_among(months), []
        for name, df in self.tables.items():
            table_months = tuple(
                month for month in available if name in self._holders[month]
            )
            layouts.append(
                Layout(name, table_months, df.where(col("month").isin(*table_months)))
            )
        return [layout for layout in layouts if layout.months] or layouts

    def _look_for(self, labels: Sequence[str] | None) -> None:
        tagged_df = union_all(
            df.select(lit(name).alias("name"), "month")
            for name, df in self.tables.items()
        )
        if labels is not None:
            tagged_df = tagged_df.where(
                col("month").isin(*labels) | col("month").isNull()
            )
        tables_by_month = {label: set() for label in labels or ()}
        for name, month in collect_small(tagged_df.distinct()):
            if month is None:
                raise MissingMonthError(f"{name} has rows without a month label")
            tables_by_month.setdefault(month, set()).add(name)
        self._holders |= tables_by_month


class DerivedMonthlyData(MonthlyData):
    """An unmaterialized view that transforms another source on read, for example from trips to features."""

    is_stored = False

    def __init__(
        self, source: MonthlyData, transform: Callable[[list[DataFrame]], DataFrame]
    ):
        self.name = source.name
        self._source = source
        self._transform = transform

    def months(self) -> list[str]:
        return self._source.months()

    def months_among(self, labels: Sequence[str]) -> list[str]:
        return self._source.months_among(labels)

    def interrupted_months(self) -> list[str]:
        return self._source.interrupted_months()

    def layouts(self, months: Sequence[str]) -> list[Layout]:
        df = self._transform(
            [layout.rows for layout in self._source.required_layouts(months)]
        )
        return [Layout(self.name, tuple(months), df)]


class MonthlyFiles(MonthlyData):
    """A directory of published Parquet files, labelled by the month suffix in each file name.

    For example, ``trips_2016-01.parquet`` contains month ``2016_01``. Each may also be a directory of part files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.name = str(path)
        self._folder = Folder(spark, path)

    def _labels(self) -> dict[str, str]:
        matches = (
            MONTHLY_FILE_PATTERN.fullmatch(name) for name in self._folder.names()
        )
        return {match[0]: normalize_month_label(match[1]) for match in matches if match}

    def months(self) -> list[str]:
        return sorted(set(self._labels().values()))

    def layouts(self, months: Sequence[str]) -> list[Layout]:
        return [
            self._layout(name, month)
            for name, month in self._labels().items()
            if month in months
        ]

    def _layout(self, name: str, month: str) -> Layout:
        df = self._folder.spark.read.parquet(f"{self._folder.path}/{name}").drop(
            "month"
        )
        return Layout(name, (month,), df.select(lit(month).alias("month"), "*"))


def open_raw(spark: SparkSession, paths: Sequence[str]) -> MonthlyData:
    """Open raw trips from a single directory of monthly files, or from Parquet tables with a ``month`` column."""
    for path in paths:
        if not Folder(spark, path).names():
            raise MissingMonthError(f"there are no trips at {path}")
    if (
        len(paths) == 1
        and not Folder(spark, paths[0]).is_file()
        and (files := MonthlyFiles(spark, paths[0])).months()
    ):
        return files
    return LabelledTables({path: spark.read.parquet(path) for path in paths})
