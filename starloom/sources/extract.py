"""Extracting the primary source (required) and the legacy source (all or nothing).

Every table is checked against its declared schema before its data is read: a missing table or a
required column that is absent or of an incompatible type fails at once. Required columns are cast
to their declared types; extra columns are kept as they are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.sources.tables import (LEGACY_TABLES, PRIMARY_TABLES, FileSource,
                                     TableSource)

log = logging.getLogger(__name__)


class SchemaMismatchError(RuntimeError):
    """A source table lacks a required column or holds it in an incompatible type."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_TEXT = (T.StringType, T.VarcharType, T.CharType)
_TIME = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if type(actual) is type(wanted):
        return True
    if isinstance(wanted, _NUMERIC):
        return isinstance(actual, _NUMERIC)
    if isinstance(wanted, _TIME):
        return isinstance(actual, _TIME)
    if isinstance(wanted, _TEXT):
        return isinstance(actual, _TEXT + _NUMERIC)
    if isinstance(wanted, T.BooleanType):
        return isinstance(actual, T.BooleanType)
    return False


TEXT_FORMATS = ("csv", "json", "text")


def conform_to_schema(df: DataFrame, declared: T.StructType, table: str, text_source: bool = False) -> DataFrame:
    """Check ``df`` against ``declared`` and cast the declared columns; keep extra columns.

    A text-based source (CSV, JSON) holds every value as text, so there any declared type is
    accepted and cast; under ANSI mode a value that does not parse raises instead of becoming
    null.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    casts = {}
    for want in declared.fields:
        have = actual.get(want.name.lower())
        if have is None:
            raise SchemaMismatchError(f"{table}: required column {want.name!r} is missing")
        from_text = text_source and isinstance(have.dataType, _TEXT)
        if not from_text and not _compatible(have.dataType, want.dataType):
            raise SchemaMismatchError(
                f"{table}: column {want.name!r} is {have.dataType.simpleString()}, "
                f"expected {want.dataType.simpleString()}")
        if have.dataType != want.dataType:
            casts[have.name] = F.col(f"`{have.name}`").cast(want.dataType)
    return df.withColumns(casts) if casts else df


class TablesOnUse(Mapping):
    """Tables by role, opened when first used: each by itself, or all at once if ``together``."""

    def __init__(self, roles: list[str], open_tables: Callable[[list[str]], dict[str, DataFrame]], together: bool = False):
        self._closed, self._open_tables, self._together = list(roles), open_tables, together
        self._tables: dict[str, DataFrame] = {}

    def _open(self, roles: list[str]) -> None:
        if roles:
            self._tables.update(self._open_tables(roles))
            self._closed = [r for r in self._closed if r not in roles]

    def __getitem__(self, role: str) -> DataFrame:
        if role in self._closed:
            self._open(self._closed if self._together else [role])
        return self._tables[role]

    def __iter__(self) -> Iterator[str]:
        self._open(self._closed)
        return iter(self._tables)

    def __len__(self) -> int:
        self._open(self._closed)
        return len(self._tables)

    def __bool__(self) -> bool:
        return bool(self._closed and not self._together) or len(self) > 0


@dataclass
class Sources:
    """The extracted tables: the primary source by role, and the legacy source (maybe empty)."""

    primary: Mapping[str, DataFrame]
    legacy: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def has_legacy(self) -> bool:
        return bool(self.legacy)


def _open_tables(spark: SparkSession, source: TableSource, roles: list[str], declared: dict[str, T.StructType],
                 materialize: bool = False) -> dict[str, DataFrame]:
    """Locate and check several tables at a time; the first failure raises."""
    text = getattr(source, "fmt", None) in TEXT_FORMATS

    def open_table(role: str) -> DataFrame:
        df = conform_to_schema(source.read(spark, role), declared[role], source.describe(role), text)
        if materialize:
            df.agg(F.max(F.xxhash64(*df.columns))).collect()
        return df

    with ThreadPoolExecutor(max_workers=8) as pool:
        return dict(zip(roles, pool.map(open_table, roles)))


def extract(spark: SparkSession, source: TableSource, roles: list[str] | None = None,
            declared: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Read the primary tables whole; any missing or mismatched table raises at once."""
    return _open_tables(spark, source, roles or list(PRIMARY_TABLES), declared or schemas.PRIMARY)


def extract_optional(spark: SparkSession, source: TableSource | None, roles: list[str] | None = None,
                     declared: dict[str, T.StructType] | None = None,
                     materialize: bool = False) -> dict[str, DataFrame]:
    """Read every legacy table, or none: any failure returns ``{}`` and the run goes on.

    All tables are resolved (located and schema-checked) before any is returned, so a failure
    cannot surface later in the middle of a load. ``materialize=True`` additionally reads every
    column of each table inside the guard, for damage that only shows when data is decoded.
    """
    if source is None:
        return {}
    try:
        return _open_tables(spark, source, roles or list(LEGACY_TABLES), declared or schemas.LEGACY, materialize)
    except Exception as exc:  # any unreadable or mismatched legacy table
        log.warning("legacy source unreadable, continuing with the primary source alone: %s", exc)
        return {}


def read_sources(spark: SparkSession, primary: TableSource | str,
                 legacy: TableSource | str | None = None, use_legacy: bool = True) -> Sources:
    """Both sources, for reports: a primary table is opened when a plan first uses it, the legacy ones together.

    A folder path means Parquet files named after the default tables.
    """
    if isinstance(primary, str):
        root = primary
        primary = FileSource(root, dict(PRIMARY_TABLES))
        if legacy is None and use_legacy:
            legacy = FileSource(root, dict(LEGACY_TABLES))
    if isinstance(legacy, str):
        legacy = FileSource(legacy, dict(LEGACY_TABLES))
    tables = TablesOnUse(list(PRIMARY_TABLES), lambda roles: extract(spark, primary, roles))
    if not use_legacy or legacy is None:
        return Sources(tables)
    return Sources(tables, TablesOnUse(list(LEGACY_TABLES), lambda roles: extract_optional(spark, legacy, roles), together=True))
