"""The consolidated dispensing table: by-name union of every read workbook, typed and enriched.

Plan shape: one scan of the sheet rows, a broadcast join to the per-file
layout table (each file's header positions for the unified column list),
projections that pick, trim, type and derive every column, and a broadcast
join to the de-duplicated dictionary. No data row is shuffled.

The columns are trimmed and typed as arrays, one for each role. Written out column
by column, these expressions give one generated method that is too long for
the JVM to compile, and interpreting it takes several times as long.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.config import RunConfig
from sheetflow.functions.dates import normalize_date, normalize_dates
from sheetflow.functions.numbers import coerce_numeric
from sheetflow.functions.text import normalize_key, trim_cell
from sheetflow.functions.times import NA_BAND, NA_TIME, after_hours_flag, hour_band, hour_of, normalize_time, normalize_times
from sheetflow.functions.weekday import iso_weekday
from sheetflow.operators.mapping import attach_codes, dedup_dictionary, load_dictionary
from sheetflow.operators.schema import (
    LINEAGE_COLUMN,
    ArticleColumn,
    consolidated_columns,
    select_article_column,
    standardize_names,
)
from sheetflow.sources.tables import Inputs
from sheetflow.sources.workbooks import WorkbookScan

log = logging.getLogger(__name__)

DERIVED = ("extension_17", "grupo_horas", "iso_dow", "codigo_iglobal")


class SchemaConflictError(ValueError):
    """The input already holds a column the run would add."""


#: Name of the key by which codes are joined, and the name that an input column so called has meanwhile.
KEY, OWN_KEY = "articulo_norm", "_own_articulo_norm"


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    name: str  # header name as repaired
    standard: str  # snake_case name, accents kept
    published: str  # name in the published dataset
    role: str  # date, time, numeric, text or added


def column_roles(roles: DataFrame) -> dict[str, str]:
    """column_name -> role from the typing configuration table (a few dozen rows)."""
    return {r["column_name"]: r["role"] for r in roles.select("column_name", "role").collect()}


def with_added_columns(frame: DataFrame, added: tuple[tuple[str, str], ...]) -> DataFrame:
    """``frame`` and a column for each (name, SQL expression), but those whose source ``frame`` lacks."""
    for name, rule in added:
        if name.lower() in map(str.lower, frame.columns):
            raise SchemaConflictError(f"the dataset already has a column {name!r}")
        try:
            frame = frame.withColumn(name, F.expr(rule))
        except AnalysisException as e:
            if not (e.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
            log.warning("added column %r left out, since its source is absent: %s", name, rule)
    return frame


class Consolidation:
    """Builds the consolidated table of one run and the per-row views derived from it."""

    def __init__(self, inputs: Inputs, cfg: RunConfig = RunConfig(), published_names: dict[str, str] | None = None):
        """``published_names`` (header name -> published name) overrides the naming of known columns,
        so that runs over different file sets can keep one stable naming."""
        self.inputs = inputs
        self.cfg = cfg
        self.scan = WorkbookScan(inputs.workbook_files, inputs.sheet_rows, cfg)
        self.published_names = published_names or {}

    # ---- schema -------------------------------------------------------------------------
    @cached_property
    def columns_df(self) -> DataFrame:
        return consolidated_columns(self.scan)

    @cached_property
    def roles(self) -> dict[str, str]:
        return column_roles(self.inputs.column_roles)

    @cached_property
    def specs(self) -> list[ColumnSpec]:
        named = standardize_names(self.columns_df, both=True)
        rows = sorted(named.collect(), key=lambda r: r["position"])
        specs = []
        for r in rows:
            name = r["column_name"]
            role = "added" if name == LINEAGE_COLUMN else self.roles.get(name, "text")
            if role == "added" and name != LINEAGE_COLUMN:
                role = "text"
            published = self.published_names.get(name, r["published_name"])
            specs.append(ColumnSpec(r["position"], name, r["standard_name"], published, role))
        clash = [s.name for s in specs if s.published in DERIVED]
        if clash:
            raise SchemaConflictError(f"input already holds columns the run adds: {clash}")
        return specs

    @cached_property
    def input_specs(self) -> list[ColumnSpec]:
        return [s for s in self.specs if s.name != LINEAGE_COLUMN]

    @cached_property
    def names(self) -> list[str]:
        return [s.name for s in self.specs]

    def published_name(self, name: str) -> str | None:
        for s in self.specs:
            if s.name == name:
                return s.published
        return None

    @cached_property
    def article(self) -> ArticleColumn | None:
        return select_article_column(self.names, self.cfg)

    # ---- rows ---------------------------------------------------------------------------
    @cached_property
    def located(self) -> DataFrame:
        """Data rows with ``_pos``: the 1-based header position of every consolidated input column
        in the row's own file (0 when the file lacks it), taken from the broadcast layout table."""
        specs = self.input_specs
        pos = F.array(*[F.array_position(F.col("names"), F.lit(s.name)) for s in specs]) if specs else F.array()
        return self.scan.data_rows(_pos=pos.cast("array<int>"))

    def _cell(self, position: Column) -> Column:
        """A row's trimmed text at a 1-based header position; null for position 0."""
        return F.when(position > 0, trim_cell(F.get(F.col("cells"), position - F.lit(1))))

    def _cells(self) -> Column:
        """A row's trimmed texts in consolidated column order.

        Few rows hold a tab, and trimming spaces alone takes a fraction of the time.
        """
        spaces_only = F.transform("_pos", lambda p: F.nullif(F.trim(F.get(F.col("cells"), p - F.lit(1))), F.lit("")))
        return F.when(F.contains(F.array_join("cells", ""), F.lit("\t")), F.transform("_pos", self._cell)).otherwise(spaces_only)

    @cached_property
    def aligned(self) -> DataFrame:
        """archivo_origen, _row, vals: each data row's trimmed texts in consolidated column order.

        ``vals`` is built with one array transform, which keeps the plan small
        for whole-row operations such as content digests.
        """
        return self.located.select(F.col("archivo").alias(LINEAGE_COLUMN), "_row", self._cells().alias("vals"))

    @cached_property
    def raw(self) -> DataFrame:
        """archivo_origen, _row and every input column as trimmed text under its published name.

        Each column is one array lookup into the row's cells at its file's
        position; ``_pos`` is kept so ``has_column`` can tell whether the row's
        file has a column.
        """
        cols = [F.col("archivo").alias(LINEAGE_COLUMN), F.col("_row")]
        for k, s in enumerate(self.input_specs):
            p = F.get(F.col("_pos"), k)
            cols.append(self._cell(p).alias(s.published))
        cols.append(F.col("_pos"))
        return self.located.select(*cols)

    def text(self, name: str) -> Column:
        """Raw trimmed text of an input column by header name; null literal when absent."""
        pub = self.published_name(name)
        return F.col(pub) if pub is not None and name != LINEAGE_COLUMN else F.lit(None).cast("string")

    def has_column(self, name: str) -> Column:
        """Whether the row's own file has the column."""
        for k, s in enumerate(self.input_specs):
            if s.name == name:
                return F.get(F.col("_pos"), k) > F.lit(0)
        return F.lit(False)

    def time_features(self, na_text: bool | None = None, hora: Column | None = None) -> dict[str, Column]:
        """hora_despacho, hour, extension_17 and grupo_horas from the dispensing time, by default read from its text."""
        na_text = self.cfg.na_text if na_text is None else na_text
        hora = normalize_time(self.text(self.cfg.time_column), self.cfg.rounding) if hora is None else hora
        hour = hour_of(hora)
        band = hour_band(hour)
        if na_text:
            has = self.has_column(self.cfg.time_column)
            hora = F.when(has, F.coalesce(hora, F.lit(NA_TIME))).otherwise(hora)
            band = F.when(has, F.coalesce(band, F.lit(NA_BAND))).otherwise(band)
        return {
            "hora_despacho": hora,
            "hour": hour,
            "extension_17": after_hours_flag(F.substring_index(hora, ":", 1).try_cast("decimal(38,0)"), self.cfg.after_hours_from),
            "grupo_horas": band,
        }

    def dispatch_date(self) -> Column:
        return normalize_date(self.text(self.cfg.date_column), self.cfg.excel_serials)

    @cached_property
    def dictionary(self) -> DataFrame:
        return dedup_dictionary(load_dictionary(self.inputs.article_dictionary))

    def mapped(self) -> DataFrame:
        """``raw`` with _articulo (text of the article column), articulo_norm and codigo_iglobal."""
        art = self.text(self.article.column_name) if self.article else F.lit(None).cast("string")
        return self._coded(self.raw.withColumn("_articulo", art))

    def _coded(self, frame: DataFrame) -> DataFrame:
        return attach_codes(frame.withColumn(KEY, normalize_key(F.col("_articulo"))), self.dictionary, self.cfg.broadcast_max_rows)

    @cached_property
    def _parsed(self) -> tuple[DataFrame, dict[tuple[str, str], Column]]:
        """Data rows with an array of typed values for each role, and the place of each (role, header) in it.

        The dispensing time and date are read as such whatever their roles, since features derive from them.
        The article's text also stands alone, so that counting mapped rows reads no other cell.
        """
        article = [self._cell(F.get("_pos", F.lit(k))) for k, s in enumerate(self.input_specs)
                   if self.article and s.name == self.article.column_name]
        frame = self.located.select(
            F.col("archivo").alias(LINEAGE_COLUMN), "_row", "_pos", self._cells().alias("vals"),
            (article[0] if article else F.lit(None).cast("string")).alias("_articulo"))
        parsers = {
            "date": (lambda texts: normalize_dates(texts, self.cfg.excel_serials), self.cfg.date_column),
            "time": (lambda texts: normalize_times(texts, self.cfg.rounding), self.cfg.time_column),
            "numeric": (lambda texts: F.transform(texts, coerce_numeric), None),
        }
        arrays, places = {}, {}
        for role, (parse, always) in parsers.items():
            members = [(k, s.name) for k, s in enumerate(self.input_specs) if s.role == role or s.name == always]
            if members:
                arrays[f"_{role}"] = parse(F.array(*[F.get("vals", F.lit(k)) for k, _ in members]))
                places |= {(role, name): F.get(f"_{role}", F.lit(i)) for i, (_, name) in enumerate(members)}
        return frame.withColumns(arrays) if arrays else frame, places

    def _standard_columns(self) -> list[str]:
        """Input columns and the derived ones whose source some file has; a warning names the others."""
        out = [s.published for s in self.specs]
        sources = {
            self.cfg.time_column: ["extension_17", "grupo_horas"], self.cfg.date_column: ["iso_dow"]}
        for source, derived in sources.items():
            if source in self.names:
                out += derived
            else:
                log.warning("no workbook has the column %r; left out: %s", source, ", ".join(derived))
        return out + ["codigo_iglobal"] * (self.article is not None)

    @cached_property
    def typed(self) -> DataFrame:
        """The consolidated, typed and mapped table with ``_row`` kept for ordering and audit.

        The metadata of each input column holds its header, which tells a later run where the
        column came from, whatever name it was published under.
        """
        frame, places = self._parsed
        texts = {s.name: F.get("vals", F.lit(k)) for k, s in enumerate(self.input_specs)}
        feats = self.time_features(hora=places.get(("time", self.cfg.time_column), F.lit(None).cast("string")))
        day = places.get(("date", self.cfg.date_column), F.lit(None).cast("date"))
        own = {KEY: OWN_KEY}
        coded = self._coded(frame.select(
            LINEAGE_COLUMN, "_row",
            *[places.get((s.role, s.name), texts[s.name]).alias(own.get(s.published, s.published)) for s in self.input_specs],
            feats["extension_17"].alias("extension_17"), feats["grupo_horas"].alias("grupo_horas"), iso_weekday(day).alias("iso_dow"),
            "_articulo",
        ))
        headers = {s.published: {"header": s.name} for s in self.specs}
        columns = [F.col(f"`{own.get(c, c)}`").alias(c, metadata=headers.get(c, {})) for c in self._standard_columns()]
        return with_added_columns(coded.select(*columns, "_row"), self.cfg.added_columns)

    def published(self) -> DataFrame:
        """The consolidated table exactly as published (no ``_row``)."""
        return self.typed.drop("_row")
