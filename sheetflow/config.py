"""Run configuration: column roles, thresholds and writer options.

Every value here has a pharmacy-dispensing default; a run can override any of
them by building its own ``RunConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Spanish weekday names, Monday (ISO day 1) to Sunday (ISO day 7).
WEEKDAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

# Fixed standard names for three input columns; all others are snake-cased.
NAME_OVERRIDES = {
    "N°": "numero_fila",
    "NUMERO RCETA": "numero_receta",
    "ARTICULO": "articulo_original",
}

# Accented Latin letters and their base letters, used to fold published column names.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçýÿÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuncyyAAAAAAEEEEIIIIOOOOOUUUUNCY"

# Label given to rows without a standard code when a run asks for one.
UNMAPPED_LABEL = "SIN_HOMOLOGAR"


@dataclass(frozen=True)
class WriterOptions:
    """Parquet writer settings of the published dataset."""

    compression: str = "snappy"
    row_group_rows: int = 10_000
    page_size_bytes: int = 1 << 20
    dictionary: bool = True
    statistics: bool = True


@dataclass(frozen=True)
class RunConfig:
    """Everything a consolidation run needs to know besides its inputs."""

    input_folder: str = "datos_entrada"
    workbook_suffix: str = ".xlsx"
    preamble_rows: int = 8
    data_sheet: int = 1
    period_label: str = "Periodo:"
    establishment_label: str = "Establecimiento:"
    time_column: str = "HORA DESPACHO"
    date_column: str = "FECHA DESPACHO"
    branch_column: str = "SUCURSAL"
    quantity_column: str = "CANTIDAD DESPACHADA"
    prescription_column: str = "NUMERO RCETA"
    lot_column: str = "LOTE"
    expiry_column: str = "FECHA VENCIMIENTO"
    issue_column: str = "FECHA GENERACION RECETA"
    age_column: str = "EDAD AÑOS"
    patient_column: str = "RUT"
    after_hours_from: int = 17
    article_patterns: tuple = ("ARTICULO",)
    article_column: str | None = None
    hash_columns: int = 3
    rounding: str = "floor"
    na_text: bool = False
    excel_serials: bool = False
    #: Columns added to the published ones, in order: (name, SQL expression over the columns before it).
    added_columns: tuple[tuple[str, str], ...] = ()
    #: Limits of what is broadcast: rows of narrow tables, and bytes of the workbooks' layouts.
    broadcast_max_rows: int = 2_000_000
    broadcast_max_bytes: int = 256 << 20
    writer: WriterOptions = field(default_factory=WriterOptions)
