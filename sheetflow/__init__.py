"""sheetflow: consolidate folders of spreadsheet exports into one audited Parquet dataset on Spark."""

__version__ = "0.1.0"
