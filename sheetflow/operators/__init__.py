"""sheetflow operators."""
