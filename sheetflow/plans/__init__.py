"""sheetflow plans."""
