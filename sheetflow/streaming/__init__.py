"""sheetflow streaming."""
