"""Sources: the workbook folder listing, decoded sheet rows, the dictionary and past manifests."""
