"""Writers of the published dataset and its audit files, with staging and verified promotion."""
