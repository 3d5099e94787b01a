"""Read, validate and clean uploaded files and spreadsheet rows for the Bronze layer."""
