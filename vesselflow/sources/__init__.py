"""Source readers for CSV files, zip archives, catalogues and recorded feeds."""
