"""Reports on the catalog and the landing data. Each report takes and returns DataFrames."""
