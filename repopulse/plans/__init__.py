"""Jobs over the landed tables. Each job takes (spark, data_dir) and returns a DataFrame."""
