"""Jobs over the tables in one folder: each takes (spark, folder) and returns a DataFrame."""
