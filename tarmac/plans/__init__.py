"""Jobs: each takes a Spark session and the folder of store tables and returns a DataFrame."""
