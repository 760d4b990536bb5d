"""Jobs over a data folder: each reads the input tables and returns a DataFrame."""
