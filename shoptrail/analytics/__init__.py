"""Reports over events. Each function takes DataFrames and returns a DataFrame."""
