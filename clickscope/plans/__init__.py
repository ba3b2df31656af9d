"""Jobs: each reads raw tables from a data folder and returns its result DataFrame."""
