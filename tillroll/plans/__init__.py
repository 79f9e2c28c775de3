"""Jobs: each reads a data folder and returns the DataFrame it publishes."""
