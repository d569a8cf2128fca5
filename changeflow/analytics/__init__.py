"""Report functions that transform event, message or gold DataFrames into a result DataFrame."""
