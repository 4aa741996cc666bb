"""End-to-end batch jobs. Each takes DataFrames as input and writes to the given targets."""
