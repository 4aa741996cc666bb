"""NumPy kernels that this package's operators run on bounded-size batches of data."""
