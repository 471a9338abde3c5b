"""NumPy and Arrow kernels for the bounded-size batches that Spark passes to a task."""
