"""DataFrame-to-DataFrame operators. Each keeps to built-in Spark expressions."""
