"""Column expressions shared by all jobs. They use only Spark's built-in functions, with no UDFs."""
