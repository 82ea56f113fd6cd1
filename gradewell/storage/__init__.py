"""Storage of intermediate results and publishing of job outputs."""
