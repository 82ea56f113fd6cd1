"""Batch jobs that write outputs.

Each job takes its input and an output directory, and returns the `Release` it published there. Outputs
are published atomically, so a job is safe to rerun at any time, including after an interruption.
"""
