"""Batch jobs that read their inputs, write their results and report on the run."""
