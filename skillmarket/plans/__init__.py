"""Batch jobs that compose operators, write the results and report run metrics. All are safe to rerun."""
