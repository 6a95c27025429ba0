"""Batch jobs that read input directories and write output directories with a completion marker."""
