"""Batch jobs that read tables from input paths and write results to output paths."""
