"""Batch jobs that read an input and publish files or tables to an output directory."""
