"""Batch jobs that process raw input and write results to an output directory.

Each job takes DataFrames of lines or files. Its ``_from_files`` wrapper takes paths and serves as
the CLI entry point.
"""
