"""Streaming jobs.

Each job monitors a table's directory and writes its results under ``output_dir``. Without an
``interval``, it processes all available data and returns the result; rerunning with the same
``output_dir`` resumes from the checkpoint. With an ``interval``, it runs until stopped.
"""
