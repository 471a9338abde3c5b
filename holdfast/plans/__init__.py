"""Batch jobs.

A job is a function that takes ``(spark, data_dir)``, reads tables from ``data_dir`` and returns a
DataFrame. Jobs that write output also take ``output_dir``; see
:class:`holdfast.sources.workspace.Workspace`. Each module lists its jobs in ``__all__``.
"""
