"""Predefined queries and jobs over the standard input tables.

Each name in a module's ``__all__`` is a function that takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that write output also accept ``output_dir``, which defaults to a scratch directory.
"""
