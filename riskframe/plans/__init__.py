"""Whole jobs over a folder of named tables.

Every job here takes ``(spark, tables_dir, ...)``, reads the tables it needs
from ``tables_dir`` and returns a DataFrame; jobs that also write (training
tables, models, run records) take an output folder and default to a fresh
folder in the shared workspace. They refuse to write over existing output,
except the training-table build and the CSV round trips, whose job is to
replace earlier output.
"""
