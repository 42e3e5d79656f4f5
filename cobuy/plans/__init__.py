"""Whole jobs over a data folder of Parquet tables.

Each function takes a session and the folder holding the tables (one
``<name>.parquet`` per table) plus the job's parameters, and returns the
result as a DataFrame. Jobs that must also leave files or tables behind write
them under the session's checkpoint folder or warehouse and say where.
"""
