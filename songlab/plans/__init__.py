"""Runnable jobs: each function takes (spark, folder) where folder holds the song tables.

They read the Parquet tables, call the operators, and return a DataFrame;
jobs that also write files put them in a fresh folder under the session's
output root (see :mod:`songlab.session`).
"""
