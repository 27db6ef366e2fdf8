"""Runnable jobs: each reads a folder of subscriber tables and returns a DataFrame.

Every function here takes (spark, tables_dir); the operators they call are
plain DataFrame functions that can be reused on other inputs.
"""
