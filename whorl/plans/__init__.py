"""Jobs: read the input tables under a root, run operators, replace output tables.

Each job takes the SparkSession, the folder holding the input tables, and
optionally the folder to write its output tables to (by default a fresh folder
under the session's shared checkpoint folder), and returns a DataFrame.
"""
