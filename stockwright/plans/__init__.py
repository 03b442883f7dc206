"""Predefined reports. Each takes a session and a folder of Parquet tables and returns a DataFrame.

A plan only wires operators to tables and supplies default settings. Plans that write a table accept
the destination as an argument, defaulting to a new folder under the cluster's shared folder.
The `sql/` folder contains reference implementations of the plans in plain SQL; see `cross_check`.
"""
