"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

A job that writes takes ``output_dir``, the root of a table store. Without one it starts a new store
in the cluster's shared folder. The ``sql`` folder restates the results in plain SQL for the tests.
"""
