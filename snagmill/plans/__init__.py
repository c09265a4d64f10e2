"""Job entry points. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that write data also take ``output``, the root directory of a `snagmill.sources.store.Store`. If it
is omitted, they write to a new directory in the shared scratch space.
"""
