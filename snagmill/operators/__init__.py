"""Generic distributed operators, independent of the report domain."""
