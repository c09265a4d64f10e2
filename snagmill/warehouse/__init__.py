"""Star and snowflake schema warehouses, plus the data marts and dashboards built on the cleaned reports."""
