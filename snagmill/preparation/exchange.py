"""Export reports as CSV for other systems and validate them on re-import."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snagmill.runtime import materialize, repartition_small_input
from snagmill.sources.csv_files import RAW_RECORD_COLUMN, read_csv_with_rejects
from snagmill.sources.schemas import SCHEMAS, get_column_names
from snagmill.sources.store import Store

RAW_EXPORT_PATH = "exchange/complaints_raw"
MALFORMED_RECORDS_PATH = "quarantine/csv_records"

_ID_COLUMNS = ("complaint_id", "arrival_no")


def round_trip_csv(store: Store, reports: DataFrame) -> DataFrame:
    """Write raw reports as CSV with a header and read them back with the declared schema.

    A record with a field that fails to parse as its type is flagged ``malformed``. All but its ID
    columns are set to null, and its raw text is written to quarantine.
    """
    export_dir = store.write_csv(RAW_EXPORT_PATH, repartition_small_input(reports))
    # Materialize all columns, because the CSV reader only validates the columns that a query selects.
    records = materialize(
        read_csv_with_rejects(store.spark, export_dir, SCHEMAS["complaints_raw"])
    )
    is_malformed = f"{RAW_RECORD_COLUMN} IS NOT NULL"
    store.write(
        MALFORMED_RECORDS_PATH,
        records.filter(is_malformed).select(*_ID_COLUMNS, RAW_RECORD_COLUMN),
    )
    value_columns = [
        name for name in get_column_names("complaints_raw") if name not in _ID_COLUMNS
    ]
    value_exprs = [
        f"IF({is_malformed}, NULL, {name}) AS {name}" for name in value_columns
    ]
    return records.selectExpr(
        *_ID_COLUMNS, f"{is_malformed} AS malformed", *value_exprs
    )
