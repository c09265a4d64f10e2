import uuid

import pytest
from snagmill.plans.inputs import Inputs
from tests.helpers import append_source_file, read_rows


def test_empty_input_yields_zero_counts(spark, tiny, tmp_path):
    append_source_file(tmp_path, "complaints_raw", [])
    for name in ("facility_master", "service_events"):
        append_source_file(tmp_path, name, read_rows(tiny, name))
    inputs = Inputs.of(spark, tmp_path)
    assert (
        inputs.tallied_service_use("complaint_id")[1]
        == inputs.with_screening().tally
        == (0, 0)
    )
