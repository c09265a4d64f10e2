import pytest

from snagmill.operators import sieves
from snagmill.plans.inputs import Inputs
from tests.helpers import assert_same_rows, settings


def count_shuffled_rows_with_column(column: str, df) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include the column. AQE must be disabled."""

    def count_shuffled_rows(plan) -> int:
        shuffles_column = (
            plan.nodeName() == "Exchange" and f"{column}#" in plan.output().toString()
        )
        rows_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return count_shuffled_rows(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("longs, share", [(sieves.BITMAP_LONGS, 0.5), (2, 1.5)])
def test_prefilter_shuffles_only_candidate_rows_and_preserves_verdicts(
    spark, rough, monkeypatch, longs, share
):
    monkeypatch.setattr(sieves, "BITMAP_LONGS", longs)
    inputs = Inputs(spark, rough)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        validated_df = inputs.screened(wide=True)
        assert (
            0
            < count_shuffled_rows_with_column("complaint_text", validated_df)
            < share * validated_df.count()
        )
        assert_same_rows(validated_df, inputs.screened())
