from unittest import mock

import numpy as np
from snagmill.operators import sums

SCHEMA = "id bigint, label double, indices array<int>, weights array<double>"


def test_large_matrix_sum_shuffles_chunks_instead_of_cells(spark):
    matrix = np.arange(100_000.0).reshape(500, 200) % 7
    matrix[200:400] = 0
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "groupBy", autospec=True, side_effect=dataframe_cls.groupBy
    ) as group_by_spy:
        actual = sums.sum_batch_matrices(
            spark.range(0, 9, 1, 12), lambda batch: len(batch) * matrix, matrix.shape
        )
    assert (actual == 9 * matrix).all() and group_by_spy.call_args.args[
        0
    ].count() <= 9 * 4
