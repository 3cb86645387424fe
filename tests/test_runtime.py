"""Tests for the cluster runtime helpers."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from curbcast import runtime
from curbcast.errors import InvalidSettingError, RowCountError
from tests.helpers import rows_of


def session_stub(master, checkpoint_dir):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folders_use_configured_checkpoint_dir():
    session = session_stub("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_folder(session, "lake").startswith(
        "hdfs:///shared/curbcast-lake-"
    )
    assert runtime.new_scratch_folder(session, "lake") != runtime.new_scratch_folder(
        session, "lake"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_stub(master, None))


def test_local_session_gets_default_checkpoint_dir():
    session = session_stub("local[2]", None)
    checkpoint_dir = runtime.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("limit, hinted", [(5, True), (4, False)])
def test_broadcast_if_small_hints_only_within_limit_and_preserves_rows(
    spark, capsys, limit, hinted
):
    lookup_df = runtime.broadcast_if_small(spark.range(5), max_rows=limit)
    lookup_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
    assert rows_of(spark.range(9).join(lookup_df, "id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_collect_small_raises_above_limit_instead_of_truncating(spark):
    with pytest.raises(RowCountError):
        runtime.collect_small(spark.range(5), max_rows=4)


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert runtime.run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2], 2
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, lambda divisor: 1 / divisor, [1, 0], 2)
