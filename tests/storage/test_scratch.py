from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starloom.storage.scratch import (
    pin,
    materialise_result,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support.frames import collect_sorted_rows


def make_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.side_effect = {"spark.sql.warehouse.dir": "file:/catalog"}.get
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_pin_materialises_stable_rows_in_checkpoint_dir(spark):
    pinned_df = pin(spark.range(3).select(F.current_timestamp().alias("now")))
    assert collect_sorted_rows(pinned_df) == collect_sorted_rows(
        pinned_df.select("now")
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in pinned_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark, "outer"))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        inner_dir = Path(create_scratch_folder(spark, "inner"))
        assert inner_dir.is_dir()
        raise ZeroDivisionError
    assert outer_dir.is_dir()
    assert not inner_dir.exists()


def test_materialised_result_survives_cleanup_of_intermediate_data(spark):
    intermediate_dirs = []

    def compute():
        intermediate_dirs.append(Path(create_scratch_folder(spark, "step")))
        return pin(spark.range(3)).where("id > 0")

    assert collect_sorted_rows(materialise_result(spark, compute)) == [(1,), (2,)]
    assert not intermediate_dirs[0].exists()


def test_local_mode_falls_back_to_warehouse_dir():
    assert (
        get_checkpoint_dir(make_session_without_checkpoint_dir("local[2]"))
        == "file:/catalog"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir(master))
