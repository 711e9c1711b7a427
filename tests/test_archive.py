"""Tests for the poll archive, which is partitioned by cycle so listing cycles needs no scan."""

import json
import re
from unittest.mock import patch

import pytest

from keelwatch import cli
from keelwatch.operators.history import diff_history
from keelwatch.queries import polls
from keelwatch.schemas import POLL
from keelwatch.sources.archive import PollArchive, archive_polls
from keelwatch.sources.files import Folder
from tests.helpers import at, row_multiset, make_df, append_file, shipment


def make_polls_df(spark, *cycle_ids: int):
    return make_df(spark, POLL, [shipment("EM1", cycle_id) for cycle_id in cycle_ids])


def test_empty_partitions_are_not_listed_as_polls(spark, tmp_path):
    archive_polls(make_polls_df(spark, 1, 3), str(tmp_path))
    table_path = tmp_path / "shipment_snapshots.parquet"
    make_polls_df(spark).drop("cycle_id").write.parquet(str(table_path / "cycle_id=2"))
    (table_path / "cycle_id=4").mkdir()
    assert PollArchive(spark, str(tmp_path)).cycle_ids() == [1, 3]
    assert polls.history_diff(spark, str(tmp_path)).isEmpty()


def test_interrupted_append_is_atomic_per_poll_and_resumable(spark, tmp_path):
    original_rename = Folder.rename

    def fail_after_first_partition(folder, name, new_name):
        if new_name != "cycle_id=1":
            raise OSError("The run was stopped")
        original_rename(folder, name, new_name)

    polls_df = make_polls_df(spark, 1, 1, 2, 10)
    with patch.object(Folder, "rename", fail_after_first_partition), pytest.raises(
        OSError
    ):
        archive_polls(polls_df, str(tmp_path))
    assert row_multiset(
        PollArchive(spark, str(tmp_path)).rows, "cycle_id"
    ) == row_multiset([1, 1])
    assert [archive_polls(polls_df, str(tmp_path)) for _ in range(2)] == [[2, 10], []]
    assert row_multiset(PollArchive(spark, str(tmp_path)).rows) == row_multiset(
        polls_df
    )


def test_archive_without_polls_is_empty(spark, tmp_path):
    assert archive_polls(make_polls_df(spark), str(tmp_path)) == []
    assert polls.history_diff(spark, str(tmp_path)).isEmpty()


def test_unpartitioned_archive_is_readable_but_rejects_appends(spark, tmp_path):
    append_file(
        tmp_path, "shipment_snapshots", [shipment("EM1", 5), shipment("EM1", 2)]
    )
    assert PollArchive(spark, str(tmp_path)).cycle_ids() == [2, 5]
    with pytest.raises(ValueError, match="not partitioned"):
        archive_polls(make_polls_df(spark, 6), str(tmp_path))


def test_monitor_command_archives_each_poll_once(spark, samples, store, tmp_path):
    path_args = ["--state", store.root.path, "--sources", str(samples / "sf0.001")]
    for cycle_id in (1, 1, 2):
        cli.main(
            [
                "monitor",
                *path_args,
                "--archive",
                str(tmp_path),
                "--at",
                str(at(cycle_id)),
            ]
        )
    row_counts = row_multiset(PollArchive(spark, str(tmp_path)).rows, "cycle_id")
    assert sorted(row_counts) == [1, 2] and row_counts[1] == row_counts[2]
