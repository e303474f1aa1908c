"""Tests that store commits are atomic and published tables round-trip exactly."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from rotunda.operators.pruning import Buckets, get_affected_partitions
from rotunda.operators.upsert import merge_into
from rotunda.session import new_scratch_path, get_shared_dir, stage, staging
from rotunda.sources.store import Draft, Store
from tests.support import rows_of, settings, count_shuffled_rows, unreadable


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def reopen_store(store):
    return Store(store.spark, store.folder)


def test_reopened_store_loads_latest_version(spark, store):
    for version in range(1, 12):
        with store.commit() as draft:
            draft.facts["n"] = version
        assert (reopen_store(store).version, reopen_store(store).facts) == (
            version,
            {"n": version},
        )


def test_failed_commit_leaves_store_unchanged(spark, store):
    store.publish("a", spark.range(2))
    with pytest.raises(Exception, match="stopped"), store.commit() as draft:
        draft.facts["done"] = True
        draft.replace("a", spark.range(5))
        draft.replace(
            "b", spark.range(1).selectExpr("int(raise_error('stopped')) AS n")
        )
    for instance in (store, reopen_store(store)):
        assert (list(instance), instance.facts, rows_of(instance.read("a"))) == (
            ["a"],
            {},
            [(0,), (1,)],
        )


def test_concurrent_writer_is_rejected(spark, store):
    stale_store = reopen_store(store)
    store.publish("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_store.publish("a", spark.range(9))
    assert reopen_store(store).read("a").count() == 1


def test_empty_partitioned_table_preserves_schema_and_accepts_appends(spark, store):
    df = spark.sql("SELECT * FROM VALUES ('007', 1), ('b', 2) AS t(part, n)")
    assert store.publish("t", df.limit(0), ["part"]).dtypes == df.dtypes
    for _ in range(2):
        with store.commit() as draft:
            assert rows_of(draft.append("t", df)) == rows_of(df)
    assert rows_of(reopen_store(store).read("t")) == sorted(rows_of(df) * 2)


def test_repeated_merges_do_not_read_or_rewrite_unaffected_partitions(
    spark, store, tmp_path
):
    def merge_changes(partition, changes):
        values_sql = ", ".join(
            f"('{partition}', int({'NULL' if key is None else key}), {n})"
            for key, n in changes.items()
        )
        changes_df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(part, key, n)")
        with store.commit() as draft:
            merge_into(
                draft,
                "t",
                changes_df.filter("n > 0"),
                ["key"],
                ["part"],
                [partition],
                changes_df,
            )

    merge_changes("old", {99: 1})
    (old_folder,), expected = store.folders("t"), {}
    with unreadable(tmp_path, "part=old"):
        for step in range(20):
            merge_changes(
                "new", changes := {step % 3 or None: step % 2, 3 + step % 4: step % 5}
            )
            expected = {key: n for key, n in (expected | changes).items() if n}
            stored_rows = (
                reopen_store(store).read("t", ["new"]).select("key", "n").collect()
            )
            assert (dict(stored_rows), len(stored_rows)) == (expected, len(expected))
    assert store.folders("t")[:-1] == [f"{old_folder}/part=old"]
    assert store.read("t").count() == len(expected) + 1


def test_merge_does_not_shuffle_unchanged_rows_in_large_file(spark, store):
    store.publish(
        "t",
        spark.range(0, 30_000, 1, 1).selectExpr(
            "id", "sha2(string(id), 256) AS v", "'a' AS p"
        ),
        ["p"],
    )
    updates_df = spark.range(29_990, 30_010).selectExpr("id", "'new' AS v", "'a' AS p")
    expected = rows_of(store.read("t").filter("id < 29990").union(updates_df))
    with patch.object(
        Draft, "replace_partitions", autospec=True, side_effect=Draft.replace_partitions
    ) as replace_spy:
        with store.commit() as draft:
            merge_into(draft, "t", updates_df, ["id"], ["p"], ["a"])
    assert rows_of(store.read("t")) == expected
    assert count_shuffled_rows(replace_spy.call_args.args[2]) < 300


def test_rebucketing_keeps_bucket_size_bounded(spark, store):
    buckets, bucket_counts = Buckets(["id"]), []
    with settings(spark, {"spark.rotunda.rowsPerPartition": "200"}):
        for start in range(0, 1200, 150):
            with store.commit() as draft:
                df = buckets.assign(spark.range(start, start + 150), draft.facts)
                merge_into(
                    draft,
                    "t",
                    df,
                    ["id"],
                    ["bucket"],
                    affected := get_affected_partitions(df, "bucket"),
                )
                buckets.make_room(draft, ["t"], affected)
            bucket_counts.append(store.facts.get("buckets", 1))
    assert rows_of(store.read("t")) == rows_of(
        buckets.assign(spark.range(1200), store.facts)
    )
    assert max(rows_of(store.read("t").groupBy("bucket").count(), "count")) <= (200,)
    assert len(set(bucket_counts)) <= 4


def test_csv_round_trips_exactly(spark, store):
    df = spark.createDataFrame([(1, ' a, "b"\nü\\ '), (2, None)], "id int, text string")
    with store.commit() as draft:
        draft.replace("report", df, file_format="csv")
    assert rows_of(reopen_store(store).read("report")) == rows_of(df)


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, store):
    old_df = store.publish("t", spark.range(1))
    (old_folder,) = store.folders("t")
    store.publish("t", spark.range(2))
    assert [Path(folder).name for folder in store.unused_folders()] == [
        Path(old_folder).name
    ]
    assert old_df.count() == 1


def test_only_replaced_partitions_are_listed_as_unused(spark, store):
    df = spark.sql("SELECT * FROM VALUES ('a', 1), ('b', 1) AS t(day, n)")

    def replace_and_list_unused(day):
        with store.commit() as draft:
            draft.replace_partitions("t", df.filter(f"day = '{day}'"), [day])
        return [
            Path(folder.removeprefix("file:"))
            for folder in reopen_store(store).unused_folders()
        ]

    store.publish("t", df, ["day"])
    initial_folder = Path(store.folders("t")[0])
    assert replace_and_list_unused("b") == [initial_folder / "day=b"]
    assert replace_and_list_unused("a") == [initial_folder]
    assert (store.partitions("t"), rows_of(store.read("t"))) == (
        ["a", "b"],
        rows_of(df),
    )
    assert store.read("t", ["c"]).dtypes == df.dtypes


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_is_under_configured_checkpoint_dir():
    assert new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", None))


def test_staging_deletes_only_its_own_temp_tables(spark):
    retained_df = stage(spark.range(2))
    with staging(spark) as stage_temp:
        files = [
            Path(file.removeprefix("file://"))
            for file in stage_temp(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and retained_df.count() == 2
