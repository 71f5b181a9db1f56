from functools import partial
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from deckloom.operators.reuse import BROADCAST_LIMIT_SETTING, as_lookup
from deckloom.session import run_in_parallel
from deckloom.sources import store as store_module
from deckloom.sources.folders import get_checkpoint_folder, write_text
from deckloom.sources.store import Store
from tests.helpers import published_lines, stored_files


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, value string")


def read_sorted_rows(store):
    return sorted(map(tuple, store.read("t").collect()), key=str)


def test_upsert_replaces_all_rows_per_key_and_deletes_removed_keys(store, frame):
    store.replace("t", frame((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    store.upsert(
        "t",
        frame((1, None), (4, "e"), (4, "f")),
        ["id"],
        removed=frame((1, ""), (2, "")),
    )
    assert read_sorted_rows(store) == [(1, None), (3, "d"), (4, "e"), (4, "f")]
    store.upsert("t", frame((2, "back")), ["id"], removed=frame((4, "")))
    assert read_sorted_rows(store) == [(1, None), (2, "back"), (3, "d")]


def test_insert_missing_preserves_existing_rows_after_upsert(store, frame):
    store.insert_missing("t", frame((1, "a"), (2, "b")), ["id"])
    store.upsert("t", frame((1, "c")), ["id"], removed=frame((2, "")))
    store.insert_missing("t", frame((1, "ignored"), (2, "again")), ["id"])
    assert read_sorted_rows(store) == [(1, "c"), (2, "again")]


def test_upsert_rewrites_only_affected_files_and_table_stays_plain_parquet(
    spark, store, frame
):
    store.upsert(
        "t", frame(*((key, "old") for key in range(200))).repartition(8), ["id"]
    )
    files_before = stored_files(store, "t")
    assert len(store.rows_of("t", frame((7, "")).select("id")).inputFiles()) == 1
    store.upsert("t", frame((7, "new")), ["id"], removed=frame((7, "")))
    assert len(files_before) == 8 and len(files_before - stored_files(store, "t")) == 1
    expected = [(key, "new" if key == 7 else "old") for key in range(200)]
    assert sorted(spark.read.parquet(*store.folders("t")).collect()) == expected

    files_before = stored_files(store, "t")
    store.upsert("t", frame((200, "added")), ["id"])
    assert files_before < stored_files(store, "t") and store.superseded("t") == []
    store.upsert("t", frame(), ["id"], removed=frame(*expected[:100]))
    assert (
        sorted(read_sorted_rows(store)) == [*expected[100:], (200, "added")]
        and len(store.superseded("t")) >= 2
    )


@pytest.mark.parametrize(("is_switched", "value"), [(False, "old"), (True, "new")])
def test_replace_all_is_atomic_when_interrupted_at_commit(
    store, frame, monkeypatch, is_switched, value
):
    def interrupt_commit(*args):
        if is_switched:
            write_text(*args)
        raise KeyboardInterrupt

    store.replace_all(dict.fromkeys("tuv", frame((1, "old"))))
    monkeypatch.setattr(store_module, "write_text", interrupt_commit)
    with pytest.raises(KeyboardInterrupt):
        store.replace_all(dict.fromkeys("tuv", frame((1, "new"))))
    assert [store.read(name).first().value for name in "tuv"] == [value] * 3


def test_failed_write_leaves_every_table_intact(store, frame):
    store.replace("t", frame((1, "a")))
    failing_df = frame((1, "b")).withColumn(
        "value", F.raise_error("stopped").cast("string")
    )
    for write in (
        lambda: store.upsert("t", failing_df, ["id"]),
        lambda: store.replace_all({"t": frame(), "u": failing_df}),
    ):
        with pytest.raises(Exception, match="stopped"):
            write()
    assert read_sorted_rows(store) == [(1, "a")] and not store.has("u")


def test_replacing_table_from_itself_preserves_snapshot_for_existing_readers(
    store, frame
):
    snapshot_df = store.replace("t", frame((1, "a")))
    first_folder = store.folder("t")
    store.replace("t", snapshot_df.withColumn("value", F.upper("value")))
    assert read_sorted_rows(store) == [(1, "A")] and snapshot_df.first().value == "a"
    assert store.superseded("t") == [first_folder]


def test_concurrent_appends_are_all_committed(store, frame):
    run_in_parallel(partial(store.append, "t", frame((key, "x"))) for key in range(10))
    assert read_sorted_rows(store) == [(key, "x") for key in range(10)]


def test_append_rejects_schema_mismatch(spark, store, frame):
    store.create({"t": frame().schema})
    assert read_sorted_rows(store) == []
    with pytest.raises(ValueError, match="columns"):
        store.append("t", spark.range(1))


def test_logs_preserve_whitespace_and_quote_tabs(store, frame):
    store.log("names", frame((1, " padded "), (2, "a\tb")))
    assert published_lines(store, "logs/names") == ["1\t padded ", '2\t"a\tb"']


def test_default_store_uses_unique_path_under_checkpoint_folder(spark):
    assert (
        Store(spark).root.startswith(get_checkpoint_folder(spark))
        and Store(spark).root != Store(spark).root
    )


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_gets_broadcast_hint_only_below_size_limit(spark, rows, is_broadcast):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    try:
        lookup_df = as_lookup(spark.range(rows))
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert (
        "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def test_parallel_actions_inherit_isolated_copies_of_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def action(name):
        sc.setLocalProperty("owner", f"{sc.getLocalProperty('owner')}/{name}")
        barrier.wait(timeout=60)
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "job")
    assert run_in_parallel(partial(action, name) for name in "ab") == ("job/a", "job/b")
