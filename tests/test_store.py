import shutil
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from fillhouse import Store
from fillhouse.session import run_concurrently
from fillhouse.sources.files import HadoopFileSystem
from fillhouse.sources.scratch import advance_state, materialize, release, shared_folder
from fillhouse.sources.store import ConcurrentCommit, Transaction
from fillhouse.sources.tables import CHECKPOINTS, FILLS, STORE_TABLES, Table
from tests.compare import values
from tests.rows import make_checkpoint, fill, create_dataframe, append_data_file


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "a store, 100% new"))


@pytest.fixture
def fills(spark):
    return lambda *numbers, **overrides: create_dataframe(
        spark, FILLS, [fill(number, **overrides) for number in numbers]
    )


def blocks(store: Store) -> list[int]:
    return values(Store(store.spark, store.root).read(FILLS), "block_number")


def test_new_store_has_empty_tables_with_expected_schemas(store):
    for table in STORE_TABLES:
        assert (
            store.read(table).isEmpty()
            and dict(store.read(table).dtypes) == table.fields
        )


def test_reading_missing_store_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Store(spark, str(tmp_path)).read(FILLS)


def test_multi_table_transaction_is_atomic(spark, store, fills):
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.append(FILLS, fills(1))
        raise KeyboardInterrupt
    with store.transaction() as transaction:
        transaction.append(FILLS, fills(2))
        transaction.replace(
            CHECKPOINTS,
            create_dataframe(spark, CHECKPOINTS, [make_checkpoint("v2", 3)]),
        )
        assert blocks(store) == [] and transaction.read(FILLS).count() == 1

    assert blocks(store) == [2] and values(store.read(CHECKPOINTS), "last_block") == [3]
    assert len(store.unused_paths()) == 1


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path, fills):
    folder = tmp_path / "plain files, 100%"
    append_data_file(folder, FILLS, [fill(1), fill(2), fill(3)])
    append_data_file(folder, FILLS, [fill(4), fill(5)])
    store = Store(spark, str(folder))
    original_df = store.read(FILLS)

    with store.transaction() as transaction:
        upsert_result = transaction.upsert(
            FILLS, fills(2, 6, token="new"), also_delete=fills(3)
        )

    assert upsert_result.replaced == 2
    assert blocks(store) == [1, 2, 4, 5, 6]
    assert values(store.read(FILLS).filter("token_id = 'new'"), "block_number") == [
        2,
        6,
    ]
    assert len(set(original_df.inputFiles()) & set(store.read(FILLS).inputFiles())) == 1
    assert values(original_df, "block_number") == [1, 2, 3, 4, 5]


def test_delete_with_key_count_above_broadcast_limit(store, fills, monkeypatch):
    monkeypatch.setattr("fillhouse.sources.store.MAX_BROADCAST_KEYS", 1)
    with store.transaction() as transaction:
        transaction.append(FILLS, fills(1, 2, 3))
        assert transaction.delete(FILLS, fills(1, 1, 3, 9)) == 2
    assert blocks(store) == [2]


def test_conflicting_transaction_commits_nothing(spark, store, fills):
    first_txn = Transaction(store)
    second_txn = Transaction(Store(spark, store.root))
    first_txn.append(FILLS, fills(1))
    second_txn.append(FILLS, fills(1))
    second_txn.properties["note"] = "lost"
    first_txn.commit()

    with pytest.raises(ConcurrentCommit, match="order_fills"):
        second_txn.commit()
    assert (
        blocks(store) == [1] and Store(spark, store.root).get_property("note") is None
    )


def test_concurrent_commits_to_different_tables_succeed(spark, store):
    tables = [Table(f"table{number}", {"id": "bigint"}) for number in range(8)]
    transactions = [Transaction(Store(spark, store.root)) for _ in tables]
    for table, transaction in zip(tables, transactions):
        transaction.append(table, spark.range(1))

    run_concurrently(
        spark,
        *(partial(Transaction.commit, transaction) for transaction in transactions),
    )

    store.refresh()
    assert all(store.read(table).count() == 1 for table in tables)


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"{fs.root}/one/note.txt"
    assert fs.publish_text(path, "first") and not fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


def test_writes_to_fork_do_not_modify_source_store(store, fills, tmp_path):
    with store.transaction() as transaction:
        transaction.append(FILLS, fills(1, 2))
    fork = store.fork(str(tmp_path / "fork"))
    with fork.transaction() as transaction:
        transaction.upsert(FILLS, fills(3), also_delete=fills(1))

    assert (blocks(store), blocks(fork)) == ([1, 2], [2, 3])
    with pytest.raises(FileExistsError):
        store.fork(fork.root)


def test_copied_store_reads_from_new_location(spark, fills, tmp_path):
    with Store.create(spark, str(tmp_path / "here")).transaction() as transaction:
        transaction.append(FILLS, fills(1))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "here", tmp_path / "there"))
    )

    assert blocks(copied_store) == [1] and all(
        "/there/" in file for file in copied_store.read(FILLS).inputFiles()
    )


def test_compaction_preserves_rows_and_empty_writes_skip_commit(store, fills):
    for number in range(3):
        with store.transaction() as transaction:
            transaction.append(FILLS, fills(number))
    with store.transaction() as transaction:
        transaction.compact(FILLS)
    version = store.version
    with store.transaction() as transaction:
        transaction.upsert(FILLS, fills())

    assert blocks(store) == [0, 1, 2] and len(store.read(FILLS).inputFiles()) == 1
    assert store.version == version and not set(store.unused_paths()) & set(
        store.paths(FILLS)
    )


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file


def test_release_deletes_only_intermediate_tables(spark, store, fills):
    with store.transaction() as transaction:
        stored_df = transaction.append(FILLS, fills(1))
    first_state_df = advance_state(stored_df, stored_df)
    [file] = first_state_df.inputFiles()
    second_state_df = advance_state(first_state_df, first_state_df)
    release(stored_df, first_state_df, second_state_df.select("*"))

    assert not store.files.exists(file)
    assert blocks(store) == values(second_state_df, "block_number") == [1]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
