"""Tests for model persistence, idempotent batch writes and the journal."""

from datetime import datetime

import pytest

from shelfrank import schemas
from shelfrank.model.factors import FactorModel
from shelfrank.operators.features import FEATURE_SCHEMA
from shelfrank.sources import filesystem
from shelfrank.store.batch_tables import AppendTable, KeyedTable
from shelfrank.store.journal import Journal
from tests.comparison import assert_rows

NOON = datetime(2026, 1, 2, 12, 0, 0, 250)


@pytest.fixture
def features(table):
    def build(*ratings):
        rows = (
            (i, 1, "u", "p", rating, 0.0, 0.0, 0, 1, 1.0, 1.0, 1)
            for i, rating in enumerate(ratings)
        )
        return table(FEATURE_SCHEMA, *rows)

    return build


def test_save_fully_overwrites_existing_model(spark, table, tmp_path):
    def make_model(name, *factors):
        users = table(schemas.USER_FACTORS_SCHEMA, (name, list(factors)))
        products = table(schemas.PRODUCT_FACTORS_SCHEMA, (name, list(factors)))
        return FactorModel(
            users,
            products,
            table("user_id string, product_id string", (name, name)),
            len(factors),
        )

    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, str(tmp_path))
    make_model("old", 1.0).save(str(tmp_path))
    make_model("new", 0.1, 5e-324).save(str(tmp_path)).save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert loaded.rank == 2
    assert_rows(
        loaded.users.union(loaded.products), [("new", [0.1, 5e-324])] * 2, tolerance=0
    )
    assert_rows(loaded.seen, [("new", "new")])


def test_keyed_table_applies_batches_exactly_once_in_any_order(spark, table, tmp_path):
    schema = "key string, amount bigint"
    batches = {
        0: [("a", 1), ("a", 1)],
        3: [("b", 10)],
        1: [("a", 100), ("c", 1)],
        2: [],
        4: [("b", 1000)],
    }
    for batch_no in (0, 0, 3, 1, 3, 2, 0, 4, 1):
        keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_parts=2)
        keyed_table.add(table(schema, *batches[batch_no]), batch_no)
    assert_rows(keyed_table.read(), [("a", 102), ("b", 1010), ("c", 1)])
    assert (
        len(
            {
                path.split("part=")[1].split("/")[0]
                for path in keyed_table.read().inputFiles()
            }
        )
        <= 2
    )


def test_uncommitted_rows_are_not_visible(spark, table, tmp_path, monkeypatch):
    def fail_commit(*args):
        raise ConnectionError

    schema = "key string, amount bigint"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    keyed_table.add(table(schema, ("a", 1)), 0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "create_text", fail_commit)
        keyed_table.add(table(schema, ("a", 10)), 1)
    assert_rows(keyed_table.read(), [("a", 1)])
    keyed_table.add(table(schema, ("a", 10)), 1)
    assert_rows(keyed_table.read(), [("a", 11)])


def test_append_is_idempotent_on_batch_replay(spark, table, tmp_path):
    schema = "day string, value int"
    append_table = AppendTable(spark, str(tmp_path / "log"), schema, ["day"])
    assert append_table.read().count() == 0
    for batch_no in (0, 1, 1):
        append_table.append(table(schema, ("01", batch_no), ("02", batch_no)), batch_no)
    assert_rows(append_table.read(["day=01"]), [("01", 0), ("01", 1)])
    assert append_table.read().count() == 4


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    filesystem.create_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, path, "other")
    assert filesystem.read_text(spark, path) == "é"


def test_journal_finds_last_entry_without_listing_files(spark, tmp_path, monkeypatch):
    probed_paths = []
    original_exists = filesystem.exists
    writer = Journal(spark, str(tmp_path))
    for count in range(40):
        assert Journal(spark, str(tmp_path)).length() == count
        writer.append({})
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda spark, path: probed_paths.append(path) or original_exists(spark, path),
    )
    assert (
        writer.last() == {"entry_no": 39}
        and len(probed_paths) <= 3
        and "*" not in "".join(probed_paths)
    )
