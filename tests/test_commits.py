"""Tests that a crash at any step of a commit leaves either the old or the new output in place."""

import shutil
from contextlib import contextmanager, suppress
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortloom.sources import commits, storage
from cohortloom.sources.commits import OutputTransaction, recover
from cohortloom.sources.snapshots import read_snapshots, write_snapshot
from cohortloom.sources.tables import has_table, read_table, store_table
from tests.support import assert_rows_equal

OLD_CONTENTS = {"a": "old a", "b": "old b", "kept": "kept"}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@contextmanager
def stopping_at(step: int, half_way: bool = False):
    """Simulate a crash before move ``step``, or midway through it as on a copy-and-delete store."""
    move_counter = count()
    outcome = SimpleNamespace(stopped=False)

    def crashing_move(spark, source, target):
        if next(move_counter) < step:
            return storage.move(spark, source, target)
        outcome.stopped = True
        if half_way and local(source).is_dir():
            first, second, *_ = sorted(local(source).iterdir())
            local(target).mkdir(parents=True)
            shutil.move(first, local(target))
            shutil.copy(second, local(target))
        elif half_way:
            local(target).parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(local(source), local(target))
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(commits, "move", crashing_move)
        yield outcome


def fill(folder: Path, files: dict[str, str]) -> None:
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_text(text)


def content(folder: Path) -> dict[str, str]:
    return {file.name: file.read_text() for file in folder.glob("[!.]*")}


@pytest.mark.parametrize("half_way", [False, True])
@pytest.mark.parametrize("in_parts", [False, True])
def test_commit_survives_crash_at_any_move_and_during_recovery(
    spark, tmp_path, in_parts, half_way
):
    staged = {"a": "new a", "c": "new c", "d": "new d"}
    new_contents = staged | {"kept": "kept"} if in_parts else staged
    observed = []
    for step in count():
        root = tmp_path / str(step)
        fill(root / "t", OLD_CONTENTS)
        txn = OutputTransaction(spark, root, "t")
        fill(local(txn.staging), staged)
        with stopping_at(step, half_way) as outcome:
            if in_parts:
                txn.commit_parts(
                    {name: f"{txn.staging}/{name}" for name in staged}, "ab"
                )
            else:
                txn.commit()
        with stopping_at(1):
            recover(spark, txn.path, only_begun=True)
        recover(spark, txn.path, only_begun=True)
        observed.append(content(root / "t"))
        recover(spark, txn.path)
        assert content(root / "t") == new_contents
        assert {file.name for file in root.glob("[!.]*")} == {"t", "_replaced"}
        retained_contents = {
            file.read_text() for file in root.rglob("[!.]*") if file.is_file()
        }
        assert retained_contents >= set(OLD_CONTENTS.values())
        if not outcome.stopped:
            break
    # A reader sees the old output if and only if none of it has been moved yet.
    assert (
        observed == [new_contents if half_way else OLD_CONTENTS, *[new_contents] * step]
        and step >= 4
    )


def test_recovery_ignores_truncated_commit_record(spark, tmp_path):
    fill(tmp_path / "t", OLD_CONTENTS)
    (tmp_path / "_t.retiring").write_text('{"aside": "')
    assert not recover(spark, tmp_path / "t")
    txn = OutputTransaction(spark, tmp_path, "t")
    fill(local(txn.staging), {"a": "new a"})
    txn.commit()
    assert content(tmp_path / "t") == {"a": "new a"}


def test_concurrent_reader_sees_consistent_output_before_any_move(
    spark, tmp_path, monkeypatch
):
    for step in range(4):
        move_counter, root = count(), tmp_path / str(step)

        def read_then_move(*args):
            if next(move_counter) == step:
                recover(spark, root / "t", only_begun=True)
                assert content(root / "t") in (OLD_CONTENTS, {"a": "new a"})
            storage.move(*args)

        fill(root / "t", OLD_CONTENTS)
        txn = OutputTransaction(spark, root, "t")
        fill(local(txn.staging), {"a": "new a"})
        monkeypatch.setattr(commits, "move", read_then_move)
        txn.commit()
        assert content(root / "t") == {"a": "new a"}


def test_tables_and_snapshots_recover_from_interrupted_commit(spark, tmp_path):
    store_table(spark.range(1), tmp_path, "t.parquet")
    with stopping_at(1):
        store_table(spark.range(2), tmp_path, "t.parquet")
    assert read_table(spark, tmp_path, "t").count() == 2
    with stopping_at(2):
        store_table(spark.range(3), tmp_path, "t.parquet")
    assert has_table(spark, tmp_path, "t") and not has_table(spark, tmp_path, "other")

    write_snapshot(spark.range(1), tmp_path, "s", date(2025, 1, 1))
    with stopping_at(1):
        write_snapshot(spark.range(5, 6), tmp_path, "s", date(2025, 1, 1))
    assert_rows_equal(
        read_snapshots(spark, tmp_path, "s"), [(5, "20250101"), (5, "current")]
    )
