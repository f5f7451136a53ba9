"""Crash-safe replacement of published output: a failure leaves either the old or the new version.

New output is written to a staging path. Publishing it takes several moves, so a *commit record*
that lists them is written first, next to the output. Any process can then roll the commit forward:

1. While the record is named ``_<name>.retiring``, the old output is moved to a backup path.
2. While it is named ``_<name>.installing``, the staged output is moved into place.
3. Finally, the record is archived with the old output.

Each move is idempotent and can resume a partial copy left by an object store. Nothing is deleted.
An output supports one writer at a time and any number of readers.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from cohortloom.sources.storage import (
    qualify_path,
    join_path,
    exists,
    is_folder,
    list_names,
    move,
    make_unpublished_path,
    plain_name,
    read_json_metadata,
    unique_name,
    write_note,
)

_COMMIT_PHASES = ("retiring", "installing")


def _commit_marker_paths(path: str) -> list[str]:
    folder, _, name = str(path).rpartition("/")
    return [join_path(folder, f"_{name}.{phase}") for phase in _COMMIT_PHASES]


def _finish_move(spark: SparkSession, source: str, target: str, aside: str) -> None:
    """Move what remains of ``source``. Entries already in ``target`` go next to ``aside``."""
    if not exists(spark, source):
        return
    if exists(spark, target):
        for name in list_names(spark, source) if is_folder(spark, source) else ():
            _finish_move(spark, join_path(source, name), join_path(target, name), aside)
        target = unique_name(f"{aside}.copied")
    try:
        move(spark, source, target)
    except (OSError, Py4JJavaError):
        # A reader and the writer can race on the same move; ignore the error if the source is gone.
        if exists(spark, source):
            raise


def _roll_forward(spark: SparkSession, path: str, record: dict) -> None:
    (retiring, installing), backup_path = _commit_marker_paths(path), record["aside"]
    for suffix in record["retire"]:
        # Order matters: checking the marker last proves that the path held the old output.
        if exists(spark, path + suffix) and exists(spark, retiring):
            _finish_move(spark, path + suffix, backup_path + suffix, backup_path)
    _finish_move(spark, retiring, installing, backup_path)
    for staged, suffix in record["install"]:
        _finish_move(spark, staged, path + suffix, backup_path)
        if not exists(spark, path + suffix):
            raise FileNotFoundError(
                f"{staged} is gone; remove {installing} and publish again"
            )
    archived_marker = (
        join_path(backup_path, "_commit.json")
        if is_folder(spark, backup_path)
        else f"{backup_path}.commit.json"
    )
    _finish_move(spark, installing, archived_marker, backup_path)


def recover(spark: SparkSession, path: str, only_begun: bool = False) -> bool:
    """Roll forward an interrupted commit to ``path``, and return whether one was recovered.

    Readers pass ``only_begun`` to skip a commit that has not moved anything yet: the old output is
    still intact, and the writer may still be running.
    """
    path, (retiring, installing) = str(path), _commit_marker_paths(path)
    record = read_json_metadata(spark, retiring)
    if (
        record
        and only_begun
        and record["retire"]
        and not exists(spark, record["aside"])
    ):
        return False
    if record := record or read_json_metadata(spark, installing):
        _roll_forward(spark, path, record)
    return bool(record)


def recover_folder(spark: SparkSession, folder: str) -> list[str]:
    """Recover interrupted commits directly under ``folder``, and return their output paths."""
    name_parts = (
        name.rpartition(".")
        for name in list_names(spark, folder)
        if name.startswith("_")
    )
    paths = sorted(
        {
            join_path(folder, name[1:])
            for name, _, phase in name_parts
            if phase in _COMMIT_PHASES
        }
    )
    return [path for path in paths if recover(spark, path)]


class OutputTransaction:
    """A transaction on ``path``: write the new output at or under ``staging``, then commit it."""

    def __init__(self, spark: SparkSession, folder: str, *names: str) -> None:
        """Recover interrupted commits, then start a transaction on ``names`` under ``folder``."""
        self._spark, self.path = spark, str(folder)
        for name in names:
            self.path = join_path(self.path, plain_name(name))
            recover(spark, self.path)
        self._aside = qualify_path(
            spark, make_unpublished_path(spark, folder, names[-1])
        )
        self.staging = f"{self._aside}.unfinished"

    def commit(self, staged: str | None = None) -> None:
        """Replace any output at ``path`` with ``staged``, which defaults to all of ``staging``."""
        self._commit(
            [(staged or self.staging, "")], [""] * exists(self._spark, self.path)
        )

    def commit_parts(self, install: Mapping[str, str], retire: Sequence[str]) -> None:
        """Move the ``retire`` names out of ``path``, then add ``install`` (``{name: staged}``)."""
        moves = [(staged, f"/{name}") for name, staged in install.items()]
        self._commit(moves, [f"/{name}" for name in retire])

    def _commit(self, install: list[tuple[str, str]], retire: list[str]) -> None:
        record = {"aside": self._aside, "retire": retire, "install": install}
        write_note(self._spark, _commit_marker_paths(self.path)[0], record)
        _roll_forward(self._spark, self.path, record)


@contextmanager
def replacing(spark: SparkSession, folder: str, *names: str) -> Iterator[str]:
    """Yield an unused path for writing the output to publish at ``names`` under ``folder``.

    Existing output stays readable in place until the block exits without an error.
    """
    transaction = OutputTransaction(spark, folder, *names)
    if exists(spark, transaction.path):
        yield transaction.staging
        transaction.commit()
    else:
        yield transaction.path
