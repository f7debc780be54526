"""Publish a staged directory or file without losing data if any step fails.

The previous version is backed up to `_replaced/<attempt id>/` next to the target rather than deleted. During the
replacement, a pending marker next to the target records the attempt. If a move fails, the backup is restored. If the
process crashes first, `get_readable_paths` uses the marker to locate the backup, and the next writer restores it.

Object stores cannot rename directories, so files are moved individually, on executors if a session is provided. A
directory's success marker is removed before any part file is moved out, and added only after all have been moved in.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress

from pyspark.sql import SparkSession

from tablewright.sources import files
from tablewright.sources.tables import create_small_df
from tablewright.sources.tasks import map_rows


def new_attempt_id() -> str:
    return uuid.uuid4().hex[:16]


def publish(
    staged_path: str, target: str, attempt_id: str, spark: SparkSession | None = None
) -> None:
    """Move a staged directory or file to the target. Safe to retry after a task fails at any point."""
    restore(target, spark)
    if _is_published_by_attempt(target, attempt_id) or (
        files.exists(target) and not files.exists(staged_path)
    ):
        return
    if not files.info(staged_path).is_file:
        files.touch(f"{staged_path}/{_attempt_marker(attempt_id)}")
        if not is_complete(staged_path):
            files.touch(f"{staged_path}/{files.SUCCESS_MARKER}")
    # With nothing to replace, a single atomic rename is enough, so no pending marker is needed.
    if files.renames_folders(files.resolve_filesystem(staged_path)[0]) and not any(
        map(files.exists, (target, _pending_marker_path(target)))
    ):
        files.move(staged_path, target)
        return
    try:
        with files.note_until_done(
            _pending_marker_path(target), f"{attempt_id} {staged_path}"
        ):
            unpublish(target, attempt_id, spark)
            _move_path(
                staged_path,
                target,
                spark,
                first=_attempt_marker(attempt_id),
                last=files.SUCCESS_MARKER,
            )
    except BaseException:
        # If storage is unavailable, the pending marker remains for later recovery.
        with suppress(OSError):
            restore(target, spark)
        raise


def unpublish(target: str, attempt_id: str, spark: SparkSession | None = None) -> None:
    """Move the target dataset, if it exists, to its backup path."""
    _move_path(
        target, _backup_path(target, attempt_id), spark, first=files.SUCCESS_MARKER
    )


def restore(target: str, spark: SparkSession | None = None) -> None:
    """Roll back an interrupted replacement, if any. Only the target's single writer may call this."""
    if pending_attempt := _get_pending_attempt(target):
        attempt_id, staged_path = pending_attempt
        if _is_published_by_attempt(target, attempt_id):
            _move_path(target, staged_path, spark, last=_attempt_marker(attempt_id))
        _move_path(
            _backup_path(target, attempt_id), target, spark, last=files.SUCCESS_MARKER
        )


def get_readable_paths(target: str) -> list[str]:
    """Return the paths of a dataset's latest complete version: just the target, unless a replacement is pending."""
    if not (pending_attempt := _get_pending_attempt(target)):
        return [target]
    attempt_id, _ = pending_attempt
    paths = [_backup_path(target, attempt_id)] + (
        [] if _is_published_by_attempt(target, attempt_id) else [target]
    )
    return [path for path in paths if files.exists(path)]


def is_complete(path: str) -> bool:
    return files.info(path).is_file or files.exists(f"{path}/{files.SUCCESS_MARKER}")


def move_files(
    moves: Sequence[tuple[str, str]], spark: SparkSession | None = None
) -> None:
    """Move each source to its target, skipping completed moves. Runs on executors if a session is provided."""

    def move_file(source: str, target: str) -> Iterator[tuple]:
        if files.exists(source) or not files.exists(target):
            files.move(source, target)
        return iter(())

    if spark and moves:
        map_rows(
            create_small_df(spark, moves, "source string, target string"),
            move_file,
            "target string",
        ).count()
    else:
        for source, target in moves:
            move_file(source, target)


def _move_path(
    source: str,
    target: str,
    spark: SparkSession | None,
    first: str = "",
    last: str = "",
) -> None:
    """Move a file or directory if it exists. File-by-file moves start with the `first` marker and end with `last`."""
    if not files.exists(source):
        return
    if files.info(source).is_file or files.renames_folders(
        files.resolve_filesystem(source)[0]
    ):
        files.move(source, target)
        return
    names = {
        name
        for name, entry in files.list_folder(source, recursive=True).items()
        if entry.is_file
    }
    for batch, session in (
        (names & {first}, None),
        (names - {first, last}, spark),
        (names & {last}, None),
    ):
        move_files(
            [(f"{source}/{name}", f"{target}/{name}") for name in sorted(batch)],
            session,
        )


def _get_pending_attempt(target: str) -> list[str] | None:
    """Return the attempt ID and staged path from the pending marker, if any, unless the target is complete."""
    if not files.exists(_pending_marker_path(target)) or is_complete(target):
        return None
    marker_fields = files.read_text(_pending_marker_path(target)).split(" ", 1)
    return marker_fields if len(marker_fields) == 2 else None


def _is_published_by_attempt(target: str, attempt_id: str) -> bool:
    return files.exists(f"{target}/{_attempt_marker(attempt_id)}")


def _attempt_marker(attempt_id: str) -> str:
    return f"_attempt-{attempt_id}"


def _pending_marker_path(target: str) -> str:
    parent, _, name = target.rpartition("/")
    return f"{parent}/_replacing-{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def _backup_path(target: str, attempt_id: str) -> str:
    parent, _, name = target.rpartition("/")
    return f"{parent}/_replaced/{attempt_id}/{name}"
