"""A lease-based lock that allows one writer per job and expires if its holder crashes."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from ringlake.tables.location import Location

EXPIRY_SECONDS = 60.0

_HOLDER = "holder"
_RENEWALS_PER_EXPIRY = 30


class RunInProgressError(RuntimeError):
    """Another run holds the lease."""


@contextmanager
def lease(folder: Location, expiry: float = EXPIRY_SECONDS) -> Iterator[None]:
    """Acquire and hold the lease stored in `folder`, or raise `RunInProgressError`.

    A heartbeat thread updates the lease file's modification time. The lease of a killed run can be
    taken over after `expiry` seconds without a heartbeat, so a restart waits at most that long.
    """
    lease_file = _acquire(folder, expiry)
    released = Event()

    def renew() -> None:
        while not released.wait(expiry / _RENEWALS_PER_EXPIRY):
            lease_file.set_modified_at(time.time())

    heartbeat = Thread(target=renew, name="ringlake-lease", daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        released.set()
        heartbeat.join()
        lease_file.set_modified_at(0)


def _acquire(folder: Location, expiry: float) -> Location:
    last_run_dir = folder.last_child("run-*")
    if last_run_dir:
        _wait_for_lease(last_run_dir / _HOLDER, expiry)
    run_number = int(last_run_dir.name.removeprefix("run-")) + 1 if last_run_dir else 1
    staging_dir = folder.draft()
    run_dir = folder / f"run-{run_number:010d}"
    (staging_dir / _HOLDER).write_text(folder.spark.sparkContext.applicationId)
    if not staging_dir.publish_as(run_dir):
        raise RunInProgressError(f"{run_dir.path} has just been taken by another run")
    return run_dir / _HOLDER


def _wait_for_lease(lease_file: Location, expiry: float) -> None:
    """Wait until the lease is released or expires. Raise `RunInProgressError` if it is renewed."""
    initial_mtime = lease_file.modified_at()
    while time.time() - (mtime := lease_file.modified_at()) < expiry:
        if mtime != initial_mtime:
            raise RunInProgressError(
                f"{lease_file.path} is held by {lease_file.read_text()}"
            )
        time.sleep(expiry / _RENEWALS_PER_EXPIRY)
