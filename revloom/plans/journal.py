"""Persist build progress so that interrupted builds can resume."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from revloom.plans.warehouse import Warehouse
from revloom.sources import folders

_COMPLETE = "_complete"


@dataclass(frozen=True)
class BuildJournal:
    """Tracks progress in one directory per build, with an empty marker file for each completed model.

    A marker is written only after its table is committed, so a partially written table has none.
    """

    warehouse: Warehouse
    folder: str

    @classmethod
    def open(
        cls, warehouse: Warehouse, parameters: str, resume: bool = True
    ) -> BuildJournal:
        """Resume the latest build if it is incomplete and has the same parameters; otherwise start a new one.

        Older builds are never resumed, since a later build may have changed their tables.
        """
        root = f"{warehouse.root}/_builds"
        fingerprint = hashlib.sha256(parameters.encode()).hexdigest()[:16]
        builds = folders.list_names(warehouse.spark, root)
        if resume and builds and builds[-1].endswith(fingerprint):
            latest = cls(warehouse, f"{root}/{builds[-1]}")
            if _COMPLETE not in latest.finished():
                return latest
        build_number = int(builds[-1].split("-")[0]) + 1 if builds else 1
        journal = cls(warehouse, f"{root}/{build_number:08d}-{fingerprint}")
        folders.make_dirs(warehouse.spark, journal.folder)
        return journal

    def finished(self) -> set[str]:
        return set(folders.list_names(self.warehouse.spark, self.folder))

    def finish(self, model: str) -> None:
        folders.touch(self.warehouse.spark, f"{self.folder}/{model}")

    def close(self) -> None:
        self.finish(_COMPLETE)
