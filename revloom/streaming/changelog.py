"""A merge-on-read table for streaming upserts, whose write cost scales with the changes rather than table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.dedupe import keep_first_per_key
from revloom.sources.tables import Table

METADATA_COLUMNS = "batch_id bigint, slot int"
SLOTS = 100

_COMPACTED_SLOT = 0


@dataclass(frozen=True)
class Changelog:
    """A ring buffer of ``slots`` partitions, each holding one batch's changes. Reads return the latest row per key.

    When the buffer is full, the latest rows are compacted into a dedicated partition so that the slots
    can be overwritten. The number of slots must not change for the lifetime of the table.
    """

    table: Table
    key: Sequence[str]
    slots: int = SLOTS

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes. Batches must arrive in order, and the latest may be replayed."""
        slot = 1 + batch_id % self.slots
        self.table.replace_partitions(
            changes.withColumns({"batch_id": F.lit(batch_id), "slot": F.lit(slot)}),
            [slot],
        )
        if slot == self.slots:
            self.table.replace_partitions(
                self._latest().withColumn("slot", F.lit(_COMPACTED_SLOT)),
                [_COMPACTED_SLOT],
            )

    def read(self) -> DataFrame:
        return self._latest().drop("batch_id", "slot")

    def _latest(self) -> DataFrame:
        return keep_first_per_key(self.table.read(), self.key, [-F.col("batch_id")])
