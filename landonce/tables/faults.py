"""Fault injection for recovery testing. Writes are real; only the crash point is controlled."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from landonce.tables.markers import Commit
from landonce.tables.table import Table


class InjectedCrashError(RuntimeError):
    """Raised to simulate an application crash."""


@dataclass
class CrashInjector:
    """Injects a single crash at the first commit to any table it is attached to.

    The rows are already in storage at that point. With `after_commit` the commit marker is written
    too, but the writer gets no acknowledgement.
    """

    after_commit: bool
    struck: bool = False

    def open_table(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> Table:
        """Open a `Table` with this injector attached."""
        return self.arm(Table(spark, path, schema))

    def arm(self, table: Table) -> Table:
        """Attach this injector to an already open table and return that table."""
        original_publish = table.publish

        def publish_or_crash(commit: Commit) -> bool:
            if self.struck:
                return original_publish(commit)
            if self.after_commit and not original_publish(commit):
                return False
            self.struck = True
            crash_point = "after" if self.after_commit else "before"
            raise InjectedCrashError(
                f"planned crash just {crash_point} a commit to {table.path}"
            )

        table.publish = publish_or_crash
        return table
