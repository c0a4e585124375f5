"""Transfer rows from a live table to target tables, such as an archive, so each row ends up in exactly one table."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from tickvault.execution import run_concurrently
from tickvault.sources.tables import LoadId, Table
from tickvault.sources.versions import get_qualified_path


class RowTransfer:
    """A resumable transfer that deletes rows from the live table only after appending and counting them in the targets.

    The live and target tables both record each transfer's sequence number. If a target is ahead, the previous transfer
    was interrupted and the constructor completes it; ``resumed`` holds its row count. Recovery does not use row ids as
    keys, since a rebuild reuses them.
    """

    def __init__(self, live: Table, *targets: Table):
        self.live = live
        self._sides = {
            " to ".join(
                get_qualified_path(t.spark, t.location) for t in (live, target)
            ): target
            for target in targets
        }
        interrupted_transfers = [
            name
            for name, target in self._sides.items()
            if target.last_load(name) > live.last_load(name)
        ]
        self.resumed = sum(map(self._resume, interrupted_transfers))

    def run(
        self,
        retained_df: DataFrame,
        *outgoing_dfs: DataFrame,
        scattered: DataFrame | None = None,
    ) -> int:
        """Move each of ``outgoing_dfs`` to its target table and return the total number of rows moved.

        The retained and outgoing rows together must cover complete date partitions. Only partitions with outgoing rows
        are rewritten, by the tasks that read them. Pass retained rows that have been shuffled separately, as
        ``scattered``.
        """
        for target, df in zip(self._sides.values(), outgoing_dfs, strict=True):
            target.create(df.schema)
        if not (
            days := self.live.days_of(
                reduce(DataFrame.union, map(self.live.conform, outgoing_dfs))
            )
        ):
            return 0
        load_ids = [LoadId(name, self.live.last_load(name) + 1) for name in self._sides]
        append_actions = (
            partial(target.append, df, load_id)
            for target, df, load_id in zip(self._sides.values(), outgoing_dfs, load_ids)
        )
        initial_count, *moved_counts = run_concurrently(
            self.live.spark, self.live.read(days).count, *append_actions
        )
        scattered = (
            retained_df.limit(0)
            if scattered is None
            else self.live.on_days(scattered, days)
        )
        self.live.keep_only(
            scattered,
            days,
            load_ids,
            initial_count - sum(moved_counts),
            arranged=self.live.on_days(retained_df, days),
        )
        return sum(moved_counts)

    def _resume(self, name: str) -> int:
        target = self._sides[name]
        target_df = self.live.conform(target.read())
        days = set(self.live.days_of(target_df)) & set(self.live.days())
        live_df = self.live.read(days)
        load_id = LoadId(name, target.last_load(name))
        return live_df.count() - self.live.keep_only(
            live_df.exceptAll(self.live.on_days(target_df, days)), days, [load_id]
        )
