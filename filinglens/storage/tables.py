"""Parquet tables with atomic commits, without an external table format.

Each write creates a new Parquet directory, which is committed by an empty marker file of the same name
under `_commits`. Partial writes from a failed job are therefore invisible to readers, and a table
can be rewritten from its own rows. Nothing is overwritten or deleted; `superseded` lists the paths
that a retention policy can remove. Each table supports only one writer at a time.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filinglens.operators.keyed import Wanted, deduplicate_by_key, lookup_join
from filinglens.schemas import create_empty_df
from filinglens.scratch import materialize_to_parquet
from filinglens.sources.files import FileSystemPath

SNAPSHOT, CHANGE = "snapshot", "change"

# Pre-commit callback that receives the written rows and returns whether to commit them.
ValidationCheck = Callable[[DataFrame], bool]

# At this commit interval, a keyed table compacts its changes into a new snapshot if they make up at least
# this fraction of its bytes. This bounds write amplification regardless of table size.
CHANGES_BETWEEN_CHECKS = 16
COMPACTION_THRESHOLD = 0.1


class Table(ABC):
    """A table stored as a snapshot plus subsequent changes. `seed` is the base until the first snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, seed: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.seed = seed
        self.columns = StructType.fromDDL(schema).names

    def exists(self) -> bool:
        return self.seed is not None or bool(self._commits())

    def read(self) -> DataFrame:
        """Read the current table state. Later commits do not affect the returned DataFrame."""
        commits = self._live_commits()
        if commits and commits[0].endswith(SNAPSHOT):
            base = self._scan([commits.pop(0)], self.schema)
        elif self.seed is not None:
            base = create_empty_df(self.spark, self.schema).unionByName(
                self.seed, allowMissingColumns=True
            )
        else:
            base = create_empty_df(self.spark, self.schema)
        return self._with_changes(base, commits) if commits else base

    def replace(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Replace the table contents with `df` and return the written rows.

        `extra_columns` are also written and returned, but are not part of the table schema.
        """
        return self._commit(df.select(*self.columns, *extra_columns), SNAPSHOT)

    def superseded(self) -> list[str]:
        """List data directories and commit markers that are no longer read, including those of interrupted writes."""
        live_names = {"_commits", *self._live_commits()}
        folders = (f"{self.path}/_commits", self.path)
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in sorted(FileSystemPath(self.spark, folder).names())
            if name not in live_names
        ]

    def _commits(self) -> list[str]:
        return sorted(FileSystemPath(self.spark, f"{self.path}/_commits").names())

    def _live_commits(self) -> list[str]:
        commits = self._commits()
        snapshot_indices = [
            i for i, name in enumerate(commits) if name.endswith(SNAPSHOT)
        ]
        return commits[max(snapshot_indices, default=0) :]

    @abstractmethod
    def _with_changes(self, base: DataFrame, commits: Sequence[str]) -> DataFrame:
        """Apply the changes in `commits` to `base`."""

    def _scan(self, commits: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in commits)
        )

    def _next_version(self) -> int:
        return (
            max((int(name.split("-")[0]) for name in self._commits()), default=-1) + 1
        )

    def _commit(
        self, df: DataFrame, kind: str, approve: ValidationCheck | None = None
    ) -> DataFrame:
        name = f"{self._next_version():010d}-{uuid.uuid4().hex[:12]}-{kind}"
        written_df = materialize_to_parquet(df, f"{self.path}/{name}")
        if approve is None or approve(written_df):
            FileSystemPath(self.spark, f"{self.path}/_commits/{name}").touch()
        return written_df


class AppendOnlyTable(Table):
    """A table whose changes only add rows."""

    def append(
        self,
        df: DataFrame,
        approve: ValidationCheck = lambda written_df: not written_df.isEmpty(),
    ) -> DataFrame:
        """Append `df` and return the written rows. By default, an empty write is not committed."""
        return self._commit(df.select(*self.columns), CHANGE, approve)

    def _with_changes(self, base: DataFrame, commits: Sequence[str]) -> DataFrame:
        return base.unionByName(self._scan(commits, self.schema))


class KeyedTable(Table):
    """A merge-on-read table in which the rows written for a key replace all earlier rows with that key.

    Each commit writes only the changed rows. Reads apply them to the snapshot with an anti-join,
    which avoids shuffling the snapshot as long as the changes are small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        seed: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, seed)
        self.key = list(key)

    def upsert(self, df: DataFrame, remove_if: Column | None = None) -> DataFrame:
        """Insert or replace the rows for every key in `df` and return the written rows.

        A row that matches `remove_if` deletes its key instead.
        """
        is_removed = F.lit(False) if remove_if is None else remove_if
        if not self.exists():
            return self.replace(df.filter(~is_removed))
        version = F.lit(self._next_version())
        written_df = self._commit(
            df.select(
                *self.columns, version.alias("_version"), is_removed.alias("_removed")
            ),
            CHANGE,
        )
        if self._is_worth_folding():
            self.replace(self.read())
        return written_df.filter("NOT _removed").select(*self.columns)

    def merge(self, df: DataFrame, order: Sequence[str]) -> None:
        """Merge `df` into the table, keeping the first row per key by `order` among existing and new rows.

        Merging is idempotent and independent of arrival order.
        """
        candidates = df.selectExpr(*self.columns, "true AS _is_new").unionByName(
            self.matching(df).selectExpr("*", "false AS _is_new")
        )
        self.upsert(
            deduplicate_by_key(candidates, self.key, [*order, "_is_new"]).filter(
                "_is_new"
            )
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in `df`."""
        existing_df = self.read()
        if self.key[0] in ("cik", "ticker", "target") and self.exists():
            existing_df = Wanted.among(df, self.key[0]).prune(
                existing_df, keep=F.col(self.key[0]).isNull()
            )
        return lookup_join(
            existing_df, df.select(*self.key).distinct(), self.key, "left_semi"
        )

    def _with_changes(self, base: DataFrame, commits: Sequence[str]) -> DataFrame:
        changes = self._scan(commits, f"{self.schema}, _version int, _removed boolean")
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC) AS _age"
        latest_df = changes.selectExpr("*", rank_expr).filter(
            "_age = 1 AND NOT _removed"
        )
        unchanged_df = lookup_join(
            base, changes.select(*self.key).distinct(), self.key, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.select(*self.columns))

    def _is_worth_folding(self) -> bool:
        base_commit, *change_commits = self._live_commits()
        if not change_commits or len(change_commits) % CHANGES_BETWEEN_CHECKS:
            return False
        sizes = [
            FileSystemPath(self.spark, f"{self.path}/{name}").size()
            for name in (base_commit, *change_commits)
        ]
        return sum(sizes[1:]) >= COMPACTION_THRESHOLD * sum(sizes)
