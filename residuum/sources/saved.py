"""Versioned storage for tables and models, with atomic commits.

Every write goes to a new numbered subdirectory and commits by creating a marker file in it. Readers
see only committed versions. Nothing is overwritten, renamed or deleted, so the protocol is safe on
object stores, and a rerun ignores partial output from interrupted writes. Each version includes a
manifest of the versions that were live at commit time, so readers need only the latest manifest.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from residuum.operators.joins import estimate_size_bytes
from residuum.sources import filesystem
from residuum.sources.scratch import materialize

MARKER_FILE = "_COMPLETE"
MANIFEST_FILE = "_manifest.json"
SCHEMA_FILE = "_schema.json"
COUNT_FILE = "_count.json"
MODEL_FILE = "model.json"

# A "full" snapshot supersedes earlier versions, "more" appends rows, "changes" is merged on read.
FULL, MORE, CHANGES = "full", "more", "changes"

# Number of same-generation appends that are compacted into one version of the next generation.
APPENDS_PER_MERGE = 16

# Broadcast threshold for the changed keys used to look up the affected rows.
SMALL_CHANGES_BYTES = 32 * 2**20

Model = TypeVar("Model")


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed to preserve data on a round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


class Batch(NamedTuple):
    """A write identifier: a strictly increasing ``number`` and the ID of its source ``stream``."""

    number: int
    stream: str | None = None


class _Version(NamedTuple):
    name: str
    kind: str
    generation: int = 0


class _Manifest(NamedTuple):
    """The last committed batch and the live versions (latest snapshot onward), oldest first."""

    last: Batch = Batch(-1)
    live: Sequence[_Version] = ()

    def next_batch(self, path: str, batch: Batch | None) -> Batch | None:
        """Return the batch to commit, or ``None`` if ``batch`` was already committed."""
        if batch is None:
            return self.last._replace(number=self.last.number + 1)
        if batch.stream and self.last.stream not in (None, batch.stream):
            raise ValueError(
                f"{path} belongs to another stream; was its checkpoint lost?"
            )
        if 0 < batch.number < self.last.number:
            raise ValueError(
                f"{path} is past batch {batch.number}; was the checkpoint lost?"
            )
        return batch if batch.number > self.last.number else None


def _manifest(spark: SparkSession, path: str, newest: bool = True) -> _Manifest:
    for name in filesystem.glob(spark, f"{path}/[0-9]*", reverse=newest):
        if filesystem.exists(spark, f"{path}/{name}/{MARKER_FILE}"):
            last, live = json.loads(
                filesystem.read_text(spark, f"{path}/{name}/{MANIFEST_FILE}")
            )
            return _Manifest(Batch(*last), [_Version(*version) for version in live])
    return _Manifest()


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed version of a table or model."""
    return bool(_manifest(spark, path).live)


def _commit_version(
    spark: SparkSession,
    path: str,
    batch: Batch,
    write: Callable[[str], None],
    kept: Sequence[_Version] = (),
    kind: str = FULL,
    generation: int = 0,
) -> None:
    """Write and commit a new version, retaining the ``kept`` versions in its manifest."""
    version = _Version(
        f"{batch.number:010d}-{kind}-{uuid.uuid4().hex[:12]}", kind, generation
    )
    version_dir = f"{path}/{version.name}"
    manifest = _Manifest(batch, [*kept, version])
    write(version_dir)
    filesystem.write_text(spark, f"{version_dir}/{MANIFEST_FILE}", json.dumps(manifest))
    filesystem.write_text(spark, f"{version_dir}/{MARKER_FILE}", "")


@dataclass(frozen=True)
class SavedTable:
    """A versioned table stored under ``path``. Supports only one writer at a time.

    Write methods take an optional ``batch``. A repeat of the last batch is skipped, which makes
    micro-batch replays idempotent, and a batch from a different stream raises an error. Batch 0 is
    written only if the table does not exist yet.
    """

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return is_saved(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current table contents using the stored schema."""
        live = _manifest(self.spark, self.path).live
        return (
            self._merged(live)
            if live and live[-1].kind == CHANGES
            else self._read(live)
        )

    def read_first(self) -> DataFrame:
        """Read the first committed version, ignoring later writes."""
        return self._read(_manifest(self.spark, self.path, newest=False).live)

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partition_by: Sequence[str] = (),
    ) -> SavedTable:
        """Replace the table contents with ``rows``."""
        if batch := _manifest(self.spark, self.path).next_batch(self.path, batch):
            _commit_version(
                self.spark, self.path, batch, self._writer(rows, partition_by)
            )
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> SavedTable:
        """Append ``rows``, periodically compacting recent appends to limit live versions."""
        manifest = _manifest(self.spark, self.path)
        if batch := manifest.next_batch(self.path, batch):
            live, generation, tail_len = manifest.live, 0, APPENDS_PER_MERGE - 1
            while [version[1:] for version in live[-tail_len:]] == [
                (MORE, generation)
            ] * tail_len:
                rows = self._read(live[-tail_len:]).unionByName(rows)
                live, generation = live[:-tail_len], generation + 1
            write = self._writer(rows.hint("rebalance") if generation else rows)
            _commit_version(self.spark, self.path, batch, write, live, MORE, generation)
        return self

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first creating it from ``build()`` if it does not exist."""
        if not self.exists():
            self.replace(build())
        return self.read()

    def _merged(self, versions: Sequence[_Version]) -> DataFrame:
        raise ValueError(
            f"{self.path} holds upserts, so it must be read as a KeyedTable"
        )

    def _read(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"No complete table under {self.path}")
        version_dirs = [f"{self.path}/{version.name}" for version in versions]
        schema_json = filesystem.read_text(
            self.spark, f"{version_dirs[-1]}/{SCHEMA_FILE}"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read.options(**self.file_format.options)
        return reader.load(version_dirs, self.file_format.name, schema)

    def _writer(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Callable[[str], None]:
        def write(version_dir: str) -> None:
            writer = rows.write.options(**self.file_format.options)
            writer.save(
                version_dir,
                self.file_format.name,
                partitionBy=list(partition_by) or None,
            )
            filesystem.write_text(
                self.spark, f"{version_dir}/{SCHEMA_FILE}", rows.schema.json()
            )

        return write


@dataclass(frozen=True)
class CountedTable(SavedTable):
    """A saved table that records each version's row count in a sidecar file at write time."""

    def count(self) -> int:
        """Return the row count, scanning the table only if a live version has no stored count."""
        live = _manifest(self.spark, self.path).live
        count_files = [f"{self.path}/{version.name}/{COUNT_FILE}" for version in live]
        if count_files and all(
            filesystem.exists(self.spark, file) for file in count_files
        ):
            return sum(
                int(filesystem.read_text(self.spark, file)) for file in count_files
            )
        return self.read().count()

    def _writer(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Callable[[str], None]:
        metrics = Observation()
        write_rows = super()._writer(
            rows.observe(metrics, F.count("*").alias("n")), partition_by
        )

        def write(version_dir: str) -> None:
            write_rows(version_dir)
            filesystem.write_text(
                self.spark, f"{version_dir}/{COUNT_FILE}", str(metrics.get["n"])
            )

        return write


@dataclass(frozen=True, kw_only=True)
class KeyedTable(SavedTable):
    """A merge-on-read table with one row per non-null ``key``, maintained by upserts.

    ``combine`` reduces rows to one per key and must be associative and commutative, like max or
    sum. This lets an upsert store only the rows for changed keys, and readers merge only those
    keys. After ``max_pending`` such upserts, the next one compacts the table. Set ``picks`` if
    ``combine`` always selects one of its input rows, as max does, to skip writing changes that
    would not replace the existing row.
    """

    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    picks: bool = False
    max_pending: int = 16

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> SavedTable:
        """Upsert ``changes``, which must have at most one row per key."""
        manifest = _manifest(self.spark, self.path)
        if not (live := manifest.live):
            return self.replace(changes, batch)
        if len(live) > self.max_pending:
            return self.replace(
                self.combine(self._read(live).unionByName(changes)), batch
            )
        if batch := manifest.next_batch(self.path, batch):
            delta = (
                self._winners(materialize(changes), self._read(live))
                if self.picks
                else changes
            )
            _commit_version(
                self.spark, self.path, batch, self._writer(delta), live, CHANGES
            )
        return self

    def _changed_keys(self, changes: DataFrame) -> DataFrame | None:
        """Return the changed keys with a broadcast hint, or ``None`` if too large to broadcast."""
        keys = changes.select(*self.key)
        return (
            F.broadcast(keys)
            if estimate_size_bytes(keys) <= SMALL_CHANGES_BYTES
            else None
        )

    def _winners(self, changes: DataFrame, target: DataFrame) -> DataFrame:
        keys = self._changed_keys(changes) or changes
        matched_df = materialize(
            target.join(keys, list(self.key), "left_semi").select(target.columns)
        )
        return self.combine(matched_df.unionByName(changes)).subtract(matched_df)

    def _merged(self, versions: Sequence[_Version]) -> DataFrame:
        base = self._read(versions[:1])
        changes = self._read(versions[1:])
        if (keys := self._changed_keys(changes)) is None:
            return self.combine(base.unionByName(changes))
        matched_df, unmatched_df = (
            base.join(keys, list(self.key), how) for how in ("semi", "anti")
        )
        return self.combine(changes.unionByName(matched_df)).unionByName(unmatched_df)


def save_model(spark: SparkSession, path: str, model) -> None:
    """Save a fitted scaler or model as JSON, superseding any earlier version under ``path``."""
    model_json = json.dumps(dataclasses.asdict(model), indent=2)

    def write(version_dir: str) -> None:
        filesystem.write_text(spark, f"{version_dir}/{MODEL_FILE}", model_json)

    _commit_version(spark, path, _manifest(spark, path).next_batch(path, None), write)


def load_model(spark: SparkSession, path: str, model_type: type[Model]) -> Model:
    """Load the latest model saved under ``path`` by :func:`save_model`."""
    versions = _manifest(spark, path).live
    if not versions:
        raise FileNotFoundError(f"No complete model under {path}")
    model_json = filesystem.read_text(spark, f"{path}/{versions[-1].name}/{MODEL_FILE}")
    return model_type.from_dict(json.loads(model_json))
