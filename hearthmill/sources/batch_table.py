"""A Parquet table of numbered batches with idempotent writes, for jobs that may fail and be retried."""

import re
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hearthmill.distributed.ordering import top_n_per_group
from hearthmill.errors import InputError
from hearthmill.sources import filesystem
from hearthmill.sources.ledger import Ledger
from hearthmill.sources.tables import is_write_complete, write_parquet

MAX_FOLDERS = 16
GRACE_SECONDS = 3600.0

_FOLDER_NAME_PATTERN = re.compile(r"batch=(\d+)|merged-\d+-(\d+)-\w+")


class BatchRange(NamedTuple):
    """A folder containing batches `first` through `last`, inclusive."""

    first: int
    last: int
    folder: str

    @property
    def span(self) -> int:
        return self.last - self.first + 1


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest batch."""
    return top_n_per_group(rows, keys, [F.desc("batch")], 1, "_rank").drop("_rank")


@dataclass(frozen=True)
class BatchTable:
    """A table that writes new batches to <path>/batch=<n> and compacts older ones into folders tracked by a manifest.

    A batch is visible only once its write has completed, and rewriting the latest batch overwrites it, so retrying
    after a failure creates no duplicates. A reader opens at most `max_folders` folders, regardless of the number of
    batches. During compaction, `condense` may drop rows that no reader needs, such as superseded versions.

    Folders replaced by compaction are retained for `grace_seconds` so that in-flight reads can finish. The writer then
    deletes the ones it created. Any others are never read again and are listed by `obsolete_folders`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    condense: Callable[[DataFrame], DataFrame] | None = None
    max_folders: int = MAX_FOLDERS
    grace_seconds: float = GRACE_SECONDS
    _replaced_at: dict[str, float] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.max_folders < 2:
            raise InputError(
                "A table needs at least two folders: one for its last batch and one for the others."
            )

    def parts(self) -> list[BatchRange]:
        """Return the batch ranges visible to readers, oldest first."""
        merged = self._merged_parts()
        last_merged = merged[-1].last if merged else -1
        unmerged = [
            BatchRange(last, last, name)
            for name, last in self._folders()
            if last > last_merged and name.startswith("batch=")
        ]
        return merged + sorted(
            part
            for part in unmerged
            if is_write_complete(self.spark, self._at(part.folder))
        )

    def next_batch(self) -> int:
        return max((part.last + 1 for part in self.parts()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those earlier than `before`, including the `batch` column."""
        df = self._rows_of(self.parts())
        return df if before is None else df.filter(F.col("batch") < before)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, treating batches as upserts."""
        return latest_rows(self.read(), keys)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch, compacting first if needed. Earlier batches are considered immutable from then on."""
        if any(batch <= part.last for part in self._merged_parts()):
            raise InputError(
                f"Batch {batch} of {self.path} is final. The table belongs to a run that got further."
            )
        self.compact(before=batch)
        filesystem.make_owned_folder(self.spark, self._at(f"batch={batch}"))
        return write_parquet(
            rows.select(*self.schema.names), self._at(f"batch={batch}")
        )

    def compact(self, before: int) -> None:
        """Merge the newest folders preceding batch `before` if adding another would exceed `max_folders`.

        To limit write amplification, the merge extends to older folders until the next one holds more batches than
        those being merged. The output goes to a new folder and is committed atomically by the manifest update.
        """
        parts = [part for part in self.parts() if part.last < before]
        if len(parts) >= self.max_folders:
            merge_start = self.max_folders - 2
            while merge_start and parts[merge_start - 1].span <= sum(
                part.span for part in parts[merge_start:]
            ):
                merge_start -= 1
            merged = [*parts[:merge_start], self._merge(parts[merge_start:])]
            merged += [part for part in self._merged_parts() if part.last >= before]
            self._manifest().append({"parts": merged})
            self._replaced_at.update(
                {part.folder: time.monotonic() for part in parts[merge_start:]}
            )
        for folder, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at >= self.grace_seconds:
                filesystem.remove_if_owned(self.spark, self._at(folder))
                del self._replaced_at[folder]

    def obsolete_folders(self) -> list[str]:
        """List the folders that compaction replaced or left incomplete. New readers never open them."""
        merged = self._merged_parts()
        active_folders = {part.folder for part in merged}
        last_merged = merged[-1].last if merged else -1
        return sorted(
            self._at(name)
            for name, last in self._folders()
            if last <= last_merged and name not in active_folders
        )

    def _at(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def _manifest(self) -> Ledger:
        return Ledger(self.spark, self._at("_manifest"))

    def _merged_parts(self) -> list[BatchRange]:
        entry = self._manifest().latest()
        return [BatchRange(*part) for part in entry.content["parts"]] if entry else []

    def _folders(self) -> list[tuple[str, int]]:
        """List the name and last batch number of every folder without reading its contents."""
        paths = filesystem.matching_paths(
            self.spark, f"{filesystem.as_pattern(self.path)}/*"
        )
        matches = [
            _FOLDER_NAME_PATTERN.fullmatch(path.rpartition("/")[2]) for path in paths
        ]
        return [(match[0], int(match[1] or match[2])) for match in matches if match]

    def _merge(self, parts: Sequence[BatchRange]) -> BatchRange:
        first = parts[0].first
        last = parts[-1].last
        df = self._rows_of(parts)
        merged = BatchRange(
            first, last, f"merged-{first}-{last}-{uuid.uuid4().hex[:12]}"
        )
        filesystem.make_owned_folder(self.spark, self._at(merged.folder))
        write_parquet(
            self.condense(df) if self.condense else df, self._at(merged.folder)
        )
        return merged

    def _rows_of(self, parts: Sequence[BatchRange]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        scans = [
            self.spark.range(0).select(
                *[
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                ]
            )
        ]
        # Single batches get their number from the partition folder name; merged folders store it as a data column.
        for is_single_batch, options in ((True, {"basePath": self.path}), (False, {})):
            if folders := [
                self._at(part.folder)
                for part in parts
                if (part.span == 1) == is_single_batch
            ]:
                reader = self.spark.read.schema(schema).options(**options)
                scans.append(reader.parquet(*map(filesystem.as_pattern, folders)))
        return reduce(DataFrame.union, scans[1:] or scans)
