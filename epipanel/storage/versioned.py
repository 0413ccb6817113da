"""A versioned Parquet table with atomic updates that needs no table format on the classpath.

Overwriting Parquet in place loses data if the job fails midway, and rewrites whole partitions to
change a few rows. Instead, each write commits a new version directory with a single rename::

    v=00000000-snapshot/        all rows
    v=00000001-append-batch7/   appended rows
    v=00000002-change/          upserted rows, plus deletion masks for all replaced rows

Replaced rows are located once, at write time. A file is rewritten only when a large fraction of its
rows is deleted, or when the deletion masks would be too large to broadcast. Reads therefore never
shuffle: files without deletions are scanned directly, and the rest are filtered by row position.
Readers never see a partial write, and committed files are never removed. Concurrent writers are
not supported.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from epipanel.operators.joins import join_null_safe, prefilter, range_pruning_predicate
from epipanel.session import borrowed_settings
from epipanel.storage.folders import CODEC, Folder, fingerprint, write_atomically

_SNAPSHOT = "snapshot"
_APPEND = "append"
_CHANGE = "change"
_PREFIX = "v="
_STATE = "_state.json"
_MASKS = "_replaced"
_PAGES = "_replaced_pages"

# A deletion mask is a bitmap over a block of 64 consecutive rows. ``_file`` is the file name hash.
_MASK_COLUMNS = "_file bigint, _block bigint, _mask bigint"
_MASK_ROWS = 64
# Reads broadcast the masks of 64 consecutive blocks as one row, called a page. Masks are sparse,
# so each is split into four 16-bit pieces and only the non-zero pieces are stored.
_PAGE_COLUMNS = (
    "_file bigint, _page bigint, _filled array<bigint>, _pieces array<smallint>"
)
_PAGE_BLOCKS, _MOST_PAGES = 64, 1_000_000
_MASK_PIECES, _PIECE_ROWS, _PIECE_BYTES = 4, 16, 2
_REWRITE_THRESHOLD = 0.3
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": 2**40}

# Files named with the same band hold similar rows, which pre-aggregate well when read by one task.
BAND_MARKER = "-band"
_MAX_SCANS = 32


class _Version(NamedTuple):
    number: int
    kind: str
    label: str | None = None

    @classmethod
    def parse(cls, folder_name: str) -> _Version:
        number, *rest = folder_name.removeprefix(_PREFIX).split("-", 2)
        return cls(int(number), *rest)

    @property
    def folder_name(self) -> str:
        return "-".join(
            filter(None, [f"{_PREFIX}{self.number:08d}", self.kind, self.label])
        )


class _Snapshot(NamedTuple):
    """The rows in ``folders``, excluding ``retired`` files and masked rows in ``touched`` files."""

    folders: Sequence[str]
    retired: Sequence[str] = ()
    touched: Sequence[str] = ()
    masks_in: str | None = None
    in_pieces: bool = False


class VersionedTable:
    """A Parquet table that supports upserts by ``key``. Keys may be non-unique or contain nulls.

    Writes take an optional ``label`` used to detect retried batches. Beyond ``max_changes`` appends
    and upserts, the smaller ones are compacted. A read broadcasts at most ``max_mask_bytes`` of
    packed deletion masks, and at most ``max_masks`` masks if that limit is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = 24,
        max_masks: float = math.inf,
        max_mask_bytes: int = 80_000_000,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.max_changes = max_changes
        self.max_masks = max_masks
        self.max_mask_bytes = max_mask_bytes

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def stamp(self) -> str:
        """Return a fingerprint of the latest version, which changes with every write."""
        return fingerprint([self.folder / self._versions()[-1].folder_name])

    def labels(self) -> list[str]:
        """List the distinct labels of committed writes, oldest first."""
        return list(
            dict.fromkeys(
                version.label for version in self._versions() if version.label
            )
        )

    def companion(self, name: str, key: Sequence[str]) -> VersionedTable:
        """Return an auxiliary table stored under this table's directory."""
        return VersionedTable(
            self.spark, (self.folder / f"_{name}").path, key, self.max_changes
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame.

        Pass ``schema`` to skip Spark's schema inference job.
        """
        state = self._state()
        df = self._scan(state, schema)
        bands = _group_files_by_band(_list_input_files(df))
        if not state.touched and len(bands) <= 1:
            return df
        pages = broadcast(self._stored_pages(state)) if state.touched else None
        scans = []
        for files in bands:
            if unmasked_files := files.difference(state.touched):
                scans.append(df.filter(_file_name_predicate(sorted(unmasked_files))))
            if masked_files := files.intersection(state.touched):
                scans.append(
                    _apply_deletion_masks(
                        df.filter(_file_name_predicate(sorted(masked_files))), pages
                    )
                )
        return reduce(DataFrame.union, (scan.select(df.columns) for scan in scans))

    def create(self, df: DataFrame) -> None:
        """Write the first version, failing if the path already contains a table or other data."""
        self.check_vacant()
        self.replace_all(df)

    def check_vacant(self) -> None:
        """Raise ``FileExistsError`` if the path contains a table or other data."""
        if any(not name.startswith(("_", ".")) for name in self.folder.names()):
            raise FileExistsError(f"{self.folder.path} holds a table already")

    def replace_all(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        write_atomically(df, self.folder / self._next_name(_SNAPSHOT, label))

    def adopt(self, staging_dir: Folder) -> None:
        """Overwrite the table by committing a staged Parquet directory as a new snapshot."""
        staging_dir.move_to(self.folder / self._next_name(_SNAPSHOT))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows without checking for existing keys."""
        self._add(df, _APPEND, label)

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, label: str | None = None
    ) -> None:
        """Delete existing rows whose key is in ``df`` or ``cleared``, then insert ``df``.

        Keys in ``cleared`` that match no rows use no storage.
        """
        self._add(df, _CHANGE, label, cleared)

    def superseded_paths(self) -> list[str]:
        """List the paths that the current snapshot no longer needs, for a retention policy."""
        state = self._state()
        names = [version.folder_name for version in self._versions()]
        unused = [
            name for name in names if name not in [*state.folders, state.masks_in]
        ]
        return [f"{self.folder.path}/{name}" for name in [*unused, *state.retired]]

    def _add(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        cleared: DataFrame | None = None,
    ) -> None:
        if not self.exists():
            self.replace_all(df, label)
            return
        state, version_name = self._state(), self._next_name(kind, label)
        existing_df = self._scan(state, df.schema)
        masks = self._masks(self.folder / state.masks_in) if state.touched else None
        with self.folder.staging() as staging_dir, self.folder.staging() as scratch_dir:
            df.write.parquet(staging_dir.path, compression=CODEC)
            rewrite_costs = {}
            if kind == _CHANGE:
                keys = (
                    self.spark.read.schema(df.schema)
                    .parquet(staging_dir.path)
                    .select(self.key)
                )
                keys = (
                    keys
                    if cleared is None
                    else keys.unionByName(cleared.select(self.key))
                )
                _extend_deletion_masks(masks, existing_df, keys).write.parquet(
                    (scratch_dir / _MASKS).path
                )
                masks = self._masks(scratch_dir)
                masked_files, rewrite_costs = self._touched_and_worn(existing_df, masks)
                mask_version = version_name if masked_files else None
                state = state._replace(
                    touched=masked_files, masks_in=mask_version, in_pieces=True
                )
                if masked_files:
                    masks.filter(_file_hash_predicate(masked_files)).write.parquet(
                        (staging_dir / _MASKS).path
                    )
                    _pack_mask_pages(masks, masked_files).write.parquet(
                        (staging_dir / _PAGES).path
                    )

            dirs_to_compact = self._smaller_folders(state)
            if files_to_compact := [
                file
                for file in _list_input_files(existing_df)
                if _folder_of(file) in dirs_to_compact
            ]:
                pages = (
                    None if masks is None else _pack_mask_pages(masks, files_to_compact)
                )
                live_df = _apply_deletion_masks(
                    existing_df.filter(_file_name_predicate(files_to_compact)), pages
                )
                sorted_df = live_df.orderBy(*self.key, "_file", "_row").select(
                    existing_df.columns
                )
                sorted_df.write.parquet(staging_dir.path, "append", compression=CODEC)
            if files_to_rewrite := [
                file
                for file in rewrite_costs
                if _folder_of(file) not in dirs_to_compact
            ]:
                self._copy_unmasked(
                    existing_df,
                    masks,
                    {file: rewrite_costs[file] for file in files_to_rewrite},
                    staging_dir,
                )
            retired_files = [*state.retired, *rewrite_costs]
            state = state._replace(
                folders=[
                    folder
                    for folder in [*state.folders, version_name]
                    if folder not in dirs_to_compact
                ],
                retired=[
                    file
                    for file in retired_files
                    if _folder_of(file) not in dirs_to_compact
                ],
                touched=[
                    file
                    for file in state.touched
                    if _folder_of(file) not in dirs_to_compact
                ],
            )
            (staging_dir / _STATE).write_text(json.dumps(state._asdict()))
            staging_dir.move_to(self.folder / version_name)

    def _touched_and_worn(
        self, df: DataFrame, masks: DataFrame
    ) -> tuple[list[str], dict[str, float]]:
        """Split files with deleted rows into those that stay masked and those to rewrite.

        Each file to rewrite maps to its cost: the fraction of the broadcast budget its masks use.
        """
        row_counts = df.groupBy(col("_metadata.file_name")).agg(
            count("*").alias("rows")
        )
        piece_count = F.sum(sum((piece != 0).cast("int") for piece in _split_mask()))
        broadcast_cost = greatest(
            piece_count * _PIECE_BYTES / self.max_mask_bytes,
            count("*") / self.max_masks,
            count_distinct(_page_index()) / _MOST_PAGES,
        )
        mask_stats = masks.groupBy("_file").agg(
            F.sum(bit_count("_mask")).alias("replaced"), broadcast_cost.alias("load")
        )
        file_stats = row_counts.join(mask_stats, xxhash64("file_name") == col("_file"))
        deleted_ratio = col("replaced") / col("rows")
        paths = {file.partition("/")[2]: file for file in _list_input_files(df)}
        masked_files = []
        rewrite_costs = {}
        remaining_budget = 1.0
        for ratio, cost, name in sorted(
            file_stats.select(deleted_ratio, "load", "file_name").collect()
        ):
            remaining_budget -= cost
            if ratio < _REWRITE_THRESHOLD and remaining_budget >= 0:
                masked_files.append(paths[name])
            else:
                rewrite_costs[paths[name]] = cost
        return masked_files, rewrite_costs

    def _copy_unmasked(
        self,
        df: DataFrame,
        masks: DataFrame,
        costs: Mapping[str, float],
        target: Folder,
    ) -> None:
        """Rewrite files without their deleted rows, in batches sized by the broadcast budget.

        One task per file preserves row order without a shuffle or sort.
        """
        batches = defaultdict(list)
        for file, cumulative_cost in zip(
            costs, accumulate(costs.values()), strict=True
        ):
            batches[int(cumulative_cost)].append(file)
        for files in batches.values():
            live_df = _apply_deletion_masks(
                df.filter(_file_name_predicate(files)),
                broadcast(_pack_mask_pages(masks, files)),
            )
            with borrowed_settings(self.spark, _ONE_FILE_PER_TASK):
                live_df.select(df.columns).write.parquet(
                    target.path, "append", compression=CODEC
                )

    def _smaller_folders(self, state: _Snapshot) -> list[str]:
        """Select the smaller half of the deltas for compaction once ``max_changes`` is reached."""
        deltas = state.folders[1:]
        if len(deltas) < self.max_changes:
            return []
        return sorted(deltas, key=lambda name: (self.folder / name).size())[
            : (len(deltas) + 1) // 2
        ]

    def _scan(self, state: _Snapshot, schema: StructType | None) -> DataFrame:
        paths = [f"{self.folder.path}/{name}" for name in state.folders]
        df = self.spark.read.load(paths, "parquet", schema)
        return df.filter(~_file_name_predicate(state.retired)) if state.retired else df

    def _masks(self, version_dir: Folder) -> DataFrame:
        return self.spark.read.schema(_MASK_COLUMNS).parquet(
            (version_dir / _MASKS).path
        )

    def _stored_pages(self, state: _Snapshot) -> DataFrame:
        """Read the stored mask pages, or rebuild them if the version uses the legacy layout."""
        version_dir = self.folder / state.masks_in
        if not state.in_pieces:
            return _pack_mask_pages(self._masks(version_dir), state.touched)
        return self.spark.read.schema(_PAGE_COLUMNS).parquet(
            (version_dir / _PAGES).path
        )

    def _next_name(self, kind: str, label: str | None = None) -> str:
        number = max((version.number for version in self._versions()), default=-1) + 1
        return _Version(number, kind, label).folder_name

    def _versions(self) -> list[_Version]:
        return [
            _Version.parse(name)
            for name in self.folder.names()
            if name.startswith(_PREFIX)
        ]

    def _state(self) -> _Snapshot:
        if not (versions := self._versions()):
            raise FileNotFoundError(f"no table is stored at {self.folder.path}")
        if versions[-1].kind == _SNAPSHOT:
            return _Snapshot([versions[-1].folder_name])
        return _Snapshot(
            **json.loads((self.folder / versions[-1].folder_name / _STATE).read_text())
        )


def _list_input_files(df: DataFrame) -> list[str]:
    """List a scan's input files as ``folder/name``."""
    return [unquote("/".join(path.split("/")[-2:])) for path in df.inputFiles()]


def _group_files_by_band(files: Iterable[str]) -> list[set[str]]:
    """Group files by band into at most ``_MAX_SCANS`` sets that are each scanned together."""
    bands = defaultdict(set)
    for file in files:
        band_match = re.search(rf"/.*{BAND_MARKER}([0-9]+)-", file)
        bands[int(band_match[1]) % _MAX_SCANS if band_match else 0].add(file)
    return [bands[band] for band in sorted(bands)]


def _folder_of(file: str) -> str:
    return file.partition("/")[0]


def _to_sql_list(files: Iterable[str], template: str) -> str:
    """Format file names as one SQL list, since passing thousands of literals to the JVM is slow."""
    return ", ".join(template.format(file.partition("/")[2]) for file in files)


def _file_name_predicate(files: Iterable[str]) -> Column:
    """Build a file name predicate, which Spark uses to prune files before opening them."""
    return expr(f"_metadata.file_name IN ({_to_sql_list(files, "'{}'")})")


def _file_hash_predicate(files: Iterable[str]) -> Column:
    return expr(f"_file IN ({_to_sql_list(files, "xxhash64('{}')")})")


def _with_row_positions(df: DataFrame) -> DataFrame:
    row_index = col("_metadata.row_index")
    position_columns = {
        "_file": xxhash64("_metadata.file_name"),
        "_block": floor(row_index / _MASK_ROWS),
    }
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (row_index % _MASK_ROWS).cast("int")
    )
    return df.withColumns(position_columns | {"_row": row_index, "_bit": bit})


def _extend_deletion_masks(
    existing_masks: DataFrame | None, df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Add rows matching ``keys`` to the masks. Reads only key columns, pruning rows if possible."""
    candidates = prefilter(
        _with_row_positions(df).filter(range_pruning_predicate(keys)), keys
    )
    # Pre-aggregate by key and block so that hot keys don't skew the join.
    key_masks = candidates.groupBy(*keys.columns, "_file", "_block").agg(
        bit_or("_bit").alias("_mask")
    )
    masks = join_null_safe(key_masks, keys.distinct(), keys.columns, "left_semi").drop(
        *keys.columns
    )
    masks = masks if existing_masks is None else masks.unionByName(existing_masks)
    return masks.groupBy("_file", "_block").agg(bit_or("_mask").alias("_mask"))


def _page_index() -> Column:
    return floor(col("_block") / _PAGE_BLOCKS)


def _block_bit() -> Column:
    block_offset = (col("_block") % _PAGE_BLOCKS).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), block_offset)


def _split_mask() -> list[Column]:
    """Split a mask into 16-bit integers, least significant first."""
    shift = _MASK_ROWS - _PIECE_ROWS
    offsets = range(0, _MASK_ROWS, _PIECE_ROWS)
    return [
        shiftright(shiftleft("_mask", shift - offset), shift).cast("short")
        for offset in offsets
    ]


def _pack_mask_pages(masks: DataFrame, files: Iterable[str]) -> DataFrame:
    """Pack the masks of ``files`` into pages of non-zero pieces, sorted by piece index, then block.

    ``_filled`` holds one bitmap per piece index, marking the blocks whose piece is stored.
    """
    exploded_pieces = posexplode(array(*_split_mask())).alias("_place", "_piece")
    pieces = (
        masks.filter(_file_hash_predicate(files))
        .select("_file", "_block", exploded_pieces)
        .filter("_piece != 0")
    )
    presence_bitmaps = [
        bit_or(when(col("_place") == piece_index, _block_bit()).otherwise(0))
        for piece_index in range(_MASK_PIECES)
    ]
    sorted_pieces = sort_array(collect_list(struct("_place", "_block", "_piece")))[
        "_piece"
    ]
    by_page = pieces.groupBy("_file", _page_index().alias("_page"))
    return by_page.agg(
        array(*presence_bitmaps).alias("_filled"), sorted_pieces.alias("_pieces")
    )


def _apply_deletion_masks(df: DataFrame, pages: DataFrame | None) -> DataFrame:
    if pages is None:
        return _with_row_positions(df)
    joined_df = (
        _with_row_positions(df)
        .withColumn("_page", _page_index())
        .join(pages, ["_file", "_page"], "left")
    )
    piece_index = (col("_row") % _MASK_ROWS / _PIECE_ROWS).cast("int")
    block_offset = (col("_block") % _PAGE_BLOCKS).cast("int")
    shifted_bitmap = call_function(
        "shiftrightunsigned", get("_filled", piece_index), block_offset
    )
    cumulative_count = sum(
        when(piece_index >= i, bit_count(get("_filled", i))).otherwise(0)
        for i in range(_MASK_PIECES)
    )
    stored_piece = get("_pieces", cumulative_count - bit_count(shifted_bitmap))
    piece = when(shifted_bitmap.bitwiseAND(1) == 1, stored_piece).otherwise(0)
    return joined_df.filter(
        bit_get(piece, (col("_row") % _PIECE_ROWS).cast("int")) == 0
    )
