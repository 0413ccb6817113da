"""Store a tokenized corpus in ORC files for sequential or per-document reads by training jobs.

``tokens/`` is range-partitioned by document id, with one file per shard and one row per document in
ascending order. ORC stores the token ids with integer run-length encoding, in stripes that separate
tasks can read. Row indexes and Bloom filters on ``doc_id`` let readers skip files, stripes and row
groups.

Each row stores its offset within its shard. ``shards/`` stores each shard's start offset, so global
offsets need neither a second pass over the tokens nor a window over all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from epipanel.llm import arrays
from epipanel.llm.columns import select_id_and_text
from epipanel.llm.pieces import make_broadcast_loader
from epipanel.llm.texts import iter_chunks
from epipanel.llm.word_encoding import TextEncoder
from epipanel.session import get_shuffle_partitions, create_small_dataframe
from epipanel.storage.folders import Folder

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = (
    "shard int, shard_start long, n_tokens long, first_doc_id long, last_doc_id long"
)

# Use the minimum row index stride that ORC allows, since each row holds a whole document.
_INDEX_STRIDE = 1000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    by_word: bool = False,
    shards: int | None = None,
    stripe_bytes: int = 16 * 1024**2,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``eos_token_id``, and write the ids.

    ``by_word`` encodes each distinct word once, which is several times faster. The ids are the same
    if tokenization never crosses a word boundary (see ``pieces.find_safe_split_points``).

    The write is atomic, and the output directory must not exist. Null text is treated as empty and
    yields only the EOS token. Every row is written: null document ids sort first, and duplicate ids
    are ordered by text hash. Other columns are ignored. Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, path)
    if output_dir.exists():
        raise FileExistsError(f"{output_dir.path} exists already")
    get_encoder = make_broadcast_loader(spark, tokenizer_path, TextEncoder)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        encode = get_encoder().by_word if by_word else get_encoder().whole
        for chunk in iter_chunks(batches):
            ids, lengths = arrays.unpack_list_array(encode(chunk["text"]))
            ids_with_eos = np.insert(ids.to_numpy(), np.cumsum(lengths), eos_token_id)
            offsets = arrays.lengths_to_offsets(lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.build_list_array(ids_with_eos, offsets),
                }
            )
            tokens_written += len(ids_with_eos)

    sort_keys = col("doc_id"), xxhash64("text")
    partitioned_df = select_id_and_text(docs).repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _INDEX_STRIDE,
        "orc.row.index.stride": _INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with output_dir.parent.staging() as staging_dir:
        sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
            **options
        ).orc((staging_dir / "tokens").path)
        _build_shard_table(_read_token_rows(spark, staging_dir.path)).write.orc(
            (staging_dir / "shards").path
        )
        staging_dir.move_to(output_dir)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    Filters on ``doc_id`` are pushed down to the ORC reader, which uses indexes and Bloom filters.
    """
    shards_df = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    # The shard table is safe to broadcast: it holds only two numbers per file.
    tokens_df = _read_token_rows(spark, path).join(broadcast(shards_df), "shard")
    global_offset = col("shard_start") + col("offset")
    return tokens_df.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _build_shard_table(tokens_df: DataFrame) -> DataFrame:
    stats_df = tokens_df.groupBy("shard").agg(
        F.sum("n_tokens"), F.min("doc_id"), F.max("doc_id")
    )
    shard_rows, shard_start = [], 0
    for shard, n_tokens, first_id, last_id in sorted(stats_df.collect()):
        shard_rows.append((shard, shard_start, n_tokens, first_id, last_id))
        shard_start += n_tokens
    return create_small_dataframe(
        tokens_df.sparkSession, shard_rows, _SHARDS_SCHEMA
    ).coalesce(1)
