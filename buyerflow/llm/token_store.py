"""Binary storage for a tokenized corpus, with random access to tokens by position.

A store is a directory. `shards/*.dac` hold the token ids of all documents in ascending `doc_id`
order. The Parquet table `index` has one row per shard segment: its `file`, `offset` and `length` in
bytes, `n_tokens`, and `start`, the position of its first token in the corpus.

A segment contains whole documents. Its layout, in little-endian 64-bit words, is the magic number
`TOKDAC01`, the document count, the count of non-null document ids, those ids, each document's token
count, and finally the tokens encoded with `direct_codes`.

Each task attempt writes its shard under a unique name, and only the attempt that Spark commits is
recorded in the index. The index is written last, so its presence marks the store as complete.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerflow.llm import direct_codes
from buyerflow.llm.arrays import lengths_to_offsets
from buyerflow.llm.columns import doc_id, input_partition_id, sanitized_text
from buyerflow.llm.encoder import ID_TYPE, BroadcastTokenizer, pack_ids
from buyerflow.llm.tasks import Batches, map_batches, map_texts
from buyerflow.operators.joins import lookup_join
from buyerflow.sources.files import FileSystem
from buyerflow.sources.scratch import Workspace

# Approximate input text size per segment. Each distinct word is looked up only once per segment.
SEGMENT_TEXT_BYTES = 4 << 20

_MAGIC = b"TOKDAC01"
_WORD = np.dtype("<i8")
_INDEX_SCHEMA = "file string, offset long, length long, n_tokens long, start long"
# Bin size, in tokens, for the range join between positions and segments.
_CHUNK_SIZE = 1 << 18


class Segment:
    """The documents and tokens of one segment, read in place from its buffer."""

    def __init__(self, buffer: memoryview) -> None:
        if bytes(buffer[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("not a segment of a token store")
        words = np.frombuffer(buffer, _WORD)
        n_docs, n_ids = words[1:3].tolist()
        non_null_ids, self.lengths, codes = np.split(words[3:], [n_ids, n_ids + n_docs])
        self.doc_ids = pa.concat_arrays(
            [pa.array(non_null_ids), pa.nulls(n_docs - n_ids, pa.int64())]
        )
        self.tokens = direct_codes.DirectCodes(codes.data)

    @staticmethod
    def to_bytes(doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
        """Serialize a segment. Documents with a null id must come last."""
        non_null_ids = doc_ids.drop_null().to_numpy()
        header = np.concatenate(
            [[len(doc_ids), len(non_null_ids)], non_null_ids, lengths]
        ).astype(_WORD)
        return _MAGIC + header.tobytes() + direct_codes.encode(tokens)


@dataclass(frozen=True)
class TokenStore:
    """A store at `location`, a URI that both Spark and PyArrow can access from every executor."""

    location: str

    def index(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.location}/index")

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read all documents as `doc_id`, `start`, `n_tokens` and `ids` (packed as `ID_TYPE`)."""

        def read_documents(batches: Batches) -> Iterator[dict]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                segment = self.segment(entry["file"], entry["offset"], entry["length"])
                offsets = lengths_to_offsets(segment.lengths)
                yield {
                    "doc_id": segment.doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": segment.lengths,
                    "ids": pack_ids(
                        segment.tokens.to_numpy().astype(ID_TYPE, copy=False), offsets
                    ),
                }

        # Index rows are small but expensive to process, so Spark must not coalesce the partitions.
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        entries = self.index(spark).repartition(n_partitions, "start")
        return map_batches(
            entries,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token` at each corpus `position` without decoding any other tokens.

        Null and out-of-range positions are omitted.
        """

        def read_tokens(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                by_segment = pa.table(batch).group_by(
                    ["file", "offset", "length", "start"]
                )
                for entry in by_segment.aggregate([("position", "list")]).to_pylist():
                    requested = np.array(entry["position_list"])
                    tokens = self.segment(
                        entry["file"], entry["offset"], entry["length"]
                    ).tokens
                    yield {
                        "position": requested,
                        "token": tokens.take(requested - entry["start"]),
                    }

        bins_expr = f"sequence(start div {_CHUNK_SIZE}, (start + n_tokens - 1) div {_CHUNK_SIZE})"
        index = self.index(positions.sparkSession).selectExpr(
            "*", f"explode({bins_expr}) stretch"
        )
        requested = positions.select(F.col("position").cast("long"))
        requested = requested.selectExpr(
            "position", f"position div {_CHUNK_SIZE} AS stretch"
        )
        matched = lookup_join(requested, index, ["stretch"], "inner")
        matched = matched.filter("position >= start AND position < start + n_tokens")
        return map_batches(
            matched.sortWithinPartitions("start"),
            read_tokens,
            "position long, token long",
        )

    def segment(self, file: str, offset: int, length: int) -> Segment:
        """Open the segment referenced by an index row. Local files are memory-mapped."""
        filesystem, shard_dir = _resolve_shard_dir(self.location)
        open_file = (
            pa.memory_map
            if filesystem.type_name == "local"
            else filesystem.open_input_file
        )
        with open_file(f"{shard_dir}/{file}") as shard:
            shard.seek(offset)
            return Segment(memoryview(shard.read_buffer(length)))


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> TokenStore:
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a store at `path`.

    Null or empty texts are stored as just `end_id`. All rows are stored, including duplicates. Rows
    that share a `doc_id` are ordered by text hash, and null ids sort last. Other columns are ignored,
    and empty input produces an empty store. Raises `FileExistsError` if the store already exists.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, path)
    if filesystem.exists(f"{path}/index"):
        raise FileExistsError(f"{path} already holds a token store")
    location = filesystem.qualified(path)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        docs.select(doc_id(), sanitized_text())
        .withColumns({"text_hash": F.xxhash64("text"), "part": input_partition_id()})
        .repartitionByRange(*sort_keys, "part")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    segments = map_texts(
        sorted_docs,
        lambda batches: _write_shard(batches, location, tokenizer, end_id),
        f"shard int, {_INDEX_SCHEMA}",
        SEGMENT_TEXT_BYTES,
    )
    with Workspace(spark, "segments") as workspace:
        _with_global_offsets(workspace.table(segments)).write.parquet(
            f"{location}/index"
        )
    return TokenStore(location)


def _write_shard(
    batches: Batches, location: str, tokenizer: BroadcastTokenizer, end_id: int
) -> Iterator[dict]:
    """Write one segment per batch and yield their index rows, with `start` relative to the shard."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = tokenizer.encoder()
    partition_id = TaskContext.get().partitionId()
    filename = f"{partition_id:06d}-{uuid4().hex}.dac"
    filesystem, shard_dir = _resolve_shard_dir(location)
    filesystem.create_dir(shard_dir)
    lengths, n_tokens = [], []
    with filesystem.open_output_stream(f"{shard_dir}/{filename}") as shard:
        for batch in chain([first_batch], batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            segment = Segment.to_bytes(batch["doc_id"], np.diff(offsets) + 1, token_ids)
            lengths.append(shard.write(segment))
            n_tokens.append(len(token_ids))
    yield {
        "shard": [partition_id] * len(lengths),
        "file": [filename] * len(lengths),
        "offset": lengths_to_offsets(lengths)[:-1],
        "length": lengths,
        "n_tokens": n_tokens,
        "start": lengths_to_offsets(n_tokens)[:-1],
    }


def _with_global_offsets(segments: DataFrame) -> DataFrame:
    """Convert each `start` to a corpus offset. The unpartitioned window has one row per shard."""
    shard_totals = segments.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    return (
        segments.join(
            shard_totals.select("shard", shard_offset.alias("earlier")), "shard"
        )
        .withColumn("start", F.col("start") + F.col("earlier"))
        .drop("shard", "earlier")
    )


def _resolve_shard_dir(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", f"{location}/shards")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{location}/shards"))
