"""Store a corpus as one stream of token ids ordered by ``doc_id``, with Re-Pair compression and random access.

A store is a directory with two Parquet tables. Each row of ``shards`` holds consecutive, complete documents: their
ids and sizes, plus the grammar's ``rules``, ``lengths`` and ``sequence`` as bit-packed integers. A shard records
its ``offset`` within the partition (``part``) written by one task, and ``parts`` holds each partition's start offset.
Texts are shuffled and tokenized only once. Spark's writers commit the files, so failed tasks leave no partial output.
"""

import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stormledger.llm.grammar import Grammar, compress
from stormledger.llm.texts import iter_chunk_slices, lengths_to_offsets, sanitize_text
from stormledger.llm.tokenizing import validate_per_word_encoding, build_text_encoder
from stormledger.sources.literals import literal_table

SHARDS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_sizes": pa.list_(pa.int64()),
        "n_terminals": pa.int64(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
PARTS_SCHEMA = pa.schema({"part": pa.int32(), "part_start": pa.int64()})
SHARDS_PER_FILE = 32
ENCODE_BATCH_BYTES = 12 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_ids: int = 1 << 20,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write a new store at ``path``.

    Null text is treated as empty and encodes to just ``end_id``. Rows with duplicate ids are all stored, ordered
    by text hash, and null ids sort first. A shard holds at most ``shard_ids`` tokens, or a single document of
    any length. Empty input produces an empty store, and other columns are ignored.

    Set ``by_word`` if the tokenizer drops whitespace and never merges across it or between a word and its
    trailing punctuation. Each distinct word is then encoded once, producing the same ids several times faster.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        validate_per_word_encoding(definition)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": definition, "by_word": by_word}
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _encode_shards,
                shared=tokenizer_broadcast,
                end_id=end_id,
                shard_ids=shard_ids,
            ),
            from_arrow_schema(SHARDS_SCHEMA),
        )
    )
    shards.write.option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(
        f"{path}/shards", compression="uncompressed"
    )

    part_sizes = sorted(
        _read_table(spark, path, "shards", SHARDS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_ids"))
        .collect()
    )
    part_starts = zip(
        [part for part, _ in part_sizes],
        lengths_to_offsets([size for _, size in part_sizes]).tolist(),
    )
    literal_table(spark, part_starts, from_arrow_schema(PARTS_SCHEMA)).coalesce(
        1
    ).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset) and ``ids`` for every stored document."""
    return _decode_documents(
        spark, path, "ids array<int>", lambda ids: {"ids": ids.view("<i4")}
    )


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (CRC-32 of the decoded little-endian 32-bit ids)."""
    fields = "n_tokens long, ids_crc32 long"
    return _decode_documents(
        spark,
        path,
        fields,
        lambda ids: {"n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)},
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard.

    The scan skips files from other partitions, and only symbols that overlap the range are expanded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            slice_start = max(start, shard["start"])
            ids = _decode_grammar(shard).decode(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch({"start": [slice_start], "ids": [ids.view("<i4")]})

    part_bound_exprs = (
        f"max(IF(part_start <= {offset:d}, part, -1))" for offset in (start, stop)
    )
    part_filter = col("part").between(
        *_read_table(spark, path, "parts", PARTS_SCHEMA)
        .selectExpr(*part_bound_exprs)
        .first()
    )
    overlaps = greatest("start", lit(start)) < least(expr("start + n_ids"), lit(stop))
    return (
        _read_shards_with_offsets(spark, path)
        .where(part_filter & overlaps)
        .mapInArrow(decode_range, "start long, ids array<int>")
    )


def pack(values: np.ndarray) -> bytes:
    """Bit-pack 32-bit values as a (count, bit width) header, the low 16 bits of each value, and one bitmap per higher bit."""
    width = int(values.max(initial=0)).bit_length()
    bitmaps = [np.packbits((values & 1 << bit) != 0) for bit in range(16, width)]
    return b"".join(
        part.tobytes()
        for part in [
            np.array([values.size, width], "<u4"),
            values.astype("<u2"),
            *bitmaps,
        ]
    )


def unpack(packed: bytes) -> np.ndarray:
    count, width = np.frombuffer(packed, "<u4", 2).tolist()
    values = np.frombuffer(packed, "<u2", count, offset=8).astype(np.uint32)
    for bit in range(16, width):
        bitmap = np.frombuffer(
            packed, np.uint8, offset=8 + 2 * count + (bit - 16) * ((count + 7) // 8)
        )
        values |= np.unpackbits(bitmap, count=count).astype(np.uint32) << bit
    return values


def _encode_shards(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int, shard_ids: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its word cache.
    if "encode" not in shared.value:
        shared.value["encode"] = build_text_encoder(**shared.value)
    offset = 0
    for batch in batches:
        for chunk in iter_chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), ENCODE_BATCH_BYTES, len(batch)
        ):
            doc_ids = batch["doc_id"][chunk]
            encoded = shared.value["encode"](batch["text"][chunk])
            sizes = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            for shard_slice in iter_chunk_slices(sizes, shard_ids, len(sizes)):
                ids = np.insert(
                    encoded[shard_slice].flatten().to_numpy(),
                    np.cumsum(sizes[shard_slice] - 1),
                    end_id,
                )
                n_terminals, *arrays = compress(ids)
                metadata = [
                    TaskContext.get().partitionId(),
                    offset,
                    len(ids),
                    doc_ids[shard_slice].to_pylist(),
                    sizes[shard_slice],
                ]
                yield pa.record_batch(
                    [[value] for value in (*metadata, n_terminals, *map(pack, arrays))],
                    SHARDS_SCHEMA,
                )
                offset += len(ids)


def _read_table(
    spark: SparkSession, path: str, name: str, schema: pa.Schema
) -> DataFrame:
    return spark.read.schema(from_arrow_schema(schema)).parquet(f"{path}/{name}")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    joined_df = _read_table(spark, path, "shards", SHARDS_SCHEMA).join(
        _read_table(spark, path, "parts", PARTS_SCHEMA), "part"
    )
    return joined_df.withColumn("start", col("part_start") + col("offset"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _decode_grammar(shard: dict) -> Grammar:
    rules, lengths, sequence = (
        unpack(shard[name]) for name in ("rules", "lengths", "sequence")
    )
    return Grammar(shard["n_terminals"], rules.reshape(-1, 2), lengths, sequence)


def _decode_documents(
    spark: SparkSession,
    path: str,
    fields: str,
    build_record: Callable[[np.ndarray], dict],
) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            offsets = lengths_to_offsets(shard["doc_sizes"])
            documents = np.split(_decode_grammar(shard).decode(), offsets[1:-1])
            records = pa.RecordBatch.from_pylist(
                [build_record(ids) for ids in documents]
            )
            records_with_offsets = records.add_column(
                0, "start", pa.array(shard["start"] + offsets[:-1])
            )
            yield records_with_offsets.add_column(
                0, "doc_id", pa.array(shard["doc_ids"], pa.int64())
            )

    return _read_shards_with_offsets(spark, path).mapInArrow(
        decode, f"doc_id long, start long, {fields}"
    )
