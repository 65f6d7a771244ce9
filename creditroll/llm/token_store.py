"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables::

    shards/  one row per shard: ``part``, ``offset`` within that partition, ``n_tokens``, its ``doc_ids`` and
             ``doc_lengths``, and the five arrays of its Re-Pair grammar. Each array is serialized as one byte
             giving the integer width, followed by little-endian unsigned integers.
    parts/   ``part, start``: the stream offset at which each partition's shards begin. Written last.

Files are committed by Spark's built-in writer, so executor loss or task retries leave no partial output.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
)

from creditroll.llm.arrays import (
    Kernel,
    get_lengths,
    lengths_to_offsets,
    slices,
    bytes_to_strings,
)
from creditroll.llm.encoding import ENCODING_SLICE_SIZE, cache_per_worker
from creditroll.llm.grammar import Grammar, compress
from creditroll.llm.tables import sanitize_text

TOKENS_PER_SHARD = 2**19

_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in Grammar._fields)
)
# Rows are large, so check page and row group sizes after every row to keep them small enough for data skipping.
_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _pack_integers(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack_grammar(shard: dict) -> Grammar:
    return Grammar(
        *(
            np.frombuffer(shard[name][1:], f"<u{shard[name][0]}")
            for name in Grammar._fields
        )
    )


def _build_shard(
    docs: pa.RecordBatch, id_lists: pa.ListArray, eos_id: int, offset: int
) -> pa.RecordBatch:
    lengths = get_lengths(id_lists)
    ids = np.insert(
        id_lists.flatten().to_numpy().astype(np.uint32), np.cumsum(lengths), eos_id
    )
    metadata = {
        "part": docs["part"][:1],
        "offset": [offset],
        "n_tokens": [len(ids)],
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "doc_lengths": [lengths.astype(np.int64) + 1],
    }
    return pa.record_batch(
        metadata
        | {
            name: [_pack_integers(array)]
            for name, array in compress(ids)._asdict().items()
        }
    )


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder_factory: Callable[[], Kernel],
    eos_id: int,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Encode all documents, append ``eos_id`` to each, and write them in ``doc_id`` order to a new directory ``path``.

    Documents are never split, so a shard has about ``shard_tokens`` tokens, or more if a single document is longer.
    A null or empty text is stored as just ``eos_id``. Null ids sort first, rows with duplicate ids are all written
    in text order, and empty input produces an empty store.
    """
    encoder_factory = cache_per_worker(docs.sparkSession, encoder_factory)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, offset = encoder_factory(), 0
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slices(batch["text"], ENCODING_SLICE_SIZE)
        ):
            id_lists = encode(chunk["text"])
            for rows in slices(id_lists, shard_tokens):
                shard = _build_shard(chunk[rows], id_lists[rows], eos_id, offset)
                offset += shard["n_tokens"][0].as_py()
                yield shard

    shards = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .withColumn("text", sanitize_text())
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
        .mapInArrow(encode_partition, _SHARD_SCHEMA)
        .selectExpr(
            "*",
            "array_min(doc_ids) AS first_doc_id",
            "array_max(doc_ids) AS last_doc_id",
        )
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")
    # One row per shuffle partition: small enough for a single-task running sum, and for readers to broadcast.
    part_sizes = (
        docs.sparkSession.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS start"
    ).write.parquet(f"{path}/parts")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards of a store, adding each shard's ``start`` offset in the token stream."""
    shards, parts = (
        spark.read.parquet(f"{path}/{table}") for table in ("shards", "parts")
    )
    return shards.join(broadcast(parts), "part").withColumn(
        "start", expr("start + offset")
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def read_documents(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, tokens`` for all documents, or only for ``doc_ids`` without decoding the rest.

    ``start`` is the document's offset in the token stream. ``tokens`` contains its token ids, including the
    end-of-document id, as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            grammar = _unpack_grammar(shard)
            doc_offsets = lengths_to_offsets(shard["doc_lengths"])
            shard_doc_ids, doc_ranges = pa.array(shard["doc_ids"], pa.int64()), [
                (0, len(doc_offsets) - 1)
            ]
            if doc_ids is not None:
                doc_ranges = [
                    (i, i + 1)
                    for i in np.flatnonzero(
                        pc.is_in(shard_doc_ids, pa.array(doc_ids, pa.int64()))
                    )
                ]
            for start_doc, stop_doc in doc_ranges:
                offsets = doc_offsets[start_doc : stop_doc + 1]
                ids = grammar.expand(offsets[0], offsets[-1]).astype("<u4", copy=False)
                tokens = bytes_to_strings(ids, 4 * (offsets - offsets[0]), pa.binary())
                columns = [
                    shard_doc_ids[start_doc:stop_doc],
                    shard["start"] + offsets[:-1],
                    np.diff(offsets),
                    tokens,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "tokens"]
                )

    shards = read_shards(spark, path)
    if doc_ids is not None:
        shards = shards.filter(
            f"first_doc_id <= {max(doc_ids, default=0)} AND last_doc_id >= {min(doc_ids, default=0)}"
        )
        shards = shards.filter(
            arrays_overlap("doc_ids", lit(list(doc_ids)).cast("array<bigint>"))
        )
    return shards.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
    )


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the stream range ``[start, stop)`` as ``start, tokens``, with one row per overlapping shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = _unpack_grammar(shard).expand(local_start, local_stop)
            yield pa.record_batch(
                {
                    "start": [shard["start"] + local_start],
                    "tokens": [ids.astype("<u4").tobytes()],
                }
            )

    first_part, last_part = (
        spark.read.parquet(f"{path}/parts")
        .selectExpr(
            *(
                f"coalesce(max(part) FILTER (WHERE start <= {offset}), 0)"
                for offset in (start, stop)
            )
        )
        .first()
    )
    shards = read_shards(spark, path).filter(col("part").between(first_part, last_part))
    overlapping_shards = shards.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return overlapping_shards.mapInArrow(decode, "start bigint, tokens binary")
