"""BPE encoding with chunk-level deduplication across documents, and decoding.

Texts are split by content-defined chunking with a rolling hash, so a passage yields the same chunks regardless of
its position. Chunks that occur in multiple documents are encoded once for the whole corpus and joined back.
Documents with no shared chunks are encoded map-side, without a shuffle. In both cases the tokens around each chunk
boundary are then repaired, so the result is identical to encoding each text in one piece.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobiota.llm.codec import Chunk, Codec
from cobiota.llm.sieve import HashBloomFilter
from cobiota.llm.texts import (
    to_bytes_and_offsets,
    column,
    with_document_keys,
    map_slices,
    lengths_to_offsets,
    make_text_udf,
)
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup

CHUNK_BYTES = 1024
HASH_WINDOW = 16

_SHARED_COLUMN = "shared array<struct<n: int, start: int, length: int, digest: binary>>"
_GEAR_TABLE = np.random.PCG64(0).random_raw(256).astype(np.uint16)


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and, if ``decode`` is set, the ``decoded`` text.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver. No special tokens are added, and
    nothing is truncated or padded. Null and empty texts produce no tokens, null and duplicate document ids are
    preserved, and empty input produces empty output. Other columns are ignored, regardless of name.
    ``chunk_bytes`` is the target chunk size; it affects performance but not the result.
    """
    texts = with_document_keys(docs, id_column, text_column).drop("text_key")
    bloom_filter = HashBloomFilter(_find_shared_chunk_hashes(texts, chunk_bytes))
    encoder = _ChunkEncoder(
        _broadcast_codec(docs.sparkSession, tokenizer_file),
        bloom_filter,
        chunk_bytes,
        decode,
    )
    output_schema = "ids array<int>, decoded string" if decode else "ids array<int>"

    with_spans = map_slices(
        texts, encoder.locate_shared, _SHARED_COLUMN, keep=texts.columns
    )
    overlapping_docs = stage(
        with_spans.filter(F.size("shared") > 0).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    with_reused = overlapping_docs.drop("shared").join(
        _encode_shared_chunks(overlapping_docs, encoder), "row"
    )
    encoded_overlapping = map_slices(
        with_reused, encoder.encode_sharing, output_schema, keep=["doc_id"]
    )
    encoded_standalone = map_slices(
        texts, encoder.encode_alone, f"alone boolean, {output_schema}", keep=["doc_id"]
    )
    return (
        encoded_standalone.filter("alone")
        .drop("alone")
        .unionByName(encoded_overlapping)
    )


def decode_documents(
    encoded: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``, including special tokens. Null ids decode to ``""``."""
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)

    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    text = F.arrow_udf(decode, "string")(F.coalesce(column(ids_column), F.array()))
    return encoded.select(column(id_column).alias("doc_id"), text.alias("text"))


def split_content_defined_chunks(
    texts: pa.Array, chunk_bytes: int
) -> list[list[bytes]]:
    """Split each text at character boundaries where the gear hash of the preceding ``HASH_WINDOW`` bytes is small.

    A chunk is at least a quarter of ``chunk_bytes`` long, unless it is the whole text.
    """
    data, offsets = to_bytes_and_offsets(texts)
    rolling_hash, span = _GEAR_TABLE[data], 1
    while span < HASH_WINDOW:
        rolling_hash[span:] += rolling_hash[:-span] << span
        span *= 2
    candidates = (
        np.flatnonzero(rolling_hash[:-1] < (1 << HASH_WINDOW) // chunk_bytes) + 1
    )
    candidates = candidates[data[candidates] & 0xC0 != 0x80].tolist() + [len(data)]

    min_size = max(chunk_bytes // 4, HASH_WINDOW)
    buffer = data.tobytes()
    documents = []
    for start, end in pairwise(offsets.tolist()):
        boundaries = [start]
        while (
            boundary := candidates[
                bisect_left(candidates, min(boundaries[-1] + min_size, end))
            ]
        ) <= end - min_size:
            boundaries.append(boundary)
        documents.append(
            [buffer[a:b] for a, b in pairwise([*boundaries, end]) if a < b]
        )
    return documents


@dataclass(frozen=True)
class _ChunkEncoder:
    """Executor-side encoder for batches of text. ``sieve`` is a Bloom filter of the shared chunks' hashes."""

    codec: Callable[[], Codec]
    sieve: HashBloomFilter
    chunk_bytes: int
    decode: bool

    def locate_shared(self, batch: pa.RecordBatch) -> dict:
        documents = split_content_defined_chunks(batch["text"], self.chunk_bytes)
        return {
            "shared": list(
                map(_locate_flagged_chunks, documents, self._sift(documents))
            )
        }

    def encode_chunks(self, batch: pa.RecordBatch) -> dict:
        return {"packed": self.codec().encode(batch["chunk"].to_pylist())}

    def encode_sharing(self, batch: pa.RecordBatch) -> dict:
        reused = [dict(entries) for entries in batch["reused"].to_pylist()]
        return self._assemble(
            split_content_defined_chunks(batch["text"], self.chunk_bytes), reused
        )

    def encode_alone(self, batch: pa.RecordBatch) -> dict:
        """Encode the documents that have no shared chunks, and flag them as ``alone``."""
        documents = split_content_defined_chunks(batch["text"], self.chunk_bytes)
        standalone_mask = [not any(flags) for flags in self._sift(documents)]
        to_encode = [
            chunks if is_standalone else []
            for chunks, is_standalone in zip(documents, standalone_mask)
        ]
        return {"alone": standalone_mask} | self._assemble(
            to_encode, [{}] * len(to_encode)
        )

    def _sift(self, documents: list[list[bytes]]) -> list[list[bool]]:
        """Flag the chunks of each document that may be shared according to the Bloom filter."""
        flags = self.sieve.passing(
            _hash_chunks([chunk for chunks in documents for chunk in chunks])
        ).tolist()
        return [
            flags[start:end]
            for start, end in pairwise(
                lengths_to_offsets(list(map(len, documents))).tolist()
            )
        ]

    def _assemble(
        self, documents: list[list[bytes]], reused: list[dict[int, bytes]]
    ) -> dict:
        codec = self.codec()
        uncached = [
            chunk
            for chunks, cache in zip(documents, reused)
            for i, chunk in enumerate(chunks)
            if i not in cache
        ]
        encoded = iter(codec.encode(uncached))
        encoded_docs = [
            [
                Chunk(chunk, cache[i] if i in cache else next(encoded))
                for i, chunk in enumerate(chunks)
            ]
            for chunks, cache in zip(documents, reused)
        ]
        ids = codec.unpack(codec.stitch(encoded_docs))
        return (
            {"ids": ids, "decoded": codec.decode(ids)} if self.decode else {"ids": ids}
        )


def _encode_shared_chunks(docs: DataFrame, encoder: _ChunkEncoder) -> DataFrame:
    """Encode each shared chunk once and return, per ``row``, a ``reused`` map from chunk index to packed token ids."""
    occurrences = docs.withColumn("bytes", F.col("text").cast("binary")).select(
        "row", "bytes", F.inline("shared")
    )
    chunks = occurrences.selectExpr(
        "digest", "substring(bytes, start + 1, length) AS chunk"
    ).distinct()
    encoded = map_slices(
        chunks, encoder.encode_chunks, "packed binary", keep=["digest"], by="chunk"
    )
    grouped = lookup(
        occurrences.select("row", "n", "digest"), encoded, "digest"
    ).groupBy("row")
    return grouped.agg(
        F.map_from_entries(F.collect_list(F.struct("n", "packed"))).alias("reused")
    )


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    """Return a lazy getter for each worker's codec. The codec and its word cache live as long as the broadcast."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_bc = spark.sparkContext.broadcast({"definition": file.read()})

    def get_codec() -> Codec:
        if "codec" not in tokenizer_bc.value:
            tokenizer_bc.value["codec"] = Codec(tokenizer_bc.value["definition"])
        return tokenizer_bc.value["codec"]

    return get_codec


def _find_shared_chunk_hashes(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the hashes of chunks that occur in two or more documents."""

    def hash_distinct_chunks(batch: pa.Array) -> list[np.ndarray]:
        return [
            _hash_chunks(set(chunks))
            for chunks in split_content_defined_chunks(batch, chunk_bytes)
        ]

    hash_udf = make_text_udf(hash_distinct_chunks, "array<bigint>")
    counts = (
        texts.select(F.explode_outer(hash_udf("text")).alias("hash"))
        .groupBy("hash")
        .count()
    )
    return stage(counts.filter("count > 1").select("hash").dropna())


def _hash_chunks(chunks: set[bytes] | list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
    ).view(np.int64)


def _locate_flagged_chunks(
    chunks: list[bytes], flags: list[bool]
) -> list[tuple[int, int, int, bytes]]:
    spans, start = [], 0
    for i, (chunk, flag) in enumerate(zip(chunks, flags)):
        if flag:
            spans.append((i, start, len(chunk), xxhash.xxh3_128_digest(chunk)))
        start += len(chunk)
    return spans
