"""Training sequences whose lengths are powers of two and that never cross a document.

Joining documents into fixed-length sequences lets a model attend from one text
into an unrelated one, and padding wastes compute.  Here every tokenized
document is cut into pieces whose lengths are the binary digits of its token
count, each piece is a sequence of its own, and sequences of equal length form
a bucket from which batches are drawn.  No padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weatherlens.llm.batches import parts_by_size

SIGNS_AT_ONCE = 4_000_000
PIECES = "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two up to ``longest``, largest first."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def packed(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per sequence: doc_id, ``start`` (tokens of the document before it), ``length``, ``tokens``,
    ``doc_tokens`` (the document's length), ``sequence_id`` and ``offset``, which is 0 as each sequence has one piece.

    A document's ids are those of its text under the byte-level BPE file plus
    ``end_id``; a null text counts as empty.  ``tokens`` holds little-endian
    unsigned 32-bit ids.  Repeated rows are packed once each, an empty table
    gives none, and other columns of ``docs`` are not used.  ``longest`` must be
    a power of two.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from weatherlens.llm.tokens import Encoder

        encoder, end = Encoder(vocabulary.value), end_id.to_bytes(4, "little")
        for part in parts_by_size(batches, SIGNS_AT_ONCE):
            texts, rows = [text or "" for text in part["text"].to_pylist()], []
            for doc_id, tokens in zip(part["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                ids, start = tokens + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)],
                                             ["doc_id", "start", "length", "tokens", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, PIECES)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write one folder ``length=N`` per sequence length."""
    sequences.write.partitionBy("length").parquet(path)
