"""Packs tokenized documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, which has at most as
many rows as a sequence has places: best fit, longest first, over counts
rather than documents.  A run of the plan says that the pieces of one length
with ranks from ``low`` to ``high`` go, ``each`` to a sequence, into the
sequences from ``first`` on.  Pieces take their slots by joining on their rank
within their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.saved import saved

SEQUENCE = 1024
END = 2
#: How the vocabulary splits text before merging bytes, and its special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


def encoder(path: str) -> Callable[[str], bytes]:
    """Encodes a text as little-endian unsigned 32-bit token ids.

    tiktoken is the faster of two equal encoders, but gives up on very long runs
    of white space; such a text goes through ``tokenizers``, with the same
    vocabulary from the JSON file beside ``path``."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})

    @cache
    def patient():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")

    def encode(text: str) -> bytes:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            return np.array(patient().encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return encode


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's tokens and
    an end token, cut only if longer than ``size``; then the first piece takes
    the remainder."""
    def run(batches):
        encode = encoder(tokenizer)
        end = END.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                total = len(ids) // 4
                stops = range(total % size or size, total + 1, size) if total > size else [total]
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Runs ``(length, low, high, first, each, offset)`` that place
    ``counts[length]`` pieces of every length into few sequences."""
    runs, room, sequences = [], {}, 0  # room: free places -> runs [first, how many] of sequences
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free, many = size, -(-left // (size // length))
                room[free] = [(sequences, many)]
                sequences += many
            first, many = room[free].pop()
            if not room[free]:
                del room[free]
            each = free // length
            full = min(many, left // each)
            placed = [(first, full, each)] if full else []
            left -= full * each
            if full < many and left:
                placed.append((first + full, 1, left))
                full, left = full + 1, 0
            for at, n, k in placed:
                runs.append((length, rank, rank + n * k, at, k, size - free))
                rank += n * k
                if free > k * length:
                    room.setdefault(free - k * length, []).append((at, n))
            if full < many:
                room.setdefault(free, []).append((first + full, many - full))
    return runs


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for
    every piece of ``docs``.  A NULL or empty text is an end token alone;
    repeated rows are packed as often as they occur."""
    spark = docs.sparkSession
    cut = saved(pieces(docs, tokenizer, size).withColumn("part", F.spark_partition_id()))
    groups = cut.groupBy("length", "part").agg(F.count("*").alias("members"))
    counts = {r["length"]: r["members"] for r in groups.groupBy("length").agg(F.sum("members").alias("members")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "part", F.coalesce(F.sum("members").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = cut.withColumn("rank", F.row_number().over(inside) - 1).join(groups, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("base"))
    slots = spark.createDataFrame(
        plan(counts, size), "slot_length long, low long, high long, first long, each long, used long")
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first") + F.expr("(rank - low) div each")).alias("sequence_id"),
        (F.col("used") + (F.col("rank") - F.col("low")) % F.col("each") * F.col("length")).alias("offset"))


def default_tokenizer() -> str:
    """The ranks of the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
