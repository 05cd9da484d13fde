"""Packing token sequences into as few fixed-length training sequences as possible.

Minimum bin slack: each bin takes the longest piece left and the combination of
further lengths that fills it best, found exactly by a subset-sum table kept as
the bits of one integer. Only lengths matter for that, so the plan is made from
the number of pieces of each length, which is as small for any corpus, and one
combination is used as often as its lengths last. The pieces themselves stay
distributed: each finds its place from its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from pricetide.llm.texts import map_texts, read_table, remembered, tokenizer_file
from pricetide.session import cut_lineage

CAPACITY = 2048
#: Distinct words that a worker remembers before it starts afresh, and their characters
#: at most. Longer ones, as in scripts without spaces, are not remembered.
TABLE_WORDS, WORD_CHARACTERS = 200_000, 64
#: Pieces of one length that one task numbers.
NUMBERED_ROWS = 100_000
#: Marks between a Latin letter and white space, which are tokens of their own (not after
#: a dotted capital I: its lower case ends in a combining dot, which joins the mark).
MARKS = re.compile(r"[.,!%&*#$;:?](?<=[A-Za-zß-įı-ɏ].)[.,!%&*#$;:?]*(?=[ \n]|\Z)")


class WordIds(dict):
    """Word -> its ids as little-endian 32-bit numbers. The tokenizer drops white
    space, so a text's ids are those of its words in order."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        if word.isascii() and word.isalpha():
            # One run of letters goes to the model as it is, without the steps before it.
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower())]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(word) <= WORD_CHARACTERS:
            self[word] = found
        return found


def token_ids(text: str, table: WordIds) -> bytes:
    words = MARKS.sub(r" \g<0>", text).replace("\n", " ").split(" ")
    return b"".join(map(table.__getitem__, words))


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, checksum of the ids) of every piece of a document."""
    width = 4 * capacity
    return [(i, start // 4, len(part) // 4, zlib.crc32(part))
            for i, start in enumerate(range(0, len(ids), width))
            for part in [ids[start:start + width]]]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near ``room`` as
    it can be without exceeding it."""
    mask = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left and not reached >> room:
            many = min(many, left)
            steps.append((length, many, reached))
            reached |= reached << length * many & mask
            left, many = left - many, 2 * many
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + many
            total -= length * many
    return taken


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: rows of (length, first number, how many
    to a sequence, first sequence, offset of the first)."""
    left = {length: count for length, count in counts.items() if length > 0}
    used, sequence, rows = dict.fromkeys(left, 0), 0, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        taken = fullest({n: count for n, count in rest.items() if count}, capacity - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times = min(left[length] // many for length, many in taken.items())
        offset = 0
        for length, many in taken.items():
            rows.append((length, used[length], many, sequence, offset))
            offset += length * many
            used[length] += many * times
            left[length] -= many * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "many", "sequence", "offset"],
                        dtype="int64").sort_values(["length", "first"], ignore_index=True)


def numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``pieces`` with a gapless ``number`` from 0 within each length. A frequent
    length is numbered in parts, by several tasks."""
    parts = {length: 1 + count // NUMBERED_ROWS for length, count in counts.items()}
    most = F.array(*[F.lit(parts.get(i, 1)) for i in range(max(parts, default=0) + 1)])
    keys = ["length", "_part"]
    order = ["doc_id", "piece", "ids_crc32"]
    spread = pieces.withColumn("_part", F.pmod(
        F.xxhash64(*order, "_salt"), F.element_at(most, F.col("length").cast("int") + 1)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(*keys).count().select(
        *keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (spread.withColumn("_within", within).join(starts, keys)
            .withColumn("number", F.col("_start") + F.col("_within"))
            .drop("_part", "_start", "_within", "_salt"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of a given ``length`` of 1 to
    ``capacity``. Their columns are doc_id, piece, start, length and ids_crc32;
    rows may repeat, and ids may be null."""
    # Rows that are alike in everything still spread over several parts.
    pieces = cut_lineage(pieces.withColumn("_salt", F.monotonically_increasing_id()))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = plan(counts, capacity)
    span = 1 + max(counts.values(), default=0)
    starts = (places["length"] * span + places["first"]).to_numpy()
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.searchsorted(starts, frame["length"] * span + frame["number"], "right") - 1
            at = places.take(found).reset_index(drop=True)
            beyond = frame.pop("number").reset_index(drop=True) - at["first"]
            length = frame["length"].reset_index(drop=True)
            yield frame.reset_index(drop=True).assign(
                sequence_id=at["sequence"] + beyond // at["many"],
                offset=at["offset"] + beyond % at["many"] * length)

    return numbered(pieces, counts).mapInPandas(place, schema)


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every text: its ids and a closing 0, cut only where they are
    longer than ``capacity``. A null or empty text is the closing 0 alone."""
    end = np.array([0], "<u4").tobytes()

    def cut_all(texts: list[str]) -> list[tuple]:
        table = remembered(WordIds, tokenizer)
        return [([dict(zip(("piece", "start", "length", "ids_crc32"), part))
                  for part in cut(token_ids(text, table) + end, capacity)],) for text in texts]

    schema = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), lambda: cut_all,
                     schema).select("doc_id", F.inline("pieces"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    return pack(document_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
