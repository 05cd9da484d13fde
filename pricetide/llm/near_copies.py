"""Near copies of documents by MinHash and alignment.

A text is the sequence of its five-word runs, each labelled with how often it
came before. Every sketch takes the few runs that are smallest under its own
hash function, so equal sketches mean much the same runs. Their order is left
out: where a recurring passage lacks one copy, the labels of the later copies
move past the text between them. Short texts are described by all sets of runs that
a similar text can share with them. Texts with an equal sketch or set are candidates; an
alignment of their runs without labels decides, and two texts are linked when at
least 0.8 of their runs are aligned. Linked texts, directly or through others,
form a class.

Exact copies are one text from the start. Candidates are first compared with one
hub of their bucket, which joins even thousands of copies with one comparison
each. Only buckets that still hold several classes are then compared in full, in
blocks of bounded size.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from bisect import bisect_left
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.shingles import mix, shingles
from pricetide.llm.texts import map_texts, read_table
from pricetide.operators.graph import connected_components
from pricetide.session import cut_lineage

SIMILARITY = 0.8
#: Runs in a sketch, and the share of just similar enough texts that may have none in common.
RUNS, MISSED = 5, 0.002
#: Texts of so many runs at most are found by the sets of runs that they share.
FEW_RUNS = 14


def sketch_count(runs: int) -> int:
    """Sketches that texts need of which the longer one has so many runs. The
    fewer runs there are, the less often the smallest ones are all shared."""
    same = math.prod((SIMILARITY * runs - i) / (runs - i) for i in range(RUNS))
    return math.ceil(math.log(MISSED) / math.log(1 - same))


SEEDS = mix(np.arange(1, sketch_count(FEW_RUNS + 1) + 1, dtype=np.uint64))
#: Texts on either side of a block, and their characters together, about, at most.
BLOCK_ROWS, BLOCK_CHARACTERS = 500, 1 << 24
#: Characters of scripts that put no spaces between words: Thai to Khmer, kana and Chinese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Bits of the position masks that an alignment remembers, about, at most.
MASK_BITS = 1 << 28


def word_runs(text: str) -> np.ndarray:
    """The five-word runs of a text in order. In scripts without spaces every
    character counts as a word."""
    return shingles(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text))


def labelled_runs(text: str) -> np.ndarray:
    """The five-word runs of a text in order, all distinct: a repeated run is told
    apart by the number of times it came before."""
    runs = word_runs(text)
    order = np.argsort(runs, kind="stable")
    placed = runs[order]
    same = placed[1:] == placed[:-1]
    if not same.any():
        return runs
    index = np.arange(len(runs))
    first = np.concatenate([[True], ~same])
    times = index - np.maximum.accumulate(np.where(first, index, 0))
    labelled = np.empty_like(runs)
    labelled[order] = np.where(times > 0, mix(placed + times.astype(np.uint64)), placed)
    return labelled


def shared_sets(runs: np.ndarray) -> list[tuple[int, int, int]]:
    """For a text of few runs, each set of runs that a similar text can have in
    common with it: a number for the set, how many runs of the text are not in it,
    and how many the two texts may have outside it together."""
    if not 0 < len(runs) <= FEW_RUNS:
        return []
    values, found = runs.tolist(), []
    for missing in range(len(values) - math.ceil(SIMILARITY * len(values)) + 1):
        size = len(values) - missing
        sums = [(sum(values) - sum(left_out)) % 2**64 for left_out in combinations(values, missing)]
        found += [(number, missing, int(size / SIMILARITY) - size)
                  for number in mix(np.array(sums, np.uint64)).view(np.int64).tolist()]
    return found


def sketches(runs: np.ndarray) -> list[int]:
    """The MinHash sketches as signed 64-bit numbers. Texts that are only similar
    to texts of few runs have none."""
    if len(runs) < SIMILARITY * (FEW_RUNS + 1):
        return []
    seeds = SEEDS[:sketch_count(max(len(runs), FEW_RUNS + 1))]
    values = mix(runs[None, :] ^ seeds[:, None])
    smallest = np.sort(runs[np.argpartition(values, RUNS - 1, axis=1)[:, :RUNS]], axis=1)
    found = seeds.copy()
    for place in range(RUNS):
        found = mix(found ^ smallest[:, place])
    return found.view(np.int64).tolist()


def longest_alignment(left: np.ndarray, right: np.ndarray) -> int:
    """The most runs of ``left`` that can be matched with equal ones of ``right``
    in order. One number holds a bit for each position of ``right``, so that a run
    of ``left`` is matched with all positions at once."""
    short = min(len(left), len(right))
    start = int(np.append(left[:short] != right[:short], True).argmax())
    short -= start
    end = int(np.append((left[len(left) - short:] != right[len(right) - short:])[::-1], True).argmax())
    left, right = left[start:len(left) - end], right[start:len(right) - end]
    order = np.argsort(right, kind="stable")
    placed = right[order]

    @functools.lru_cache(maxsize=MASK_BITS // (len(right) + 1) + 1)
    def mask(first: int, after: int) -> int:
        if after - first == 1:
            return 1 << int(order[first])
        places = np.zeros(len(right), bool)
        places[order[first:after]] = True
        return int.from_bytes(np.packbits(places, bitorder="little").tobytes(), "little")

    everything = unmatched = (1 << len(right)) - 1
    for first, after in zip(np.searchsorted(placed, left).tolist(), np.searchsorted(placed, left, "right").tolist()):
        if first < after:
            met = unmatched & mask(first, after)
            unmatched = (unmatched + met | unmatched - met) & everything
    return start + end + len(right) - unmatched.bit_count()


def alike(left_text: str, right_text: str, left: np.ndarray, right: np.ndarray) -> bool:
    """Whether enough of all runs of either text can be aligned in order. ``left``
    and ``right`` are the labelled runs of the texts."""
    rows = len(left) + len(right)
    enough = lambda aligned: aligned >= SIMILARITY * (rows - aligned)
    if not enough(min(len(left), len(right))):
        return False
    shared, at, to = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    if not enough(len(shared)):
        return False
    to = to[np.argsort(at)]
    if (to[1:] > to[:-1]).all():
        return True
    ends: list[int] = []  # The longest rising chain of positions.
    for place in to.tolist():
        found = bisect_left(ends, place)
        ends[found:found + 1] = [place]
    if enough(len(ends)):
        return True
    plain = word_runs(left_text), word_runs(right_text)
    if (plain[0] == left).all() and (plain[1] == right).all():
        return False  # Without repeated runs no alignment is longer than the chain.
    return enough(longest_alignment(*plain))


def describe(texts: list[str]) -> list[tuple[bytes, list[int], list[tuple[int, int, int]]]]:
    made = []
    for text in texts:
        runs = labelled_runs(text)
        # Equal runs in equal order are equal words. Without words the other signs tell texts apart.
        words = runs.tobytes() or "".join(text.split()).encode()
        made.append((hashlib.blake2b(words, digest_size=16).digest(), sketches(runs), shared_sets(runs)))
    return made


def hub_links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links of each text with the hub of each of its buckets: the text with the
    fewest runs outside a shared set, which is similar to all others there."""
    hubs = buckets.groupBy("bucket").agg(F.min(F.struct("missing", "content"))["content"].alias("hub"))
    pairs = (buckets.join(hubs, "bucket").where(F.col("hub") != F.col("content"))
             .select("hub", "content").distinct())

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        runs = functools.lru_cache(maxsize=8)(labelled_runs)
        return pd.Series([alike(a, b, runs(a), labelled_runs(b)) for a, b in zip(left, right)], dtype=bool)

    hub_texts = texts.select(F.col("content").alias("hub"), F.col("text").alias("hub_text"))
    return (pairs.join(texts, "content").join(hub_texts, "hub")
            .where(linked("hub_text", "text")).select(F.col("hub").alias("src"), F.col("content").alias("dst")))


def block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between texts of different classes in one block. A class that has
    been linked with another is not compared with it again."""
    rows = rows.sort_values("asks", ascending=False).drop_duplicates("content")
    texts = rows["text"].tolist()
    runs = [labelled_runs(text) for text in texts]
    sizes = np.array([len(run) for run in runs])
    everything, starts = np.concatenate(runs), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    content, classes = rows["content"].tolist(), pd.factorize(rows["component"])[0]
    links = []
    for i in np.flatnonzero(rows["asks"]):
        shared = np.add.reduceat(np.isin(everything, runs[i]), starts)
        likely = (shared >= SIMILARITY * (sizes + sizes[i] - shared)) & (classes != classes[i])
        for j in np.flatnonzero(likely):
            if classes[i] != classes[j] and alike(texts[i], texts[j], runs[i], runs[j]):
                links.append((content[i], content[j]))
                classes[classes == classes[j]] = classes[i]
    return pd.DataFrame(links, columns=["src", "dst"])


def remaining_links(buckets: DataFrame, texts: DataFrame, components: DataFrame) -> DataFrame:
    """Links between classes that share a bucket. Texts outside a bucket's largest
    class are compared with all of the bucket, in blocks."""
    rows = (buckets.join(components, F.col("content") == F.col("id"), "left")
            .select("bucket", "content", "characters", F.coalesce("component", "content").alias("component")))
    # Rows to a side, where a text counts as several if it is long.
    room = F.greatest(F.lit(1.0), F.col("characters") * (BLOCK_ROWS / BLOCK_CHARACTERS))
    classes = rows.groupBy("bucket", "component").agg(F.count("*").alias("count"), F.sum(room).alias("room"))
    largest = F.max(F.struct("count", "component", "room"))
    open_buckets = (classes.groupBy("bucket").agg(
        largest["component"].alias("largest"), F.sum("room").alias("all"),
        (F.sum("room") - largest["room"]).alias("outside"), (F.sum("count") - largest["count"]).alias("others"))
        .where(F.col("others") > 0))
    parts = lambda count: F.greatest(F.lit(1), F.ceil(F.col(count) / BLOCK_ROWS)).cast("int")
    spread = lambda count: F.pmod(F.xxhash64("content"), parts(count)).cast("int")
    upto = lambda count: F.sequence(F.lit(0), parts(count) - 1)
    rows = rows.join(open_buckets, "bucket")
    asked = rows.select("bucket", "content", "component", F.lit(False).alias("asks"),
                        F.explode(upto("outside")).alias("left"), spread("all").alias("right"))
    asking = rows.where(F.col("component") != F.col("largest")).select(
        "bucket", "content", "component", F.lit(True).alias("asks"), spread("outside").alias("left"),
        F.explode(upto("all")).alias("right"))
    return (asked.union(asking).groupBy("bucket", "left", "right", "content", "component")
            .agg(F.max("asks").alias("asks")).join(texts, "content")
            .groupBy("bucket", "left", "right").applyInPandas(block_links, "src binary, dst binary"))


def find_classes(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: its ``doc_id`` and ``text_hash``, the
    smallest id in its class as ``class_id``, and ``kept`` for one row of each.

    Texts with the same words are copies, as are those without words with the same
    other signs, null and empty ones among them. Null ids come last, and repeated
    rows count as copies.
    """
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    described = cut_lineage(map_texts(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), hashed.alias("text_hash"),
                    F.coalesce(F.length("text"), F.lit(0)).alias("characters"), "text"),
        lambda: describe, "content binary, sketches array<long>,"
        "sets array<struct<bucket: long, missing: int, spare: int>>"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "text_hash")
    distinct = cut_lineage(described.groupBy("content").agg(
        F.min(place).alias("first"), F.max("characters").alias("characters"),
        F.first("sketches").alias("sketches"), F.first("sets").alias("sets")))
    entries = (distinct.select("content", "characters", F.explode("sketches").alias("bucket"), F.lit(0).alias("missing"),
                               F.lit(0).alias("spare"))
               .union(distinct.select("content", "characters", F.inline("sets"))))
    shared = (entries.groupBy("bucket").agg(F.count("*").alias("count"), F.min("missing").alias("least"))
              .where(F.col("count") > 1).select("bucket", "least"))
    # Texts with too many runs outside a shared set are similar to none there.
    buckets = cut_lineage(entries.join(shared, "bucket").where(F.col("missing") + F.col("least") <= F.col("spare"))
                          .select("bucket", "content", "characters", "missing"))
    wanted = buckets.select("content").distinct().join(distinct, "content").select(
        "content", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    texts = cut_lineage(docs.select("doc_id", "text", hashed.alias("_text_hash"))
                        .join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))
                              & (F.col("_text_hash") == F.col("_hash")))
                        .select("content", "text").dropDuplicates(["content"]))
    links = cut_lineage(hub_links(buckets, texts))
    ends = lambda edges: edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    components = connected_components(ends(links), links)
    more = cut_lineage(remaining_links(buckets, texts, components))
    if not more.isEmpty():
        links = links.union(more)
        components = connected_components(ends(links), links)
    classes = (distinct.join(components, F.col("content") == F.col("id"), "left")
               .select("content", "first", F.coalesce("component", "content").alias("component")))
    heads = classes.groupBy("component").agg(F.min("first").alias("head"))
    members = classes.join(heads, "component").select("content", "head")
    return described.join(members, "content").select(
        "doc_id", "text_hash", F.col("head.doc_id").alias("class_id"),
        (F.col("row") == F.col("head.row")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest id."""
    found = cut_lineage(find_classes(docs))
    kept = (found.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
            .where("kept"))
    # As one column, the documents may have columns of any name.
    chosen = docs.select(F.struct(*docs.columns).alias("doc")).join(
        kept, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
        & (F.xxhash64(F.coalesce("doc.text", F.lit(""))) == F.col("text_hash")))
    if not kept.where(F.col("rows") > 1).isEmpty():
        once = chosen.where(F.col("rows") > 1).dropDuplicates(["doc_id", "text_hash"])
        chosen = chosen.where(F.col("rows") == 1).union(once)
    return chosen.select("doc.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the smallest id among its near copies, and whether it stays."""
    return find_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")
