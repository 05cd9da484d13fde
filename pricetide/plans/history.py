"""The listing history as a timeline: one price in force at a time, and its temporary cuts.

Versions of a listing can overlap, and a later one can end before an earlier one.
Each listing's versions are read in order of precedence. Those still running wait
on a stack, from which an earlier version resumes when a later one ends. Rows are
streamed, so only versions that may still resume are held in memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.operators.intervals import calendar_end, midnight

TERMS = ["store_id", "product_id", "currency", "unit", "price"]
OPEN = dt.datetime.max
OUTPUT_ROWS = 10_000

#: Start, end and terms of a stretch of time.
Stretch = tuple[dt.datetime, dt.datetime, tuple]


def in_force(versions: Iterable[Stretch]) -> Iterator[Stretch]:
    """Stretches in which one version is in force; ``versions`` come in order of
    precedence, the earliest start first."""
    running: list[tuple[dt.datetime, tuple]] = []
    now = OPEN
    for start, end, terms in chain(versions, [(OPEN, OPEN, ())]):
        while running and now < start:
            until, current = running[-1]
            if until <= now:
                running.pop()
                continue
            stop = min(until, start)
            yield now, stop, current
            now = stop
        now = start
        while running and running[-1][0] <= end:  # It ends first and can't resume.
            running.pop()
        running.append((end, terms))


def joined(stretches: Iterable[Stretch]) -> Iterator[Stretch]:
    """Touching stretches of equal terms as one."""
    held = None
    for start, end, terms in stretches:
        if held and held[1] == start and held[2] == terms:
            held = held[0], end, terms
            continue
        if held:
            yield held
        held = start, end, terms
    if held:
        yield held


def price_cuts(stretches: Iterable[Stretch], longest: dt.timedelta) -> Iterator[tuple]:
    """(item..., start, end, regular price, lowest price) of each time the price
    fell and came back within ``longest``. A cut within a longer one isn't listed."""
    waiting: list[list] = []  # Prices not reached again: price, its end, lowest price since.
    found: list[tuple] = []
    before = None
    for start, end, (*item, price) in stretches:
        if price is None or before != (start, item):
            waiting.clear()
        before = end, item
        if price is None:
            continue
        while waiting and waiting[-1][0] <= price:
            regular, began, lowest = waiting.pop()
            if lowest is not None and start - began <= longest:
                while found and found[-1][-4] >= began:
                    found.pop()
                found.append((*item, began, start, regular, lowest))
            if waiting:
                low = regular if lowest is None else lowest
                waiting[-1][2] = low if waiting[-1][2] is None else min(waiting[-1][2], low)
        if not waiting:
            yield from found
            found.clear()
        waiting.append([price, end, None])
    yield from found


def price_alerts(stretches: Iterable[Stretch], longest: dt.timedelta) -> Iterator[tuple]:
    """(item..., start, regular price, sale price, end, outcome) of each price cut, one at
    a time. A cut ends when a price of at least the regular one follows ('returned'),
    after ``longest`` ('expired'), or when no other price follows ('withdrawn')."""
    cut, item, price, until = None, None, None, None
    for start, end, (*next_item, next_price) in chain(stretches, [(OPEN, OPEN, (None,))]):
        follows = until == start and item == next_item and next_price is not None
        if cut:
            began, regular, _ = cut
            limit = began + longest if began < OPEN - longest else OPEN
            back = follows and next_price >= regular
            if limit < until or limit == until and not back:
                yield *item, *cut, limit, "expired"
                cut = None
            elif back or not follows:
                yield *item, *cut, until, "returned" if back else "withdrawn"
                cut = None
        if not cut and follows and price is not None and next_price < price:
            cut = start, price, next_price
        item, price, until = next_item, next_price, end


def plain_values(column: pa.Array) -> list:
    """The Python values of a column. Times are made in bulk, and each other value once for
    all its rows, which takes far less time than making them row by row."""
    if pa.types.is_timestamp(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    coded = column.dictionary_encode(null_encoding="encode")
    values = coded.dictionary.to_pylist()
    return [values[place] for place in coded.indices.to_numpy().tolist()]


def each_listing(history: DataFrame, work: Callable[[Iterator[Stretch]], Iterator[tuple]],
                 schema: str) -> DataFrame:
    """``work`` over every listing's stretches in force; its tuples follow the
    listing's id in ``schema``."""
    starts, ends = F.col("effective_from"), F.col("effective_to")
    versions = (history.where(starts.isNotNull() & (ends.isNull() | (ends > starts)))
                .repartition("listing_id")
                .sortWithinPartitions("listing_id", "effective_from", "extracted_at", ends.asc_nulls_last(),
                                      "price", "currency", "unit", "store_id", "product_id")
                .select("listing_id", "effective_from", "effective_to", *TERMS))
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*map(plain_values, batch.columns)))
        made = ((listing, *result) for listing, group in groupby(rows, itemgetter(0))
                for result in work(joined(in_force(
                    (row[1], row[2] or OPEN, row[3:]) for row in group))))
        for part in batched(made, OUTPUT_ROWS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*part), target)], schema=target)

    return versions.mapInArrow(run, schema)


def rebuilt_history(history: DataFrame) -> DataFrame:
    """One row for each longest stretch of time in which a listing's terms stay the
    same. At any time the version that started last counts, then the one loaded last."""
    def rows(stretches: Iterator[Stretch]) -> Iterator[tuple]:
        return ((*terms, start, None if end == OPEN else end) for start, end, terms in stretches)

    return each_listing(history, rows, (
        "listing_id long, store_id long, product_id long, currency string, unit string, "
        "price decimal(18,6), valid_from timestamp_ntz, valid_to timestamp_ntz"))


def promotion_episodes(history: DataFrame, max_days: int = 60) -> DataFrame:
    """Periods of at most ``max_days`` in which a listing was cheaper than before
    and after, without a gap or a change of store, product, currency or unit."""
    longest = dt.timedelta(days=max_days)
    return each_listing(history, lambda stretches: price_cuts(stretches, longest), (
        "listing_id long, store_id long, product_id long, currency string, unit string, "
        "starts_at timestamp_ntz, ends_at timestamp_ntz, regular_price decimal(18,6), "
        "lowest_price decimal(18,6)"))


ALERT_COLUMNS = ("store_id long, product_id long, currency string, unit string, starts_at timestamp_ntz, "
                 "regular_price decimal(18,6), sale_price decimal(18,6), ends_at timestamp_ntz, outcome string")


def promotion_alerts(history: DataFrame, max_days: int = 60) -> DataFrame:
    """Every price cut with the end that it has by what is known now; see ``price_alerts``."""
    longest = dt.timedelta(days=max_days)
    return each_listing(history, lambda stretches: price_alerts(stretches, longest),
                        f"listing_id long, {ALERT_COLUMNS}")


def alerts_as_of(alerts: DataFrame, as_of) -> DataFrame:
    """The alerts opened by the end of the day ``as_of``; those that end later are still running."""
    until = midnight(calendar_end(as_of))
    ended = F.col("ends_at") < until
    return (alerts.where(F.col("starts_at") < until)
            .withColumn("outcome", F.when(ended, F.col("outcome")).otherwise("running"))
            .withColumn("ends_at", F.when(ended, F.col("ends_at"))))
