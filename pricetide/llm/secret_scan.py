"""Finding secrets in texts, with column expressions only.

Three patterns find the usual written forms: an assignment to a name like
``password``, an access key id, a long hexadecimal number. A battery of
randomness tests adds long tokens of any form that look drawn at random:

* the token's encoding (decimal, hexadecimal, base 32, lower-case or full
  alphanumeric) is inferred from its characters;
* chi-squared: how evenly the encoding's alphabet is used, judged against the
  uneven use in ordinary text of the same length;
* runs and serial correlation: whether the order of the characters is that of a
  random draw, so that alphabets written in sequence are not taken for secrets;
* false discoveries are held to a share of the reports, separately by length,
  for short tokens give the tests little to go by.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetide.llm.texts import read_table
from pricetide.session import cut_lineage

#: Kind: pattern, group whose length counts, least length.
KINDS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Encoding: pattern of its tokens, alphabet in order, and the chance that two
#: characters are the same in ordinary text of these characters.
ENCODINGS = {
    "decimal": ("^[0-9]+$", "0123456789", 0.2),
    "hexadecimal": ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.26),
    "base32": ("^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 0.066),
    "alphanumeric": ("^([a-z0-9]+|[A-Z0-9]+)$", "0123456789abcdefghijklmnopqrstuvwxyz", 0.066),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.06),
}
#: Share of false reports accepted, and level of the tests of order.
FALSE_SHARE = 0.01
ORDER_LEVEL = 0.001
#: Evidence is counted in steps of a twentieth of a power of ten, to 10^-30.
STEPS, DEEPEST = 20, 600
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(parts: Column) -> Column:
    """Spans of the matches among ``parts``, an array of (gap, match, keep): the
    text before each match, the match, and whether it counts. Sums run within
    blocks and over blocks, so that many matches in one text stay cheap."""
    width = lambda part: F.length(part["gap"]) + F.length(part["match"])

    def spans(start: Column, block: Column) -> Column:
        return F.aggregate(
            block, F.struct(start.alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found")),
            lambda state, part: F.struct(
                (state["at"] + width(part)).alias("at"),
                F.when(part["keep"], F.concat(state["found"], F.array(F.struct(
                    (state["at"] + F.length(part["gap"])).alias("start"),
                    (state["at"] + width(part)).alias("end"), part["match"].alias("match")))))
                .otherwise(state["found"]).alias("found")),
            lambda state: state["found"])

    def by_block(all_parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(all_parts) - 1, F.lit(0)), F.lit(BLOCK)),
                             lambda i: F.slice(all_parts, i + 1, F.lit(BLOCK)))
        starts = F.aggregate(
            blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,block:array<struct<gap:string,match:string,keep:boolean>>>>").alias("done")),
            lambda state, block: F.struct(
                F.aggregate(block, state["at"], lambda at, part: at + width(part)).alias("at"),
                F.concat(state["done"], F.array(F.struct(state["at"].alias("at"), block.alias("block")))).alias("done")),
            lambda state: state["done"])
        return F.flatten(F.transform(starts, lambda entry: spans(entry["at"], entry["block"])))

    return bound(parts, by_block)


def matches(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Start, end (exclusive) and content of each match whose ``group`` has
    ``least`` characters, leftmost first and non-overlapping. Positions are in
    code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.transform(
        F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("match"), counted.alias("part")),
        lambda part: F.struct(part["gap"].alias("gap"), F.coalesce(part["match"], F.lit("")).alias("match"),
                              F.coalesce(F.length(part["part"]) >= least, F.lit(False)).alias("keep")))
    return F.when(text.rlike(pattern), running(parts)).otherwise(
        F.array().cast("array<struct<start:int,end:int,match:string>>"))


def below(z: Column) -> Column:
    """Chance that a standard normal value is below ``z``, also far in the tails
    (rational approximation of the complementary error function)."""
    x = F.abs(z) / 2 ** 0.5
    t = 1 / (1 + x / 2)
    power = F.lit(0.17087277)
    for factor in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806, 0.09678418,
                   0.37409196, 1.00002368, -1.26551223):
        power = power * t + factor
    tail = t * F.exp(power - x * x) / 2
    return F.when(z < 0, tail).otherwise(1 - tail)


def battery(tokens: DataFrame) -> DataFrame:
    """Adds to each ``token`` its ``encoding``, ``stratum`` (its length in powers
    of the square root of 2), ``chance`` (that ordinary text uses the alphabet so
    evenly) and ``ordered`` (its order is not that of a random draw)."""
    token = F.col("token")
    rule = None
    for name, (pattern, alphabet, same) in reversed(ENCODINGS.items()):
        this = F.struct(F.lit(name).alias("encoding"), F.lit(alphabet).alias("alphabet"), F.lit(same).alias("same"))
        rule = F.when(token.rlike(pattern), this).otherwise(rule if rule is not None else this)
    found = (tokens.withColumn("rule", rule).select("*", "rule.*").drop("rule")
             .withColumn("plain", F.when(F.col("encoding") == "base64", F.translate(token, "-_", "+/"))
                         .otherwise(F.lower(token)))
             .withColumn("n", F.length("token").cast("double"))
             .withColumn("size", F.length("alphabet").cast("double")))
    # Characters as their places in the alphabet, and how often each place occurs.
    found = found.withColumn("places", F.transform(
        F.split("plain", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double")))
    found = found.withColumn("counts", F.transform(
        F.split("alphabet", ""), lambda c: F.col("n") - F.length(F.replace(F.col("plain"), c, F.lit("")))))
    squares = F.aggregate("counts", F.lit(0.0), lambda total, count: total + count * count)
    degrees, n = F.col("size") - 1, F.col("n")
    uneven = (n - 1) * (F.col("size") * F.col("same") - 1)
    found = found.withColumn("chance", below(
        (F.col("size") / n * squares - n - degrees - uneven) / F.sqrt(2 * (degrees + 2 * uneven))))
    # Steps from each character to the next: changes of side, and products.
    mean = F.aggregate("places", F.lit(0.0), lambda total, place: total + place) / n
    found = found.withColumn("off", F.transform(
        F.arrays_zip("places", F.array_repeat(mean, F.size("places")).alias("mean")),
        lambda pair: pair["places"] - pair["mean"]))
    totals = F.aggregate("off", F.struct(
        F.lit(0.0).alias("last"), F.lit(0.0).alias("runs"), F.lit(0.0).alias("high"),
        F.lit(0.0).alias("products"), F.lit(0.0).alias("squares")),
        lambda state, off: F.struct(
            off.alias("last"),
            (state["runs"] + F.when((state["last"] >= 0) != (off >= 0), 1.0).otherwise(0.0)).alias("runs"),
            (state["high"] + F.when(off >= 0, 1.0).otherwise(0.0)).alias("high"),
            (state["products"] + state["last"] * off).alias("products"),
            (state["squares"] + off * off).alias("squares")))
    found = found.withColumn("totals", totals)
    high = F.col("totals.high")
    expected = 2 * high * (n - high) / n
    runs = (F.col("totals.runs") - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))
    serial = F.col("totals.products") / F.greatest(F.col("totals.squares"), F.lit(1e-9)) * F.sqrt(n)
    return (found.withColumn("ordered", F.least(below(-F.abs(runs)), below(-F.abs(serial))) * 4 < ORDER_LEVEL)
            .withColumn("stratum", F.floor(2 * F.log2("n")).cast("int"))
            .select(*tokens.columns, "encoding", "stratum", "chance", "ordered"))


def evidence(chance: Column) -> Column:
    """Whole steps of evidence against ordinary text; rounded down."""
    return F.least(F.floor(-F.log10(F.greatest(chance, F.lit(1e-300))) * STEPS), F.lit(DEEPEST)).cast("int")


def least_evidence(tested: DataFrame) -> DataFrame:
    """For each stratum the least evidence at which at most FALSE_SHARE of the
    reports are expected to be false (Benjamini and Hochberg's rule, over distinct
    tokens). Strata and steps of evidence are few, whatever the input."""
    steps = (tested.select("stratum", "chance", "ordered", F.xxhash64("token").alias("token")).distinct()
             .groupBy("stratum", F.when(F.col("ordered"), 0).otherwise(evidence(F.col("chance"))).alias("step"))
             .count())
    whole = Window.partitionBy("stratum")
    deeper = whole.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    steps = (steps.withColumn("reports", F.sum("count").over(deeper))
             .withColumn("tests", F.sum("count").over(whole)))
    chance = F.pow(F.lit(10.0), -F.col("step") / STEPS)
    return (steps.where((F.col("step") > 0) & (chance * F.col("tests") <= FALSE_SHARE * F.col("reports")))
            .groupBy("stratum").agg(F.min("step").alias("least")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, with its ``doc_id``, ``text_hash`` and the
    findings of each kind: ``assign``, ``access``, ``hex`` and ``random``, arrays
    of (start, end). A null or empty text has none; rows may repeat."""
    text = F.coalesce("text", F.lit(""))
    places = lambda found: F.transform(found, lambda m: F.struct(m["start"], m["end"]))
    found = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(text).alias("text_hash"),
        *[places(matches(text, *rule)).alias(kind) for kind, rule in KINDS.items()],
        matches(text, TOKEN, 0, 20).alias("tokens")))
    tested = cut_lineage(battery(found.where(F.size("tokens") > 0).select("row", F.inline("tokens"))
                                 .withColumnRenamed("match", "token")))
    least = {row["stratum"]: row["least"] for row in least_evidence(tested).collect()}
    needed = F.lit(None).cast("int")
    for stratum, steps in least.items():
        needed = F.when(F.col("stratum") == stratum, steps).otherwise(needed)
    random = (tested.where(~F.col("ordered") & (evidence(F.col("chance")) >= needed))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("random")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (found.drop("tokens").join(random, "row", "left")
            .withColumn("random", F.coalesce("random", none)).drop("row"))


def listed(kinds: list[str]) -> Column:
    """kind:start:end of all findings by start, then by order of kind."""
    def ranked(rank: int) -> Column:
        return F.transform(kinds[rank], lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))

    spans = F.concat(*map(ranked, range(len(kinds))))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(spans), lambda m: F.concat_ws(
        ":", F.element_at(names, m["rank"] + 1), m["start"], m["end"])), ",")


def marked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each of ``spans``, sorted by start. Each block
    of them works on its own stretch of the text, so that many in one text stay cheap."""
    none = F.array().cast("array<string>")

    def block_parts(block: Column, start: Column) -> Column:
        until = F.greatest(start, F.array_max(F.transform(block, lambda m: m["end"])))
        return bound(F.substring(text, start + 1, until - start), lambda stretch: F.aggregate(
            block, F.struct(start.alias("at"), none.alias("parts")),
            lambda state, m: F.struct(F.greatest(state["at"], m["end"]).alias("at"), F.when(
                m["start"] >= state["at"], F.concat(state["parts"], F.array(
                    F.substring(stretch, state["at"] - start + 1, m["start"] - state["at"]), F.lit(mark))))
                .otherwise(state["parts"]).alias("parts"))))

    blocks = F.transform(F.sequence(F.lit(0), F.size(spans) - 1, F.lit(BLOCK)),
                         lambda i: F.slice(spans, i + 1, F.lit(BLOCK)))
    return F.aggregate(
        blocks, F.struct(F.lit(0).alias("at"), none.alias("parts")),
        lambda state, block: bound(block_parts(block, state["at"]), lambda made: F.struct(
            made["at"].alias("at"), F.concat(state["parts"], F.array(F.array_join(made["parts"], ""))).alias("parts"))),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; texts without
    findings stay as they are, null ones included. A column ``n_chars`` follows."""
    kinds = [*KINDS, "random"]
    spans = find_secrets(docs).withColumn("spans", F.array_sort(F.concat(*kinds))).where(F.size("spans") > 0)
    spans = spans.select("doc_id", "text_hash", "spans").dropDuplicates(["doc_id", "text_hash"])
    text = F.col("doc.text")
    kept = F.when(F.col("spans").isNotNull(), marked(text, F.col("spans"), mark))
    # As one column, the documents may have columns of any name.
    clean = (docs.select(F.struct(*docs.columns).alias("doc"))
             .join(spans, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
                   & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_hash")), "left")
             .select("doc", F.col("spans").isNull().alias("same"),
                     F.coalesce(kept, text).alias("clean")))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[
        F.when(F.col("same"), F.col("doc")[name]).otherwise(changed[name]).alias(name) if name in changed
        else F.col("doc")[name].alias(name) for name in docs.columns])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the written forms, a digest of their spans, and the
    spans of all findings with those of the randomness tests."""
    base = list(KINDS)
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(base), 256).alias("base_sha256"), listed([*base, "random"]).alias("spans"))
