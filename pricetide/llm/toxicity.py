"""Toxicity from a weighted lexicon of words and word stems, matched in folded text.

Folding undoes common disguises: letters of other alphabets that look Latin,
accents, digits and signs in place of letters. An Aho-Corasick automaton then
finds all terms in one pass. A phrase that is common in harmless documents is an
exception: the term inside it does not count. The summed weights are set against
the text's length and turned into a chance.

A stem can turn up once in harmless words, too. What tells a toxic text is how much
of it such words make up, so terms are learned from their share of each text.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.labelled import chance, remainder, training_labels
from pricetide.llm.texts import map_texts, read_table
from pricetide.session import cut_lineage

FOLDS, HELD_OUT = 5, 0
#: Labelled documents that the lexicon is learned from, about, at most.
SAMPLE_ROWS = 10_000
#: Characters of the stems that are tried as terms.
STEMS = range(3, 11)
#: Least documents with a phrase, and least weight of a term.
LEAST_DOCUMENTS, LEAST_WEIGHT = 3, 2.0
#: Words added to a text's length, so that one term in a few words is no large share.
SPARE_WORDS = 100
#: Letters that look like the Latin ones below them, Cyrillic then Greek.
LOOKALIKES = str.maketrans("авсԁеёһніїјкӏмопрԛгѕтуѵԝх" "αάβϲεέηικμνοόρτυύχγω",
                           "abcdeehhiijklmonpqrstyvwx" "aabceenikuvooptuuxyw")
#: Digits read as letters.
DIGITS = str.maketrans("0134578", "oieastb")
INNER_SIGN = re.compile(r"(?<=\w)[@$](?=\w)")
HIDDEN = re.compile("[\\u00ad\\u200b-\\u200d\\u2060\\ufeff]")
WORD = re.compile(r"[^\W\d_]+")


def accents() -> dict[int, str]:
    """Latin letters with accents, and full-width ones, as plain lower-case letters."""
    plain = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if base.isascii() and base.isalpha():
            plain[code] = base
    return plain


FOLDED = accents() | LOOKALIKES | DIGITS


def fold(text: str) -> list[str]:
    """The words of a text after undoing disguises, in lower case."""
    text = text.lower()
    if "@" in text or "$" in text:
        text = INNER_SIGN.sub(lambda sign: "a" if sign[0] == "@" else "s", text)
    if not text.isascii():
        text = HIDDEN.sub("", text)
    return WORD.findall(text.translate(FOLDED))


def terms_of(words: list[str]) -> Counter[str]:
    """How often each stem occurs, and each whole word, which ends in a space."""
    found: Counter[str] = Counter()
    for word, times in Counter(words).items():
        found[f"{word} "] += times
        for size in STEMS:
            if len(word) >= size:
                found[word[:size]] += times
    return found


@dataclass
class Lexicon:
    """Weights of terms, excepted phrases of two words, and the two numbers that
    turn weight by length into log odds."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 0.0
    base: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            machine.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            machine.add_word(f" {phrase} ", (len(phrase) + 2, phrase.index(" ") + 1))
        machine.make_automaton()
        return machine

    def weigh(self, text: str, machine: ahocorasick.Automaton) -> float:
        """Weight of the terms outside excepted phrases, for each hundred words."""
        words = fold(text)
        if not words or not self.weights:
            return 0.0
        terms, excepted = [], set()
        for end, (length, value) in machine.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if isinstance(value, float):
                terms.append((start, value))
            else:  # A phrase covers the terms at both of its words.
                excepted |= {start, start + value}
        return 100 * sum(weight for start, weight in terms if start not in excepted) / (len(words) + SPARE_WORDS)

    def score(self, weight: np.ndarray) -> np.ndarray:
        return chance(self.base + self.slope * np.asarray(weight, float))


def counted(texts: DataFrame, count_terms: Callable[[list[str]], Counter[str]]) -> DataFrame:
    """For each term the toxic and harmless documents that have it, and the sums of
    its shares in their texts."""
    def shares(batch: list[str]) -> Iterable[tuple]:
        for words in map(fold, batch):
            length = len(words) + SPARE_WORDS
            terms = count_terms(words)
            yield list(terms), [times / length for times in terms.values()]

    toxic = F.col("label") == 1
    return (map_texts(texts, lambda: lambda batch: list(shares(batch)), "term array<string>, share array<double>")
            .select("label", F.inline(F.arrays_zip("term", "share"))).groupBy("term").agg(
                F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("harmless"),
                F.sum(F.when(toxic, F.col("share")).otherwise(0.0)).alias("toxic_share"),
                F.sum(F.when(toxic, 0.0).otherwise(F.col("share"))).alias("harmless_share")))


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon from a sample of about SAMPLE_ROWS labelled documents, chosen by
    a hash of their ids. Without both toxic and harmless ones every text scores low."""
    labels = training_labels(labels, "toxic", FOLDS, HELD_OUT)
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .repartition("doc_id").select("label", "text"))
    toxic, rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < rows:
        return Lexicon({}, base=-1.0)
    # Mean share in toxic texts against that in harmless ones, with half a harmless text more.
    usual = F.col("toxic_share") / F.greatest("toxic", F.lit(1))
    odds = (F.log(F.col("toxic_share") / toxic)
            - F.log((F.col("harmless_share") + usual / 2) / (rows - toxic + 1.0)))
    # Two standard errors less, or rare words would count that only chance put there.
    weight = odds - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("harmless") + 0.5))
    found = (counted(sample, terms_of).where(F.col("toxic") > 0)
             .select("term", "toxic", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
             .orderBy(F.desc(F.col("toxic") * F.col("weight")), F.col("term").endswith(" "),
                      F.desc(F.length("term")), "term").drop("toxic").collect())
    lexicon = Lexicon(distinct_terms(found))
    lengths = sorted({len(term) for term in lexicon.weights})

    def phrases(words: list[str]) -> Counter[str]:
        marked = [any(f"{word} "[:size] in lexicon.weights for size in lengths) for word in words]
        return Counter(f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if marked[i] or marked[i + 1])

    # Phrases found in a larger part of the harmless documents than of the toxic ones.
    lexicon.exceptions = [row["term"] for row in counted(sample, phrases)
                          .where((F.col("harmless") >= LEAST_DOCUMENTS)
                                 & (F.col("harmless") * toxic > F.col("toxic") * (rows - toxic)))
                          .orderBy("term").collect()]
    weighed = map_texts(sample, lambda: weigher(lexicon), "weight double").select("label", "weight").collect()
    calibrate(lexicon, np.array([row["weight"] for row in weighed], float),
              np.array([row["label"] for row in weighed], float))
    return lexicon


def distinct_terms(found: list) -> dict[str, float]:
    """The best terms, none of which is the start of another."""
    kept: dict[str, float] = {}
    starts: set[str] = set()
    for term, weight in found:
        if term not in starts and not any(term[:i] in kept for i in range(1, len(term))):
            kept[term] = weight
            starts |= {term[:i] for i in range(1, len(term) + 1)}
    return kept


def calibrate(lexicon: Lexicon, weight: np.ndarray, label: np.ndarray) -> None:
    """Logistic regression of the label on the weight, by Newton's method with a
    small penalty on the slope."""
    inputs = np.column_stack([np.ones_like(weight), weight])
    found = np.zeros(2)
    penalty = np.diag([1e-3, 1e-2])
    for _ in range(50):
        expected = chance(inputs @ found)
        slope = inputs.T @ (label - expected) - penalty @ found
        curve = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve, slope)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    lexicon.base, lexicon.slope = float(found[0]), float(max(found[1], 0.0))


def weigher(lexicon: Lexicon):
    machine = lexicon.automaton()
    return lambda texts: [(lexicon.weigh(text, machine),) for text in texts]


def text_score(lexicon: Lexicon) -> Column:
    """Score of the column ``text``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = weigher(lexicon)([text or "" for text in texts])
        return pd.Series(lexicon.score(np.array([weight for weight, in found], float)))

    return score("text")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is likelier harmless than toxic."""
    return docs.where(text_score(learn(docs, labels)) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fold, its toxicity score and whether it is likelier toxic."""
    docs = read_table(spark, folder, "documents")
    lexicon = learn(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
                       text_score(lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
