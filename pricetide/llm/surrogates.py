"""Replacing personal data by surrogates.

Emails, phone numbers, IP addresses, card, account and social security numbers keep
their form: a keyed permutation of all values of that form gives each its surrogate,
so that two values never share one, none stays itself, and the same value has the same
surrogate in every document.

Names get made-up names of the same gender, script and case. A name is known in a
document that has it after a title ("Mrs Smith"), and in all that have a full name
which follows a title somewhere ("Jane Smith"). Elsewhere the same words may be a month
or a country and stay. Surrogates could coincide, so all distinct names are checked
against each other and tried again until every one has a surrogate of its own.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.texts import map_texts, read_table
from pricetide.session import cut_lineage

FORMS = re.compile(r"""
    (?P<email>(?<![\w.+%-])[\w.+%-]*\w@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<iban>(?<!\w)[A-Z]{2}\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w))
  | (?P<social>(?<![\w.+-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w]|[.-]\d))
  | (?P<ip6>(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:|::)(?=[0-9A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:?|:){1,14}(?![\w:]))
  | (?P<phone>(?<![\w+])\+\d{1,3}[\x20.-]?(?:\(\d{2,4}\)|\d{2,4})(?:[\x20.-]?\d{2,4}){2,3}(?!\w)
      | (?<![\w.+-])(?:1[\x20.-])?(?:\([2-9]\d\d\)[\x20.-]?|[2-9]\d\d[\x20.-])\d{3}[\x20.-]\d{4}(?![\w]|[.-]\d)
      | (?<![\w.+-])0\d{1,4}(?P<gap>[\x20./-])(?=\d{6}|\d(?:(?P=gap)?\d){6})  # Dates have fewer digits.
        \d{2,8}(?:(?P=gap)\d{2,4}){0,3}(?![\w]|[.-]\d))
  | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
  | (?P<card>(?<![\w.-])(?:4(?:[\x20-]?\d){12}(?:(?:[\x20-]?\d){3}){0,2}|[25](?:[\x20-]?\d){15}|3(?:[\x20-]?\d){13,15}
      | 6(?:[\x20-]?\d){15,18})(?![\w]|[.-]\d))  # By issuer: other long numbers are articles or times.
""", re.VERBOSE)
TITLES = {
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "господин"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "госпожа"),
    "neutral": ("Dr", "Doctor", "Doktor", "Docteur", "Doctora", "Dra", "Prof", "Professor", "Professeur", "Profesor",
                "Mx", "Доктор", "доктор", "Профессор", "профессор"),
}
#: Public mail hosts, which name nobody.
MAIL_HOSTS = frozenset("""aol.com gmail.com gmx.de gmx.net googlemail.com hotmail.com icloud.com live.com mail.ru
    msn.com outlook.com proton.me protonmail.com web.de yahoo.com yandex.ru""".split())
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
NAME = r"[^\W\d_a-zа-я][^\W\d_]+(?:-[^\W\d_]+)?"
TITLE = "|".join(sorted(GENDER, key=len, reverse=True))
PERSON = re.compile(rf"(?<!\w)({TITLE})\.?\x20(?!(?:{TITLE})\b)({NAME})(?:\x20({NAME}))?")
FULL_NAME = re.compile(rf"(?<!\w)(?=({NAME}\x20{NAME})(?!\w))")
#: By script: syllables of made-up names, then their endings by role.
SYLLABLES = {
    "latin": ("ba be da de ka ke la le ma me mi na ne ra re ri sa se ta te vi wa".split(),
              {"male": "ron lin mas vid".split(), "female": "lia na ria sa".split(),
               "neutral": "lin ra sel vi".split(), "surname": "ner man berg ton".split()}),
    "cyrillic": ("ба бе да де ка ла ле ма ме ми на не ра ре ри са се та те ви".split(),
                 {"male": "мир лан тин дан".split(), "female": "лия на рия са".split(),
                  "neutral": "лин ра сел ви".split(), "surname": "нер ман дин тар".split()}),
}
ROUNDS = 6


def number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=16).digest(), "big")


def permuted(value: int, size: int, key: bytes, form: str) -> int:
    """The value that follows ``value`` on one keyed cycle through 0 to size - 1:
    a permutation in which only a single value would stay where it is."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def turn(value: int, order: range, back: bool) -> int:
        while True:  # A Feistel network over a power of four, repeated until the value fits.
            left, right = value >> half, value & mask
            for i in order:
                if back:
                    left, right = right ^ number(key, form, i, left) & mask, left
                else:
                    left, right = right, left ^ number(key, form, i, right) & mask
            value = left << half | right
            if value < size:
                return value

    place = turn(value, range(ROUNDS - 1, -1, -1), True)
    return turn((place + 1) % size, range(ROUNDS), False)


def replace_values(values: list[int], sizes: list[int], key: bytes, form: str) -> list[int]:
    """Permutes a row of digits, each below its size, as one number."""
    total, count = 0, 1
    for value, size in zip(values, sizes):
        total, count = total * size + value, count * size
    total, made = permuted(total, count, key, f"{form}{sizes}"), []
    for size in reversed(sizes):
        total, value = divmod(total, size)
        made.append(value)
    return made[::-1]


def replace_characters(text: str, key: bytes, form: str) -> str:
    """Other letters for letters of the Latin alphabet and other digits for digits;
    all else and the case stay. A leading digit other than 0 stays other than 0."""
    places = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    if not places:
        return text
    lead = text[places[0]] in "123456789"
    values = [ord(text[i].lower()) - 97 if text[i].isalpha() else int(text[i]) for i in places]
    sizes = [26 if text[i].isalpha() else 10 for i in places]
    if lead:
        values[0], sizes[0] = values[0] - 1, 9
    made = replace_values(values, sizes, key, form + re.sub(r"[A-Za-z0-9]", "x", text))
    if lead:
        made[0] += 1
    found = list(text)
    for i, value in zip(places, made):
        letter = chr(97 + value) if text[i].isalpha() else str(value)
        found[i] = letter.upper() if text[i].isupper() else letter
    return "".join(found)


def check_digit(digits: list[int]) -> int:
    """What makes a number valid after ``digits`` (Luhn)."""
    doubled = [sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def replace_host(host: str, key: bytes) -> str:
    """Another host with the same ending; public mail hosts stay."""
    if host.lower() in MAIL_HOSTS:
        return host
    labels = host.split(".")
    ending = 2 if len(labels) > 2 and len(labels[-1]) == 2 and len(labels[-2]) <= 3 else 1  # As in co.uk.
    return ".".join([*(replace_characters(label, key, f"host {i}") for i, label in enumerate(labels[:-ending])),
                     *labels[-ending:]])


def replace_address(text: str, key: bytes) -> str:
    """Other hexadecimal digits for those of an IPv6 address; no address stays."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return text
    places = [i for i, c in enumerate(text) if c != ":"]
    if not places:
        return text
    made = replace_values([int(text[i], 16) for i in places], [16] * len(places), key, re.sub(r"\w", "x", text))
    found = list(text)
    for i, value in zip(places, made):
        found[i] = f"{value:X}" if text.isupper() else f"{value:x}"
    return "".join(found)


def replace_account(text: str, key: bytes) -> str:
    """Another valid account number of the same country; what isn't valid stays."""
    def rest(account: str, country: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country)) % 97

    packed = text.replace(" ", "")
    if rest(packed[4:], packed[:4]) != 1:
        return text
    body = replace_characters(packed[4:], key, packed[:2])
    made = iter(f"{packed[:2]}{98 - rest(body, packed[:2] + '00'):02}{body}")
    return "".join(" " if c == " " else next(made) for c in text)


def replace_form(found: re.Match, key: bytes) -> str:
    kind, text = found.lastgroup, found[0]
    if kind == "email":
        name, _, host = text.rpartition("@")
        return f"{replace_characters(name, key, host.lower())}@{replace_host(host, key)}"
    if kind == "iban":
        return replace_account(text, key)
    if kind == "ip6":
        return replace_address(text, key)
    if kind == "social":
        # Area, group and number in the ranges that are given out.
        area, group, last = (int(part) for part in text.split("-"))
        made = replace_values([area - 1 - (area > 666), group - 1, last - 1], [898, 99, 9999], key, kind)
        return f"{made[0] + 1 + (made[0] >= 665):03}-{made[1] + 1:02}-{made[2] + 1:04}"
    if kind == "ip":
        return ".".join(map(str, replace_values([int(part) for part in text.split(".")], [256] * 4, key, kind)))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|0|1(?=[ .-])|", text)[0]
        return country + replace_characters(text[len(country):], key, country)
    digits = [int(c) for c in text if c.isdigit()]
    body = [int(c) for c in replace_characters("".join(map(str, digits[:-1])), key, kind)]
    # A valid number stays valid, an invalid one invalid.
    made = iter([*body, (check_digit(body) + digits[-1] - check_digit(digits[:-1])) % 10])
    return "".join(str(next(made)) if c.isdigit() else c for c in text)


def names_in(text: str) -> dict[str, str]:
    """Names that follow a title, in lower case, with their roles."""
    roles: dict[str, str] = {}
    for title, first, second in PERSON.findall(text):
        roles.setdefault((second or first).lower(), "surname")
        if second:
            roles.setdefault(first.lower(), GENDER[title])
    return roles


def titled_names(text: str) -> set[str]:
    """Full names that follow a title, in lower case."""
    return {f"{first} {second}".lower() for _, first, second in PERSON.findall(text) if second}


def full_names(text: str) -> set[str]:
    """Pairs of words written like a full name, in lower case."""
    return {name.lower() for name in FULL_NAME.findall(text)}


def made_name(name: str, role: str, attempt: int, key: bytes) -> str:
    """A name for ``name`` in lower case; later attempts give longer ones."""
    syllables, endings = SYLLABLES["cyrillic" if re.search("[а-я]", name) else "latin"]
    chosen, made = number(key, role, name, attempt), ""
    for _ in range(2 + attempt):
        chosen, i = divmod(chosen, len(syllables))
        made += syllables[i]
    return made + endings[role][chosen % len(endings[role])]


def like(made: str, found: str) -> str:
    return made.upper() if found.isupper() else made.title() if found[0].isupper() else made


def name_surrogates(names: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each distinct ``name``, no two alike and none a name that
    occurs. Where several names get the same one, the first keeps it and the
    others are tried again."""
    @F.pandas_udf("string")
    def make(name: pd.Series, role: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([made_name(*row, key) for row in zip(name, role, attempt)], dtype=object)

    names = cut_lineage(names.groupBy("name").agg(F.min("role").alias("role")))
    open_names, done = names.withColumn("attempt", F.lit(0)), None
    while True:
        tried = cut_lineage(open_names.withColumn("made", make("name", "role", "attempt")))
        taken = names.select(F.col("name").alias("made"))
        if done is not None:
            taken = taken.union(done.select("made"))
        first = tried.join(taken, "made", "left_anti").groupBy("made").agg(F.min("name").alias("name"))
        settled = cut_lineage(first.select("name", "made"))
        done = settled if done is None else done.union(settled)
        open_names = cut_lineage(tried.join(settled, "name", "left_anti")
                                 .select("name", "role", (F.col("attempt") + 1).alias("attempt")))
        if open_names.isEmpty():
            return done


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row with surrogates for personal data, and
    ``n_replaced``, how many places changed. Null and empty texts come out empty;
    rows may repeat. Without the key nobody can tell which values belong together
    with which surrogates."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
    listed = lambda texts: [(list(names_in(text).items()), list(titled_names(text))) for text in texts]
    mentions = cut_lineage(
        map_texts(docs.where(F.col("text").rlike(r"(?<!\w)(" + "|".join(GENDER) + r")\.? ")), lambda: listed,
                  "names array<struct<name: string, role: string>>, people array<string>"))
    titled = mentions.select("_hash", F.inline("names"))
    people = cut_lineage(mentions.select(F.explode("people").alias("person")).distinct())
    # Without any full names, no document is searched for them.
    pairs = map_texts(docs.limit(0) if people.isEmpty() else docs,
                      lambda: lambda texts: [(list(full_names(text)),) for text in texts], "people array<string>")
    met = pairs.select("_hash", F.explode("people").alias("person")).join(people, "person")
    named = met.select("_hash", F.explode(F.split("person", " ")).alias("name")).union(titled.select("_hash", "name"))
    found = (named.join(name_surrogates(titled.select("name", "role"), secret), "name").distinct().groupBy("_hash")
             .agg(F.map_from_entries(F.collect_list(F.struct("name", "made"))).alias("_names")))

    @F.pandas_udf("text string, n_replaced int")
    def replaced(texts: pd.Series, names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_all(text or "", dict(known or {}), secret) for text, known in zip(texts, names)],
                            columns=["text", "n_replaced"])

    return docs.join(found, "_hash", "left").select("doc_id", replaced("text", "_names").alias("_new")).select(
        "doc_id", "_new.text", "_new.n_replaced")


def replace_all(text: str, names: dict[str, str], key: bytes) -> tuple[str, int]:
    changed = 0

    def form(found: re.Match) -> str:
        nonlocal changed
        made = replace_form(found, key)
        changed += made != found[0]
        return made

    text = FORMS.sub(form, text)
    if names:  # Every mention; in lower case only of names that have a title in this text.
        titled = names_in(text)

        def known(found: re.Match) -> str:
            nonlocal changed
            name = found[0].lower()
            if name not in names or found[0][0].islower() and name not in titled:
                return found[0]
            changed += 1
            return like(names[name], found[0])

        pattern = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        text = re.sub(rf"(?<!\w)(?:{pattern})(?!\w)", known, text, flags=re.IGNORECASE)
    return text, changed


def private_documents(spark: SparkSession, folder: str, key: str = "replace this key") -> DataFrame:
    """Every document's text with surrogates for personal data. The default key
    is for trials only: who knows the key can undo the permutation."""
    return replace_private(read_table(spark, folder, "documents"), key)
