"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes a space as a marker in front of the following word. Where
no piece has a marker after another character, no merge can cross from one
marked word into the next, so a text's ids are the ids of its marked words in
order. Each task therefore segments every distinct marked word once and joins
the stored ids by position.
"""

from __future__ import annotations

import hashlib
import re

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.texts import map_texts, read_table, remembered, tokenizer_file

MARKER = "▁"
#: Distinct marked words that a worker remembers before it starts afresh, and their
#: characters at most. Longer ones, as in scripts without spaces, are not remembered.
TABLE_WORDS, WORD_CHARACTERS = 500_000, 64
SPACED = re.compile(r" +[^ ]*")


class WordTable:
    """Ids of marked words, joined by commas, and the few words that decode to
    something else than themselves."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.separate = words_are_separate(self.model)
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}
        # A lone marker at the end of a text; an empty text alone would have no id.
        self.marker = self.model.encode("a ")[len(self.model.encode("a")):]

    def learn(self, words: set[str]) -> None:
        if len(self.ids) + len(words) > TABLE_WORDS:
            self.ids, self.decoded = {}, {}
        new = [word for word in words if word not in self.ids]
        found = self.model.encode(new, num_threads=1)
        if "" in words:
            found[new.index("")] = self.marker
        for word, ids, decoded in zip(new, found, self.model.decode(found, num_threads=1)):
            self.ids[word] = ",".join(map(str, ids))
            if decoded != word:
                self.decoded[word] = decoded

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """(number of ids, ids joined by commas, decoded text) of each text."""
        if not self.separate:
            found = self.model.encode(texts, num_threads=1)
            return [(len(ids), ",".join(map(str, ids)), self.model.decode(ids)) for ids in found]
        split = [marked_words(text) for text in texts]
        missing = {word for words in split for word in words if word not in self.ids}
        if missing:
            self.learn(missing if len(self.ids) + len(missing) <= TABLE_WORDS
                       else {word for words in split for word in words})
        made = []
        for words in split:
            ids = ",".join(map(self.ids.__getitem__, words))
            if not self.decoded.keys().isdisjoint(words):
                words = [self.decoded.get(word, word) for word in words]
            made.append((ids.count(",") + 1 if ids else 0, ids, " ".join(words)))
        for word in missing:
            if len(word) > WORD_CHARACTERS:
                del self.ids[word]
                self.decoded.pop(word, None)
        return made


def words_are_separate(model: sentencepiece.SentencePieceProcessor) -> bool:
    """True when every text is the plain sequence of its marked words: no piece
    continues across a marker, and the model keeps characters as they are."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    crossing = any(MARKER in piece.lstrip(MARKER) or piece[:2] == MARKER * 2 and piece.strip(MARKER)
                   for piece in pieces)
    probe = " Ａ  é\tﬁ "
    return not crossing and model.decode(model.encode(probe)) == probe


def marked_words(text: str) -> list[str]:
    """The words of a text, each without the one space that is its marker;
    further spaces stay in front of the word that follows them."""
    if not text:
        return []
    words = text.replace(MARKER, " ").split(" ")
    if "" in words:
        words = [word[1:] for word in SPACED.findall(" " + " ".join(words))]
    return words


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``text`` becomes ``n_tokens``, ``ids`` (joined by commas) and ``decoded``.

    A null or empty text has no ids and decodes to an empty text.
    """
    return map_texts(docs, lambda: remembered(WordTable, model).encode, "n_tokens long, ids string, decoded string")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    model = tokenizer_file("piece_bpe_32k.model")

    def digests(texts: list[str]) -> list[tuple[int, str, str]]:
        return [(count, sha256(ids), sha256(decoded))
                for count, ids, decoded in remembered(WordTable, model).encode(texts)]

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return map_texts(docs, lambda: digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
