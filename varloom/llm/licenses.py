"""Licence recognition by sentences: known sentences become identifiers, and rules match sequences of them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.license_texts import RULES, SENTENCES
from varloom.llm.words import text_slices

#: Letters and digits; a plus after a digit means "or later".
_WORD = re.compile(r"[a-z0-9]+|(?<=[a-z0-9])\+")
#: Most words that a ``<name>`` in a sentence stands for.
NAME_WORDS = 40
_ID = r"[a-z0-9](?:[a-z0-9.:+-]*[a-z0-9+])?"
#: A licence tag with its expression.
_TAG = re.compile(rf"spdx-license-identifier:[ \t(]*({_ID}(?:[ \t)]+(?:and|or|with)[ \t(]+{_ID})*)", re.IGNORECASE)
_GNU = re.compile(r"((?:A|L)?GPL-[0-9.]+|GFDL-[0-9.]+)(\+?)", re.IGNORECASE)


def _wordings(sentence: str) -> set[str]:
    """Every wording of a sentence with ``[a|b]`` choices, which may hold others."""
    choice = re.search(r"\[([^\[\]]*)\]", sentence)
    if not choice:
        return {sentence}
    head, tail = sentence[: choice.start()], sentence[choice.end() :]
    return {wording for part in choice[1].split("|") for wording in _wordings(head + part + tail)}


class Recognizer:
    """Known sentences and rules, ready for look-up."""

    def __init__(self, sentences: dict[str, str], rules: Iterable[tuple[str | None, tuple[str, ...]]]):
        #: Next words by word; None leads on after any words, and "" holds the sentence that ends here.
        self.tree: dict = {}
        rare = {frozenset(["spdx"])}
        for name, sentence in sentences.items():
            for wording in _wordings(sentence):
                pieces = [_WORD.findall(piece.lower()) for piece in re.split(r"<\w+>", wording)]
                node = self.tree
                for i, piece in enumerate(pieces):
                    for word in [None, *piece] if i else piece:
                        node = node.setdefault(word, {})
                node.setdefault("", name)
                rare.add(frozenset(word for piece in pieces for word in piece))
        #: Few words of which every sentence has one, long ones first: a text without them is done.
        self.signs: list[str] = []
        while rare:
            counts = Counter(word for words in rare for word in words)
            self.signs.append(max(counts, key=lambda word: (min(len(word), 4), counts[word], word)))
            rare = {words for words in rare if self.signs[-1] not in words}
        self.known = {licence.lower(): licence for licence, _ in rules if licence}
        self.rules: dict[str, list] = {}
        for rule in sorted(rules, key=lambda rule: -len(rule[1])):
            self.rules.setdefault(rule[1][0], []).append(rule)

    def _longest(self, words: list[str], at: int, node: dict) -> tuple[str, int] | None:
        """The longest known sentence that goes on from ``node`` at a word, and where it ends."""
        best = None
        while True:
            if "" in node:
                best = node[""], at
            after = node.get(None)
            for i in range(at + 1, min(at + 1 + NAME_WORDS, len(words))) if after else ():
                if words[i] in after and (found := self._longest(words, i, after)):
                    return found
            if at == len(words) or words[at] not in node:
                return best
            node, at = node[words[at]], at + 1

    def _sentences(self, text: str) -> Iterator[str]:
        words, end = _WORD.findall(text), 0
        for at in [i for i, word in enumerate(words) if word in self.tree]:
            if at >= end and (found := self._longest(words, at, self.tree)):
                yield found[0]
                end = found[1]

    def _tagged(self, expression: str) -> Iterator[str]:
        """Licences of a tag's expression; an exception stays with its licence."""
        for part in re.split(r"[ \t()]+(?:and|or)[ \t()]+", expression, flags=re.IGNORECASE):
            licence, *exception = re.split(r"[ \t()]+with[ \t()]+", part, flags=re.IGNORECASE)
            if old := _GNU.fullmatch(licence):
                licence = old[1].upper() + ("-or-later" if old[2] else "-only")
            if licence.lower() not in ("none", "noassertion"):
                yield " WITH ".join([self.known.get(licence.lower(), licence), *exception])

    def sentences(self, text: str) -> list[str]:
        """Identifiers of the known sentences of a text, in order; ``spdx:`` and the licence for those of tags."""
        folded = text.lower()
        if not any(sign in folded for sign in self.signs):
            return []
        found, at = [], 0
        for tag in _TAG.finditer(text):
            found += self._sentences(text[at : tag.start()].lower())
            found += [f"spdx:{licence}" for licence in self._tagged(tag[1])]
            at = tag.end()
        return found + list(self._sentences(text[at:].lower()))

    def licenses(self, found: list[str]) -> list[str]:
        """Licences whose rules match the sequence, in order; a sentence counts for one rule."""
        out, at = [], 0
        while at < len(found):
            rule = next((r for r in self.rules.get(found[at], ()) if tuple(found[at : at + len(r[1])]) == r[1]), None)
            if found[at].startswith("spdx:"):
                out.append(found[at].removeprefix("spdx:"))
            elif rule and rule[0]:
                out.append(rule[0])
            at += len(rule[1]) if rule else 1
        return out


@cache
def _recognizer(sentences: tuple[tuple[str, str], ...], rules: tuple[tuple[str | None, tuple[str, ...]], ...]) -> Recognizer:
    """One recognizer for all tasks of a worker."""
    return Recognizer(dict(sentences), rules)


def find_licenses(documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules: Iterable[tuple[str | None, tuple[str, ...]]] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, sentences, licenses) of every whole text: arrays in the order of the text, empty for null and plain texts.

    A known sentence may begin at any word. One that no rule completes appears
    in ``sentences`` alone. Licence tags (``SPDX-License-Identifier:``) count
    with any identifier they name.
    """

    catalogue = tuple(sentences.items()), tuple(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _recognizer(*catalogue)
        for part in text_slices(batches, "text"):
            found = [known.sentences(text or "") for text in part["text"].to_pylist()]
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, kind), pa.array([known.licenses(x) for x in found], kind)], ["id", "sentences", "licenses"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, sentences array<string>, licenses array<string>"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
