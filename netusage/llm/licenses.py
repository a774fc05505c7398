"""Find licence notices in texts, even with typing errors.

Method: if at most e characters of a notice differ, then of e + 1 pieces of it at
least one stands in the text unchanged.  Plain substring searches for the pieces
give the places to look at, and a regular expression that allows a bounded number
of errors checks each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from netusage.llm.words import bounded_batches
from netusage.sources.tables import read_table

#: Phrases of which every exact occurrence counts, and the licences they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices that are found with up to one error in ERROR_EVERY characters, and their licences.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the apache license": "apache",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
}
ERROR_EVERY = 12

_TO_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label:string,first_word:long,last_word:long,errors:int>>"
)


@dataclass(frozen=True)
class Notice:
    text: str
    label: str
    errors: int = field(init=False)
    pieces: tuple[tuple[int, str], ...] = field(init=False)

    def __post_init__(self) -> None:
        errors = len(self.text) // ERROR_EVERY
        cuts = [len(self.text) * i // (errors + 1) for i in range(errors + 2)]
        object.__setattr__(self, "errors", errors)
        object.__setattr__(self, "pieces", tuple((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])))

    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)\b(?:{regex.escape(self.text, literal_spaces=True)}){{e<={self.errors}}}\b")


def _places(text: str, part: str) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def exact_places(text: str, phrase: str) -> list[tuple[int, int]]:
    """Start and end of the phrase wherever its words stand in ``text``, whose words have single spaces around them."""
    return [(at + 1, at + 1 + len(phrase)) for at in _places(text, f" {phrase} ")]


def close_places(text: str, notice: Notice, pattern: regex.Pattern) -> list[tuple[int, int, int]]:
    """Start, end and errors of the notice wherever it stands with few enough errors."""
    windows: list[list[int]] = []
    for offset, piece in notice.pieces:
        for at in _places(text, piece):
            start = at - offset - notice.errors - 1
            windows.append([max(0, start), start + len(notice.text) + 2 * notice.errors + 2])
    merged: list[list[int]] = []
    for window in sorted(windows):
        if merged and window[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], window[1])
        else:
            merged.append(window)
    return [(m.start(), m.end(), sum(m.fuzzy_counts)) for a, b in merged for m in pattern.finditer(text, a, min(b, len(text)))]


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """What licences each text names, one row for every row of ``docs``.

    ``n_words`` counts the words, ``n_base`` the places where a phrase stands exactly,
    ``first_word`` and ``last_word`` are the least and greatest of their first words
    (from 0; null without any), ``base_labels`` the licences of these phrases and
    ``labels`` those of the notices too, each sorted and comma-joined.  ``spans``
    lists every place with its first and last word and its errors, and ``score`` is
    the share of characters that fit in the best of them, 0 without any.

    Whole texts are read; a null text is empty.  Repeated rows each get a row.
    """
    wanted = [Notice(text, label) for text, label in notices.items()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(notice, notice.pattern()) for notice in wanted]
        for batch in (part for whole in batches for part in bounded_batches(whole, "text")):
            rows = []
            for raw in batch.column("text").cast(pa.binary()).to_pylist():
                words = (raw or b"").translate(_TO_WORDS).split()
                text = f" {b' '.join(words).decode()} "
                base = [(a, b, label, 0, 1.0) for phrase, label in phrases.items() for a, b in exact_places(text, phrase)]
                close = [
                    (a, b, notice.label, errors, 1 - errors / len(notice.text))
                    for notice, pattern in patterns
                    for a, b, errors in close_places(text, notice, pattern)
                ]
                # Every word has a space before it; they are looked up once for all places.
                codes = text.encode("utf-32-le") if base or close else b""
                spaces = np.flatnonzero(np.frombuffer(codes, np.uint32) == ord(" "))
                word_at = lambda place: int(np.searchsorted(spaces, place)) - 1
                starts = [word_at(a) for a, *_ in base]
                spans = [
                    {"label": label, "first_word": word_at(a + (text[a] == " ")), "last_word": word_at(b - 1), "errors": errors}
                    for a, b, label, errors, _ in sorted(base + close)
                ]
                rows.append(
                    {
                        "n_words": len(words),
                        "n_base": len(base),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted({x[2] for x in base})),
                        "labels": ",".join(sorted({x[2] for x in base + close})),
                        "score": max((x[4] for x in base + close), default=0.0),
                        "spans": spans,
                    }
                )
            found = pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], names=["doc_id", *found.schema.names])

    return docs.select("doc_id", "text").mapInArrow(find, SCHEMA)


_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["n_words", "n_base", "first_word", "last_word"], pa.int64()),
        **dict.fromkeys(["base_labels", "labels"], pa.string()),
        "score": pa.float64(),
        "spans": pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "errors": pa.int32()})),
    }
)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return find_notices(read_table(spark, data_dir, "documents"))
