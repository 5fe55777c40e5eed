"""Licence notices in documents, also with typing errors.

Notices are short, so an inexact search can use the pigeonhole principle: cut
a notice into one piece more than the errors allowed, and some piece must occur
unchanged. One automaton finds all pieces in one pass, and the ``regex``
library's bounded-error matching verifies the text around each piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import NOT_ALPHANUMERIC, text_parts
from hirelake.sources.tables import read_table

# Phrases that are searched for word by word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licences that a notice can name, and their labels.
LICENCES = {
    "agpl": "agpl",
    "apache": "apache",
    "artistic": "artistic",
    "boost software": "boost",
    "bsd": "bsd",
    "eclipse public": "epl",
    "gnu affero general public": "agpl",
    "gnu general public": "gpl",
    "gnu lesser general public": "lgpl",
    "gpl": "gpl",
    "isc": "isc",
    "lgpl": "lgpl",
    "mit": "mit",
    "mozilla public": "mpl",
    "mpl": "mpl",
    "zlib": "zlib",
}

# Notices that are searched for with errors: the words that name the licence, and the label.
NOTICES = {f"{verb} under the {name} license": (name, label) for name, label in LICENCES.items() for verb in ("licensed", "released", "distributed")} | {
    "permission is hereby granted free of charge to any person": ("", "mit"),
    "redistribution and use in source and binary forms": ("", "bsd"),
    "permission to use copy modify and or distribute this software": ("", "isc"),
    "gnu lesser general public license": ("lesser", "lgpl"),
    "gnu affero general public license": ("affero", "agpl"),
    "mozilla public license": ("mozilla", "mpl"),
    "creative commons attribution": ("attribution", "cc-by"),
    "licensed under cc by": ("cc by", "cc-by"),
    "released under cc0": ("cc0", "public-domain"),
    "dedicated to the public domain": ("public domain", "public-domain"),
    "all rights reserved": ("reserved", "reserved"),
}
LETTERS_PER_ERROR = 10
LONG_NAME = 6  # letters from which a word of the licence's name may have an error

_FOLD = bytes(0x20 if b in NOT_ALPHANUMERIC else b + 32 if 65 <= b < 91 else b for b in range(256))
_MATCHES = "array<struct<label:string,first_word:bigint,last_word:bigint,errors:int>>"
_MATCH_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())]))


class NoticeSearch:
    """Finds phrases and notices in texts of lower-case words that are
    separated and surrounded by single spaces.

    A notice may have an error for every ten letters, but the words that name
    its licence must be there: short ones unchanged, long ones with one error
    at most. Otherwise errors could turn one licence's notice into another's.
    """

    def __init__(self) -> None:
        found: dict[str, list] = {f" {p} ": [(p, None, None, 0, 0)] for p in PHRASES}
        for notice, (name, _) in NOTICES.items():
            errors = len(notice) // LETTERS_PER_ERROR
            pattern = regex.compile(f"(?b)(?:{notice}){{e<={errors}}}")
            words = (f"(?:{w}){{e<=1}}" if len(w) >= LONG_NAME else w for w in name.split())
            named = regex.compile(f" {' '.join(words)} ") if name else None
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for low, high in zip(cuts, cuts[1:]):
                found.setdefault(notice[low:high], []).append((notice, pattern, named, low, errors))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def __call__(self, text: str) -> tuple[list[int], set[str], list[dict]]:
        """Start words and labels of the phrases, and the notices' matches."""
        spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
        starts, labels, spans, tried = [], set(), {}, {}
        for end, (size, uses) in self.pieces.iter(text):
            start = end + 1 - size
            for notice, pattern, named, offset, errors in uses:
                if pattern is None:
                    starts.append(start)
                    labels.add(PHRASES[notice])
                    continue
                at = start - offset
                low, high = max(0, at - errors), at + len(notice) + errors
                # Pieces of one notice find the same place again.
                if tried.get(notice) == at or named and not named.search(text, max(0, low - 1), high + 1):
                    continue
                tried[notice] = at
                match = pattern.search(text, low, high)
                if match and (not named or named.search(text, max(0, match.start() - 1), match.end() + 1)):
                    a, b = (int(x) for x in np.searchsorted(spaces, (match.start() + 1, match.end())) - 1)
                    label = NOTICES[notice][1]
                    spans[label, a] = min(spans.get((label, a), (b, errors + 1)), (b, sum(match.fuzzy_counts)), key=lambda x: x[1])
        matches = [{"label": l, "first_word": max(0, a), "last_word": b, "errors": e} for (l, a), (b, e) in sorted(spans.items())]
        return np.searchsorted(spaces, starts).tolist(), labels, matches


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search = NoticeSearch()
    for part in text_parts(batches, "text"):
        columns: list[list] = [[], [], [], []]
        for text in part["text"].cast(pa.large_binary()).to_pylist():
            words = text.translate(_FOLD).split(b" ")
            words = [w for w in words if w]
            # Latin-1 keeps one character per byte, which is all the search needs.
            starts, labels, matches = search(f" {b' '.join(words).decode('latin-1')} ")
            for column, value in zip(columns, (len(words), sorted(starts), sorted(labels), matches)):
                column.append(value)
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), _MATCH_TYPE)
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays], names=["doc_id", "n_words", "places", "phrases", "notices"])


def licence_notices(documents: DataFrame) -> DataFrame:
    """Find licence phrases and notices in every document.

    ``documents`` needs ``doc_id`` and ``text``. Words are runs of letters and
    digits, A-Z folded; NULL and empty texts have none. Returns per row:
    ``doc_id``, ``n_words``, ``places`` (first words of exact phrases, from 0),
    ``phrases`` (their labels) and ``notices``, the inexact matches with label,
    first and last word and number of errors.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, places array<bigint>, phrases array<string>, notices {_MATCHES}"
    return documents.select("doc_id", "text").mapInArrow(_scan, schema)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document. ``score`` is 1 for an exact phrase or
    notice and falls by a tenth with each error of the best inexact one."""
    found = licence_notices(read_table(spark, data_dir, "documents"))
    fewest = F.array_min(F.col("notices.errors"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrases", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases", F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).when(fewest.isNull(), 0.0).otherwise(F.greatest(F.lit(0.0), 1 - fewest / 10)).alias("score"),
    )
