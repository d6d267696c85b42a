"""Token ids and token counts of whole texts, each distinct piece of text encoded once per worker.

White space always ends a pre-token, so a text can be cut there and each
unit encoded on its own. Workers keep what they have encoded in a bounded
dictionary, which turns almost all of the tokenizing into look-ups.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Unicode white space, as a character class for ``re``.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space belongs to the pre-token that follows it.
PRE_TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A worker's dictionary starts anew at this many entries; longer units are encoded each time.
MOST_UNITS = 500_000
LONGEST_UNIT = 100
#: Letters before this code point have no other normal form.
LATIN_END = "\u0250"
#: Byte-level vocabularies write bytes that don't print as the letters from code point 256 on, in order.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Marks that often end a word.
ENDS = tuple(".,!?;:")
#: Encoded pieces are handed on once they hold so many bytes.
BATCH_BYTES = 16 << 20


class _Units(dict):
    """Unit of text -> what ``encode`` makes of its token ids."""

    def __init__(self, tokenizer: Tokenizer, encode, lowers: bool):
        self.tokenizer, self.model, self.encode, self.lowers = tokenizer, tokenizer.model, encode, lowers
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str):
        return self.encode(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, unit: str):
        word = unit.lower() if self.lowers else unit
        if unit[-1:] in ENDS and unit[-2:-1].isalpha() and len(unicodedata.normalize("NFC", unit[-2]).lower()) == 1:
            # letters never share a pre-token with these, unless they end in a mark of their own when normalized
            value = self[unit[:-1]] + self[unit[-1]]
        elif max(unit, default="~") < LATIN_END and (word if self.lowers else word.removeprefix(" ")).isalpha():
            # one pre-token that needs no normalizing, which is most of the work
            value = self.encode([t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))])
        else:
            value = self.whole(unit)
        if len(unit) <= LONGEST_UNIT:
            self[unit] = value
        return value

    def has_added(self, text: str) -> bool:
        """Added tokens are found before the text is cut, so such texts are encoded whole."""
        return any(t in text for t in self.added)

    def trim(self) -> None:
        if len(self) > MOST_UNITS:
            self.clear()


def _plain(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _id_units(definition: str) -> _Units:
    tokenizer = _plain(definition)
    return _Units(tokenizer, lambda ids: np.array(ids, "<u4").tobytes(), tokenizer.encode("A").ids == tokenizer.encode("a").ids)


@lru_cache(maxsize=1)
def _count_units(definition: str) -> _Units:
    return _Units(_plain(definition), len, False)


def text_ids(text: str, units: _Units) -> bytes:
    """Ids (little-endian unsigned 32-bit) under a tokenizer that drops white space."""
    if units.has_added(text):
        return units.whole(text)
    return b"".join(map(units.__getitem__, text.replace("\n", " ").split(" ")))


def text_count(text: str, units: _Units) -> int:
    """Pieces of every distinct pre-token times how often the text has it."""
    if units.has_added(text):
        return units.whole(text)
    return sum(units[unit] * n for unit, n in Counter(PRE_TOKEN.findall(text)).items())


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text; null text counts as empty.

    ``tokenizer_file`` is a byte-level definition for the tokenizers library.
    Begin, end and padding tokens are not counted. Repeated rows and null ids
    each keep a row of their own.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _count_units(definition.value)
        for batch in batches:
            counts = []
            for text in batch["text"]:
                counts.append(text_count(text.as_py(), units))
                units.trim()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def encode_pieces(docs: DataFrame, tokenizer_file: str, longest: int, end_id: int = 0) -> DataFrame:
    """Every text as ids plus ``end_id``, cut only where it exceeds ``longest`` ids.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` are little-endian
    unsigned 32-bit numbers. ``tokenizer_file`` defines a tokenizer that drops
    white space. Null text counts as empty: one piece with ``end_id`` alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()
    kinds = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _id_units(definition.value)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id, ids = doc_id.as_py(), text_ids(text.as_py(), units) + end
                units.trim()
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[at : at + 4 * longest]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")
