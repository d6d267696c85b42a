"""Byte-pair encoding and decoding of whole texts: guess tokens, verify the guesses, merge only where they fail.

The longest tokens that fit, taken from left to right, are the right encoding of
many words. A guess is right exactly if no merge would ever cross the border
between two adjacent tokens, and that is checked for all borders of many words
at once. Words with a wrong border are merged pair by pair.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.tokens import BATCH_BYTES, BYTE_LETTERS, LATIN_END, SPACE, read_definition

LETTER_BYTES = {letter: byte for byte, letter in BYTE_LETTERS.items()}
#: A worker's dictionary of encoded words sheds the unused ones at this many entries; longer words don't stay in it.
MOST_WORDS, LONGEST_WORD = 400_000, 100


def _latin(kind: str) -> str:
    """The characters before ``LATIN_END`` of a general category, as a class for ``re``."""
    return "".join(re.escape(c) for c in map(chr, range(ord(LATIN_END))) if unicodedata.category(c)[0] == kind)


#: How byte-level pre-tokenizers cut a text, for texts in Latin letters; the library cuts all others.
LATIN_WORD = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_latin('L')}]+| ?[{_latin('N')}]+| ?[^{SPACE}{_latin('L')}{_latin('N')}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
OTHER_SCRIPTS = re.compile(f"[^\0-{chr(ord(LATIN_END) - 1)}]")
NEVER = np.iinfo(np.int64).max


def token_bytes(token: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for; other text stands for itself."""
    try:
        return token.translate(LETTER_BYTES).encode("latin-1")
    except UnicodeEncodeError:
        return token.encode()


class Vocabulary:
    """The tokens and merges of a byte-level definition for the tokenizers library.

    Every token of several bytes must come from one merge, of tokens that exist
    before it, as training yields them.
    """

    def __init__(self, definition: str):
        self.model, model = Tokenizer.from_str(definition).model, json.loads(definition)["model"]
        names = model["vocab"]
        self.ids = {token_bytes(t): i for t, i in names.items()}
        self.longest: dict[bytes, int] = {}  # by a token's first three bytes
        for token in self.ids:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.size = max(names.values(), default=0) + 1
        self.born = np.full(self.size, -1, np.int64)  # the merge that makes a token; -1 for single bytes
        self.parts = np.full((self.size, 2), -1, np.int64)
        keys = np.empty(len(model["merges"]), np.int64)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, made = (names[left], names[right]), names[left + right]
            if self.born[made] >= 0:
                raise ValueError(f"several merges make the token {left + right!r}")
            self.born[made], self.parts[made], keys[rank] = rank, pair, pair[0] * self.size + pair[1]
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]

    def guess(self, word: bytes) -> list[int]:
        """The longest token that fits, again and again."""
        found, at, n, longest, token_of = [], 0, len(word), self.longest.get, self.ids.get
        while at < n:
            end = min(n, at + longest(word[at : at + 3], 2))
            while (token := token_of(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def crossed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of adjacent tokens, whether some merge crosses the border between them.

        Takes both tokens apart at the border, the younger part first. Two parts
        merge if they may do so before either merges into its own token. Equal
        pairs merge from the left.
        """
        result = np.zeros(len(left), bool)
        if not len(self.pair_keys):
            return result
        live, x, y = np.arange(len(left)), left, right
        x_ends, y_ends = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(live):
            rank = self._rank(x, y)
            hit = (rank < x_ends) & (rank <= y_ends) & (rank < NEVER)
            result[live[hit]] = True
            x_born, y_born = self.born[x], self.born[y]
            on = ~hit & ((x_born >= 0) | (y_born >= 0))
            at_x = x_born > y_born
            x, x_ends = np.where(at_x, self.parts[x, 1], x)[on], np.where(at_x, x_born, x_ends)[on]
            y, y_ends = np.where(at_x, y, self.parts[y, 0])[on], np.where(at_x, y_ends, y_born)[on]
            live = live[on]
        return result

    def merge(self, word: bytes) -> list[int]:
        """Merges pairs in their order of rank, then from the left, until none is left, as the library does."""
        return [t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_LETTERS))]

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        guesses = [self.guess(w) for w in words]
        lengths = np.array([len(g) for g in guesses], np.int64)
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, lengths.sum())
        word = np.repeat(np.arange(len(words)), lengths)
        borders = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[borders] * self.size + flat[borders + 1], return_inverse=True)
        wrong = self.crossed(pairs // self.size, pairs % self.size)[which]
        for w in np.unique(word[borders[wrong]]).tolist():
            guesses[w] = self.merge(words[w])
        return guesses


class _Encoder:
    """Encodes texts as the tokenizers library does; keeps the ids of the words it has met."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.vocabulary, self.pre_tokenizer = Vocabulary(definition), tokenizer.pre_tokenizer
        self.added = {t.content: np.array([i], "<u4").tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.words: dict[str, bytes] = {}
        self.recent: set[str] = set()

    def _words(self, text: str) -> list[str]:
        if OTHER_SCRIPTS.search(text):
            return [w.translate(LETTER_BYTES).encode("latin-1").decode() for w, _ in self.pre_tokenizer.pre_tokenize_str(text)]
        return LATIN_WORD.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers. Added tokens in a text are found first."""
        cut = [[self.added.get(part) or self._words(part) for part in (self.cut.split(t) if self.cut else [t])] for t in texts]
        new = list(set().union(*[part for parts in cut for part in parts if isinstance(part, list)]).difference(self.words))
        self.words |= {w: array("I", ids).tobytes() for w, ids in zip(new, self.vocabulary.encode([w.encode() for w in new]))}
        found = [b"".join([p if isinstance(p, bytes) else b"".join(map(self.words.__getitem__, p)) for p in parts]) for parts in cut]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.words[word]
        if len(self.words) > MOST_WORDS:  # only what the second half of the way there has used stays
            self.words = {w: self.words[w] for w in self.recent if w in self.words}
            self.recent = set()
        elif len(self.words) > MOST_WORDS // 2:
            self.recent.update(*[part for parts in cut for part in parts if isinstance(part, list)])
        return found


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


@lru_cache(maxsize=1)
def _pieces(definition: str) -> pa.Array:
    """What each id stands for; nothing for ids that aren't used."""
    tokenizer = Tokenizer.from_str(definition)
    pieces = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values(), default=0) + 2)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        pieces[i] = token_bytes(token)
    return pa.array(pieces, pa.binary())


def _decoded(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    flat = ids.flatten()
    unknown = pc.fill_null(pc.or_(pc.less(flat, 0), pc.greater_equal(flat, len(pieces))), True)
    flat = pc.if_else(unknown, len(pieces) - 1, flat)
    starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())]).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), pieces.take(flat)), b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:  # some bytes aren't UTF-8
        texts = pa.array([t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


#: Texts encoded together.
TOGETHER = 256


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` (array of int) of every row's whole text; null text counts as empty.

    ``tokenizer_file`` is a byte-level BPE definition for the tokenizers
    library without a normalizer. Begin, end and padding tokens are not added,
    nothing is cut off, and added tokens inside a text are found as the library
    does by default. Repeated rows and null ids each keep a row of their own.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def rows(ids: list, found: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(found), "<i4"), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            ids, found, held = [], [], 0
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                ids += some["doc_id"].to_pylist()
                found += encoder.encode(some["text"].to_pylist())
                held += sum(map(len, found[-some.num_rows :]))
                if held > BATCH_BYTES:
                    yield rows(ids, found)
                    ids, found, held = [], [], 0
            if ids:
                yield rows(ids, found)

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """``rows`` with the text that their ``ids`` stand for in ``decoded``, which replaces a column of that name.

    Special tokens are kept. Bytes that aren't UTF-8 become U+FFFD, unknown ids
    and nulls among the ids are left out, and null ids give a null text.
    """
    definition = rows.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                yield pa.RecordBatch.from_arrays([*some.columns, _decoded(some["ids"], pieces)], [*some.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(run, rows.select("*", F.lit(None).cast("string").alias("decoded")).schema)
