"""Which tokens of two tokenizers cover the same stretches of text, and how often they do so in a corpus.

Where tokens of both end at the same byte, the text is cut into groups; the
tokens' own bytes tell where they end. Each unit of text is aligned once per
worker. Documents travel in blocks of bounded size, each with a table of its
pairs of ids, so that counting pairs over the corpus moves one row per block and
pair.
"""

from __future__ import annotations

import gc
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm.bpe import token_bytes
from riskframe.llm.tokens import SPACE
from riskframe.sources.workspace import fresh_folder

#: At this many entries, a worker's dictionary of aligned units drops its oldest, except those of the last block.
MOST_UNITS = 250_000
#: Texts share a block until they hold so many units.
BLOCK_UNITS = 250_000
MARK = "▁"  # stands for a space in sentencepiece vocabularies


class Unit(NamedTuple):
    """Numbers of A's and B's tokens and of groups, the groups as ``a1,a2|b1;a3|b2``, and linked pairs of ids with their times."""

    n_a: int
    n_b: int
    n_groups: int
    text: str
    pairs: bytes
    times: bytes


NOTHING = Unit(0, 0, 0, "", b"", b"")


class Aligner:
    """Aligns a byte-level definition for the tokenizers library (A) with a sentencepiece model (B).

    A gets a space before each text, as B adds one. B's model must do so and
    change nothing else.
    """

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        names = sorted(self.a.get_vocab().items(), key=lambda x: x[1])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        pieces_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.bytes = {i: token_bytes(t) for t, i in names}, pieces_bytes
        self.lengths = np.zeros(names[-1][1] + 1, np.int64), np.array([len(p) for p in pieces_bytes])
        for i, token in self.bytes[0].items():
            self.lengths[0][i] = len(token)
        # both end a token before white space, except where B has pieces with white space inside
        inner = {c for i, p in enumerate(pieces) if not self.b.is_byte(i) for c in p[1:]}
        spaces = [c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c)]
        joined = [c for c in spaces if c in inner or c == " " and any(MARK in p.lstrip(MARK) for p in pieces)]
        more = f"(?:[{''.join(map(re.escape, joined))}][{SPACE}]*[^{SPACE}]*)*" if joined else ""
        self.cut = re.compile(f"[{SPACE}]*[^{SPACE}]+{more}|[{SPACE}]+")
        # what B can't be given alone, as it would add its space
        self.single = {}
        for c in " .,!?;:":
            piece = c.replace(" ", MARK)
            if piece in pieces and not any(re.search(f"[^\\W\\d_]{re.escape(piece)}", p.replace("_", "")) for p in pieces):
                [x], y = self.a.encode(c, add_special_tokens=False).ids, pieces.index(piece)
                self.single[c] = Unit(1, 1, 1, f"{x}|{y}", np.array([x << 32 | y]).tobytes(), np.array([1]).tobytes())
        self.units: dict[str, Unit | None] = dict(self.single)

    def _tokens(self, units: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A's and B's tokens."""
        own = [u[0] == " " for u in units]  # B's own space stands for the unit's, else it comes before the unit
        a = self.a.encode_batch_fast(units, add_special_tokens=False)
        b = self.b.encode([u[o:] for u, o in zip(units, own)], out_type=int, num_threads=1)
        return [e.ids for e in a], [x if o else x[1:] for x, o in zip(b, own)]

    def align(self, units: list[str]) -> list[Unit | None]:
        """Each unit's tokens in groups; None where the tokens' bytes aren't the unit's."""
        ids = self._tokens(units)
        whole = [u.encode() for u in units]
        good = np.ones(len(units), bool)
        if any(b"".join([of[i] for i in chain.from_iterable(side)]) != b"".join(whole) for side, of in zip(ids, self.bytes)):
            good[:] = [all(b"".join([of[i] for i in side[k]]) == w for side, of in zip(ids, self.bytes)) for k, w in enumerate(whole)]
        sizes = np.array([len(w) for w in whole], np.int64)
        base = np.cumsum(sizes) - sizes
        sides = []
        left_out = np.cumsum(~good * sizes)
        for side, lengths in zip(ids, self.lengths):
            unit = np.repeat(np.arange(len(units)), [len(x) for x in side])
            flat = np.fromiter(chain.from_iterable(side), np.int64, len(unit))
            unit, flat = unit[good[unit]], flat[good[unit]]
            sides.append((flat, unit, np.cumsum(lengths[flat]) + left_out[unit]))  # the units left out lie in between
        (a, a_unit, a_ends), (b, b_unit, b_ends) = sides
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group = np.concatenate([np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)])

        # the groups as text: A's ids, then B's
        side, unit = np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a_unit, b_unit])
        order = np.argsort(2 * group + side, kind="stable")
        part = (2 * group + side)[order]
        last = np.append(part[1:] != part[:-1], True)[: len(part)]
        texts = [""] * (2 * len(order))
        texts[::2] = map(str, np.concatenate([a, b])[order].tolist())
        texts[1::2] = map(",|;".__getitem__, np.where(last, 1 + part % 2, 0).tolist())
        places = np.searchsorted(unit[order], np.arange(len(units) + 1)).tolist()

        # pairs of ids in each group, equal ones once
        (a_key, a_times), (b_key, b_times) = (np.unique(group[side == s] << 32 | x, return_counts=True) for s, x in enumerate((a, b)))
        b_first, b_last = (np.searchsorted(b_key >> 32, a_key >> 32, how) for how in ("left", "right"))
        repeats = b_last - b_first
        other = np.arange(repeats.sum()) + np.repeat(b_first - (np.cumsum(repeats) - repeats), repeats)
        pairs, times = np.repeat(a_key, repeats) << 32 | b_key[other] & 0xFFFFFFFF, np.repeat(a_times, repeats) * b_times[other]
        n_groups = np.bincount(np.searchsorted(base, cuts - 1, "right") - 1, minlength=len(units)) if len(cuts) else np.zeros(len(units), np.int64)
        of_group = np.concatenate([[0], np.cumsum(n_groups)])
        at = (8 * np.searchsorted(np.repeat(a_key >> 32, repeats), of_group)).tolist()
        pairs, times, n_groups, good = pairs.tobytes(), times.tobytes(), n_groups.tolist(), good.tolist()
        return [
            Unit(len(ids[0][k]), len(ids[1][k]), n_groups[k], "".join(texts[2 * places[k] : 2 * places[k + 1] - 1]), pairs[at[k] : at[k + 1]], times[at[k] : at[k + 1]])
            if good[k] else None for k in range(len(units))]

    def find(self, units: list[str]) -> list[Unit | None]:
        """``align``, for units that aren't known yet. A mark after a letter is a unit of its own."""
        new = [u for u in units if u not in self.units]
        marked = [u for u in new if u[-1] in self.single and u[-2:-1].isalpha()]
        stems = list({*new}.difference(marked).union(u[:-1] for u in marked).difference(self.units))
        for at in range(0, len(stems), 10_000):
            self.units |= zip(stems[at : at + 10_000], self.align(stems[at : at + 10_000]))
        for u in marked:
            stem, mark = self.units[u[:-1]], self.single[u[-1]]
            self.units[u] = stem and Unit(stem.n_a + 1, stem.n_b + 1, stem.n_groups + 1, f"{stem.text};{mark.text}", stem.pairs + mark.pairs, stem.times + mark.times)
        found = [self.units[u] for u in units]
        if len(self.units) > MOST_UNITS:
            self.units = self.single | dict(islice(self.units.items(), len(self.units) - MOST_UNITS // 2, None)) | dict(zip(units, found))
        for u in {*new, *stems}:
            if len(u) > 100:
                self.units.pop(u, None)
        return found


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


ROW = pa.struct([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links", "pairs")], ("groups_sha256", pa.string())])
BLOCK = pa.schema([("block", pa.int64()), ("rows", pa.list_(ROW)), ("pair", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64())), ("links", pa.binary())])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums from each start to the next; the last of ``starts`` is the end."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def _block(aligner: Aligner, number: int, ids: list, texts: list[list[str]]) -> pa.RecordBatch:
    """One row with all that is known of some texts, given in units."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)  # no reference to itself: it must go without the collector
    starts = np.cumsum([0] + [len(t) for t in texts])
    unit = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, starts[-1])
    known = aligner.find(list(numbers))
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    bad = np.bincount(doc, np.array([k is None for k in known], bool)[unit], len(texts)) > 0
    known = [k or NOTHING for k in known]
    figures = [np.where(bad, 0, _sums(np.array([k[i] for k in known], np.int64)[unit], starts)) for i in range(3)]
    names, listed = [k.text for k in known], unit.tolist()
    digests = ["" if bad[i] or at == to else hashlib.sha256(";".join(map(names.__getitem__, listed[at:to])).encode()).hexdigest()
               for i, (at, to) in enumerate(zip(starts.tolist(), starts[1:].tolist()))]

    # from units of each text to its pairs, both counted once with their times
    sizes = np.array([len(k.pairs) // 8 for k in known], np.int64)
    first = np.cumsum(sizes) - sizes
    pairs, pair = np.unique(np.frombuffer(b"".join([k.pairs for k in known]), np.int64), return_inverse=True)
    times = np.frombuffer(b"".join([k.times for k in known]), np.int64)
    good = ~bad[doc]
    each, n = np.unique(doc[good] * max(1, len(known)) + unit[good], return_counts=True)
    of, unit = each // max(1, len(known)), each % max(1, len(known))
    repeats = sizes[unit]
    at = np.arange(repeats.sum()) + np.repeat(first[unit] - (np.cumsum(repeats) - repeats), repeats)
    keys, times = np.repeat(of, repeats) * max(1, len(pairs)) + pair[at], times[at] * np.repeat(n, repeats)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    times, keys = _sums(times[order], np.append(new, len(keys))), keys[new]
    of, pair = keys // max(1, len(pairs)), keys % max(1, len(pairs))
    per_doc = np.bincount(of, minlength=len(texts))
    n_links = _sums(times, np.concatenate([[0], np.cumsum(per_doc)]))
    rows = pa.StructArray.from_arrays([pa.array(c, k.type) for c, k in zip([ids, *figures, n_links, per_doc, digests], ROW)], fields=list(ROW))
    steps = np.diff(pair, prepend=0)  # small numbers take little room
    data = pa.compress(np.concatenate([steps, times]).astype("<i8"), codec="zstd", asbytes=True)
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in (rows, pairs, np.bincount(pair, minlength=len(pairs)))]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists, pa.array([data], pa.binary())], schema=BLOCK)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of blocks whose pairs' corpus-wide counts, in order of the block's pairs, are in ``known``."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows, known = batch["rows"][i].values, batch["known"][i].values
            per_doc = rows.field("pairs").to_numpy()
            links = np.frombuffer(pa.decompress(batch["links"][i].as_py(), 16 * int(per_doc.sum()), codec="zstd"), "<i8")
            pair, times = np.cumsum(links[: len(links) // 2]), links[len(links) // 2 :]
            count, best = ((known.field(f).to_numpy(zero_copy_only=False) if known is not None else np.zeros(0, np.int64)) for f in ("count", "best"))
            starts = np.concatenate([[0], np.cumsum(per_doc)])
            sums = [_sums(times * x.astype(np.int64)[pair], starts) for x in (best, count)]
            fields = {n: rows.field(n) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
            yield pa.RecordBatch.from_pydict(fields | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]), "groups_sha256": rows.field("groups_sha256")})


def _read(definition_file: str, model_file: str) -> tuple[str, bytes]:
    with open(definition_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        return a.read(), b.read()


def aligned_groups(docs: DataFrame, definition_file: str, model_file: str) -> DataFrame:
    """``doc_id, groups`` (``a`` and ``b``, arrays of ids) of every row's whole text.

    ``definition_file`` is for the tokenizers library, ``model_file`` for
    sentencepiece; see ``Aligner``. Special strings in a text are plain text. Null
    and empty texts have no groups, nor have texts that the tokens' bytes don't
    add up to.
    """
    files = docs.sparkSession.sparkContext.broadcast(_read(definition_file, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"].to_pylist()):
                found = aligner.find(aligner.cut.findall(" " + text)) if text else [None]
                groups = [] if None in found else [dict(zip("ab", (map(int, ids.split(",")) for ids in g.split("|")))) for u in found for g in u.text.split(";")]
                groups = [{k: list(v) for k, v in g.items()} for g in groups]
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()], pa.int64()), pa.array([groups], kind)], ["doc_id", "groups"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def link_counts(docs: DataFrame, definition_file: str, model_file: str) -> DataFrame:
    """How well two tokenizers' tokens match in every row's text, judged by the whole corpus.

    Tokens in the same group (see ``aligned_groups``) are linked. A pair of ids
    counts once for every row in which it is linked. Returns ``doc_id``, the
    numbers of tokens, groups and links, ``n_best`` (links whose pair has the
    highest count of all pairs with that id of A), ``count_sum`` (over links) and
    ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2``. Rows without
    groups have zeros and an empty digest. Repeated rows count as texts of their
    own.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(_read(definition_file, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(*files.value), TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0
        gc.disable()  # nothing here has cycles; the collector would walk through all known units again and again
        try:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    text = text.as_py()
                    ids.append(doc_id)
                    texts.append(aligner.cut.findall(" " + text) if text else [])
                    held += len(texts[-1])
                    if held > BLOCK_UNITS:
                        yield _block(aligner, number, ids, texts)
                        ids, texts, held, number = [], [], 0, number + 1
            if ids:
                yield _block(aligner, number, ids, texts)
        finally:
            gc.enable()

    folder = fresh_folder(spark, "alignment")
    kinds = "block long, rows array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, pairs: long, groups_sha256: string>>, pair array<long>, docs array<long>, links binary"
    docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, kinds).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pair", "docs")).alias("i", "x")).select("block", "i", "x.pair", "x.docs")
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = pairs.join(counts, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("i", "count", "best"))).alias("known"))
    return blocks.select("block", "rows", "links").join(known, "block", "left").select("rows", "links", "known").mapInArrow(
        _counted, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
