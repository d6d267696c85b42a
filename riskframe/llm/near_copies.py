"""Near copies of texts: one-permutation min-hashing, banded buckets, star-shaped candidates.

Texts are compared by their sets of word shingles. A set is sketched by one
hash function whose range is cut into bins, with the smallest hash of each bin
kept; empty bins borrow from a filled one that depends on the bin alone, so
equal sets borrow alike. Texts that agree on a whole band of bins share a
bucket. A bucket proposes links from a few of its texts to the others. Links
between the groups so found come from a join on rare shingles. Every proposed
link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.sources.workspace import ensure_checkpoint_dir

#: With 32 bands of 4 bins, two sets at a similarity of 0.75 miss each other 5 times in a million.
BANDS, BAND_BINS = 32, 4
BINS = BANDS * BAND_BINS
#: 16 bins leave 4 bits each in one number.
MARK_SHIFTS = np.arange(0, 64, 4, dtype=np.uint64)
#: A worker's dictionary of word hashes starts anew at this many entries.
MOST_WORDS = 100_000
#: Arrays of shingles are handed on once they hold so many bytes.
BATCH_BYTES = 8 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling (two rounds of xor-shift and odd multiplication)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Where an empty bin looks for a filled one, try after try.
TRIES = 4 * BINS
LENDERS = (_mixed(np.arange(TRIES * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(TRIES, BINS)


#: Odd, so that the hashes of words in another order add up to another sum.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _Words()


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    A-Z count as a-z; words end at ASCII white space. A text with fewer words
    is one shingle; a text without words has none.
    """
    if len(_WORDS) > MOST_WORDS:
        _WORDS.clear()
    words = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes, both concern ASCII only
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashes
    n = max(1, len(words) - width + 1)
    total = np.full(n, min(len(words), width), np.uint64)
    for i in range(min(len(words), width)):
        total = total * FACTOR + hashes[i : i + n]
    return np.unique(_mixed(total))


def sketch(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash of each bin, empty bins filled from others: one key per band, and the last 4 bits of each."""
    bins, first = np.unique(hashes >> np.uint64(64 - BINS.bit_length() + 1), return_index=True)
    least = np.zeros(BINS, np.uint64)
    least[bins.astype(np.int64)] = hashes[first]
    filled = np.zeros(BINS, bool)
    filled[bins.astype(np.int64)] = True
    source, empty = np.arange(BINS), np.flatnonzero(~filled)
    for lenders in LENDERS:
        if not len(empty):
            break
        source[empty] = lenders[empty]
        empty = empty[~filled[source[empty]]]
    source[empty] = int(bins[0])
    least = least[source]
    marks = np.bitwise_or.reduce((least & np.uint64(15)).reshape(-1, 16) << MARK_SHIFTS, axis=1)
    parts = least.reshape(BANDS, BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_BINS):
        keys = _mixed(keys + parts[:, i])
    return keys.view(np.int64), marks.view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands, marks``; without words, the last three are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, sketches = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py() or "", width)
                counts.append(len(found))
                names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(sketch(found) if len(found) else (None, None))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                 *[pa.array([found[i] for found in sketches], pa.list_(pa.int64())) for i in range(2)]],
                ["doc_id", "n_shingles", "set_id", "bands", "marks"],
            )
        _WORDS.clear()  # the worker lives on, for other stages

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>, marks array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``node, hashes, coarse`` of every text; ``coarse`` has the distinct last 16 bits of the hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            coarse = [np.unique((s & 0xFFFF).astype(np.uint16)).view(np.int16) for s in sets]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64())), pa.array(coarse, pa.list_(pa.int16()))], ["node", "hashes", "coarse"])

        for batch in batches:
            ids, sets, held = [], [], 0
            for node, text in zip(batch["node"], batch["text"]):
                ids.append(node.as_py())
                sets.append(shingles(text.as_py() or "", width).view(np.int64))
                held += sets[-1].nbytes
                if held > BATCH_BYTES:
                    yield out()
                    ids, sets, held = [], [], 0
            if ids:
                yield out()
        _WORDS.clear()

    return docs.mapInArrow(run, "node long, hashes array<long>, coarse array<short>")


MEMBER = ("node", "size", "marks", "group", "group_size")


def _comparable(members: DataFrame, percent: int) -> DataFrame:
    """Drops members that are in the group of their ``hub`` already, or can't be similar to it by size or sketch.

    Similar texts agree in each bin with a chance of ``percent``, and in one of
    16 other bins because their 4 bits happen to be equal. They may fall short of
    that by five standard deviations, which one pair in millions exceeds.
    """
    share = percent / 100 + (1 - percent / 100) / 16
    fewest = BINS * share - 5 * (BINS * share * (1 - share)) ** 0.5
    differing = sum(F.bit_count(_any_bit(F.col("marks")[i].bitwiseXOR(F.col("hub.marks")[i]))) for i in range(BINS // 16))
    likely = members.where("group <> hub.group").where(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
    return likely.where(differing <= BINS - fewest)


def _any_bit(x: Column) -> Column:
    """One bit for every 4 bits of ``x`` that are not all 0."""
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
    return x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))


def _few_each(members: DataFrame, percent: int, hubs: int, seed: int) -> DataFrame:
    """Pairs of each text with up to ``hubs`` others, so chosen that texts which share buckets tend to get the same."""
    ranks = [F.xxhash64(F.lit(seed + i), "node") for i in range(hubs)]
    stars = members.groupBy("bucket").agg(*[F.min_by(F.struct(*MEMBER), rank).alias(f"hub{i}") for i, rank in enumerate(ranks)])
    found = members.join(stars, "bucket").select("bucket", *MEMBER, F.posexplode(F.array(*[f"hub{i}" for i in range(hubs)])).alias("i", "hub"))
    found = _comparable(found, percent).select("node", "i", F.struct("hub.node").alias("hub"))
    return _pairs(found.groupBy("node", "i").agg(F.min_by("hub", F.xxhash64(F.col("i") + seed, "hub.node")).alias("hub"))).distinct()


def _all_buckets(members: DataFrame, percent: int, hubs: int) -> DataFrame:
    """Pairs of each text with up to ``hubs`` hubs of larger groups in every bucket it is in.

    The members of a large group need not look for each text outside it too.
    """
    chosen = F.array(*[F.min_by(F.struct(*MEMBER), F.xxhash64("node", "bucket", F.lit(i))) for i in range(hubs)])
    stars = members.groupBy("bucket").agg(F.array_distinct(chosen).alias("hubs"))
    found = members.join(stars, "bucket").withColumn("hub", F.explode("hubs"))
    return _pairs(_comparable(found, percent).where("struct(group_size, group) < struct(hub.group_size, hub.group)")).distinct()


def _between_groups(members: DataFrame, percent: int, sets: DataFrame) -> DataFrame:
    """Every pair that can be similar, of texts in different groups that both share buckets with other groups.

    With all sets in one order, a shingle that two texts share first leaves them
    at most what follows it to share. So similar texts meet in a shingle near the
    start of both. Shingles within one group come first, as they can't lead to
    another, then rare ones: texts that share only a template hardly ever meet.
    """

    def several(found: DataFrame, key: str) -> DataFrame:
        return found.groupBy(key).agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select(key, "n")

    texts = members.join(several(members, "bucket"), "bucket", "left_semi").select("node", "group").distinct()
    held = sets.join(texts, "node").select("node", "size", "group", F.explode("hashes").alias("shingle")).checkpoint()
    texts = held.join(several(held, "shingle"), "shingle").groupBy("node", "size", "group").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    texts = texts.withColumn("before", F.col("size") - F.size("shared"))
    early = F.floor(F.col("size") * (100 - percent) / 100) + 1 - F.col("before")
    first = F.posexplode(F.slice("shared", 1, F.greatest(early, F.lit(0)).cast("int"))).alias("i", "first")
    texts = texts.select("node", "size", "group", "before", first)
    texts = texts.select("first.shingle", F.struct("node", "size", "group", (F.col("size") - F.col("before") - F.col("i")).alias("left")).alias("text")).checkpoint()
    # the smaller text of a pair has the shingle even nearer to its start
    smaller = texts.where(100 * F.col("text.left") >= percent * (2 * F.col("text.size") - F.col("text.left"))).withColumnRenamed("text", "hub")
    found = smaller.join(texts.select("shingle", "text.*"), "shingle").where("group <> hub.group AND struct(hub.size, hub.node) < struct(size, node)")
    shared = F.least("left", "hub.left")
    return _pairs(found.where(100 * shared >= percent * (F.col("size") + F.col("hub.size") - shared))).distinct()


def _pairs(stars: DataFrame) -> DataFrame:
    return stars.select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough.

    A quarter of the bytes rules out most others first: sets share at most as
    many hashes as their coarse forms do, plus those that fell together there.
    """

    def joined(pairs: DataFrame, form: str) -> DataFrame:
        side = [sets.select(F.col("node").alias(n), F.struct(F.col(form).alias("set"), "size").alias(f"of_{n}")) for n in "ab"]
        return pairs.join(side[0], "a").join(side[1], "b")

    def similar(shared: Column) -> Column:
        return 100 * shared >= percent * (F.col("of_a.size") + F.col("of_b.size") - shared)

    common = F.size(F.array_intersect("of_a.set", "of_b.set"))
    merged = F.least(*[F.col(f"of_{n}.size") - F.size(f"of_{n}.set") for n in "ab"])
    likely = joined(pairs, "coarse").where(similar(F.least("of_a.size", "of_b.size", common + merged))).select("a", "b")
    return joined(likely, "hashes").where(similar(common)).select("a", "b").checkpoint()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two texts are linked when 100 * |A and B| >= ``percent`` * |A or B| over
    their shingle sets. ``component_id`` is the smallest doc_id that links can
    reach, itself included; one doc_id of each group has ``kept``. Texts that
    are null or without words have size 0 and no links. Rows without a doc_id
    are kept and link with nothing. Where a doc_id has several rows, each row's
    text is compared.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _sketches(docs, width).checkpoint()
    # texts with equal sets are one node, named after its smallest doc_id
    nodes = rows.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    nodes = nodes.checkpoint()
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    # most buckets hold one text, so sketches join only what is left
    members = members.join(buckets, "bucket").join(nodes.select("node", "size", "marks"), "node").checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = _sets(texts.join(members.select("node").distinct(), "node", "left_semi"), width)
    sets = sets.join(nodes.select("node", "size"), "node").where(F.size("hashes") == F.col("size")).dropDuplicates(["node"]).checkpoint()

    # A few hubs for each text link most groups. Texts can resemble each other
    # without resembling a hub, so those in buckets that still span several groups
    # are then compared by their rarest shingles, without a bound on pairs.
    groups = None
    for propose in (partial(_few_each, hubs=8, seed=0), partial(_all_buckets, hubs=8), partial(_between_groups, sets=sets)):
        found = members.withColumns({"group": F.col("node"), "group_size": F.lit(1).cast("long")})
        if groups is not None:
            sizes = groups.groupBy("component_id").agg(F.count("*").alias("group_size"))
            known = groups.join(sizes, "component_id").select("node", F.col("component_id").alias("group"), "group_size")
            found = members.join(known, "node", "left").withColumns({
                "group": F.coalesce("group", "node"), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))})
        links = _confirmed(propose(found, percent), sets, percent)
        if groups is not None:  # these stand for all earlier links
            links = links.union(groups.select("node", "component_id"))
        groups = connected_components(links)

    named = rows.select("doc_id", "set_id").where("doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    named = named.join(groups, "node", "left").select("set_id", F.coalesce("component_id", "node").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
