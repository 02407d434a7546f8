"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

Every document gets a parity sketch: its n-grams are dealt over some segments
and each n-gram's 64-bit pattern is XOR-ed into its segment's word. An n-gram
that only one of two documents has changes at most one word, so the number of
differing words is a lower bound of the sets' symmetric difference. Two
documents that are similar enough differ in at most D n-grams, where D follows
from their size, and with more than D segments some words are equal. So
documents of one size band are joined on (segment, word). A very common line
makes many unlike short documents agree in a word, and in a large corpus chance
does, so only sets that also share one of their rarest n-grams are compared,
exactly, on the n-grams themselves.

Empty words are left out of the join where a document has more than D others:
one of these must then be equal too. The few documents with D or fewer join on
their empty words as well, so no link is lost, unless two 64-bit hashes collide.
There are a few more segments than needed, which keeps such documents rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textarrays import distinct, mix, text_runs
from tidemark.operators.components import connected_components
from tidemark.streaming.locations import fresh_location, remove_written
from tidemark.workers import drop_old_shuffles, returning_memory, ship_package

# Size bands: each is this much wider than the one before.
BAND_RATIO = 1.35
_EDGES = BAND_RATIO ** np.arange(0, 120)

# Limits of one block of documents that are compared with each other at once.
BLOCK_DOCUMENTS = 512
BLOCK_NGRAMS = 1_000_000
# About so many documents of a large group are compared with every other one first.
SHOWN_TO_ALL = 16

# Join keys that a task hands over at once.
BATCH_KEYS = 500_000

# Sets that share a rare n-gram are compared pair by pair up to this many, in blocks above.
PAIRED_SETS = 50
# Words of the parity bitmap that sorts out most unlike pairs, for sets of under 1000 n-grams;
# four times as many for each four times larger sets.
BITMAP_WORDS = 16

# N-grams of candidates are counted in this many buckets, whatever their number
# (12 MB at most). The counts only decide which n-grams are looked at first: a
# shared bucket makes candidate groups larger and loses nothing.
COUNT_BUCKETS = 1 << 20


def ngram_sets(column, ngram: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text of a column.

    A text with fewer than ``ngram`` words has its whole word sequence as its
    one n-gram; a text without words has none.
    """
    for run in text_runs(column):
        words = run.word_hashes(lower=True)
        at = run.word_bounds
        for k in range(len(run)):
            own = words[at[k] : at[k + 1]]
            size = min(ngram, len(own))
            if not size:
                yield own
                continue
            grams = mix(own[: len(own) - size + 1] + np.uint64(size))
            for i in range(1, size):
                grams = mix(grams + own[i : len(own) - size + 1 + i])
            yield distinct(grams)


def _sketch_keys(grams: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Join keys of one document, from its sketch words in each of its size bands.

    A document with more non-empty words than can differ from a similar one's
    shares one of them; only others need the empty words.
    """
    n = len(grams)
    band = int(np.searchsorted(_EDGES, n, side="right")) - 1
    bands = [band]
    # Documents this much smaller may still be similar enough: meet them in their band.
    if band > 0 and float(similarity) * n < _EDGES[band]:
        bands.append(band - 1)
    keys = []
    for b in bands:
        apart = float(1 / similarity - 1)
        most = int(apart * _EDGES[b + 1] + 1e-6)
        segments = most + most // 16 + 4
        words = np.zeros(segments, dtype=np.uint64)
        at = (grams % np.uint64(segments)).astype(np.int64)
        np.bitwise_xor.at(words, at, mix(grams))
        used = np.flatnonzero(words)
        if len(used) <= min(most, int(apart * n + 1e-6)):
            used = np.arange(segments)
        keys.append(mix(words[used] + mix(np.uint64(b * 2**40) + used.astype(np.uint64))))
    return np.concatenate(keys)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _digest(grams: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit hashes of an n-gram set."""
    return int(np.bitwise_xor.reduce(grams)), int(np.sum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))


def _digester(ngram: int):
    """Size and digests of each text's n-gram set."""

    def digest(batches):
        for batch in batches:
            found = [(len(grams), *_digest(grams)) for grams in ngram_sets(batch.column(1), ngram)]
            sizes, first, second = (np.array(column, np.uint64).view(np.int64) for column in zip(*found)) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.int64()) for column in (sizes, first, second))],
                names=["id", "n_ngrams", "set_a", "set_b"],
            )

    return digest


def _spanning(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Positions of enough links to connect what all connect: one for each node but a group's first."""
    root = list(range(nodes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    new = []
    for k, (i, j) in enumerate(zip(left.tolist(), right.tolist())):
        x, y = top(i), top(j)
        if x != y:
            root[y] = x
            new.append(k)
    return np.array(new, np.int64)


def _connecting(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leave out keys that connect nothing new.

    Every key stays with its first owner. A later owner keeps one only if it is
    not yet connected with the first, so near copies add a row or two each and
    not all their keys.
    """
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    heads = owners[first][np.cumsum(first) - 1]
    later = np.flatnonzero(heads != owners)
    ids, at = np.unique(np.concatenate((heads[later], owners[later])), return_inverse=True)
    links, place = np.unique(at[: len(later)] * len(ids) + at[len(later) :], return_index=True)
    new = _spanning(len(ids), *np.divmod(links, max(1, len(ids))))
    kept = np.concatenate((np.flatnonzero(first), later[place[new]]))
    return keys[kept], owners[kept]


def _sketcher(ngram: int, similarity: Fraction):
    """Join keys of each text's n-gram set, as many as connect all sets that share one."""

    def rows(keys: list[np.ndarray], sets: list[int]) -> pa.RecordBatch:
        owners = np.repeat(np.array(sets, np.uint64), [len(k) for k in keys])
        flat, owners = _connecting(np.concatenate(keys) if keys else np.zeros(0, np.uint64), owners)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (flat, owners)], names=["key", "set_a"])

    def sketch(batches):
        seen: set[int] = set()  # sets this task has already sent keys for
        for batch in batches:
            keys, sets, held = [], [], 0
            for grams in ngram_sets(batch.column(0), ngram):
                own = _digest(grams)[0]
                if not len(grams) or own in seen:
                    continue
                if len(seen) > 500_000:
                    seen.clear()
                seen.add(own)
                keys.append(_sketch_keys(grams, similarity))
                sets.append(own)
                held += len(keys[-1])
                if held > BATCH_KEYS:
                    yield rows(keys, sets)
                    keys, sets, held = [], [], 0
            yield rows(keys, sets)

    return sketch


def _stars(batches):
    """Rows sorted by ``key, set_a``: link each set to the first one with the same key."""
    key = first = None
    for batch in batches:
        keys, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(keys):
            continue
        start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        heads = np.repeat(sets[start], np.diff(np.append(start, len(keys))))
        if keys[0] == key:  # the key goes on from the last batch
            heads[: start[1] if len(start) > 1 else len(keys)] = first
        key, first = keys[-1], heads[-1]
        linked = heads != sets
        yield pa.RecordBatch.from_arrays([pa.array(heads[linked]), pa.array(sets[linked])], names=["a", "b"])


def similar_pairs(sets: list[np.ndarray], similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets whose Jaccard similarity is at least ``similarity``."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    start = np.concatenate(([True], flat[1:] != flat[:-1]))
    column = np.cumsum(start) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    if len(column):
        column = np.cumsum(np.concatenate(([True], column[1:] != column[:-1]))) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[i:j], column[i:j] - low] = 1
        common += (has @ has.T).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    found = np.triu(common * similarity.denominator >= union * similarity.numerator, 1)
    return np.nonzero(found)


def _comparer(similarity: Fraction):
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        grams = table.column("ngrams").combine_chunks()
        flat, offsets = grams.values.to_numpy(), grams.offsets.to_numpy()
        sets = [flat[offsets[i] : offsets[i + 1]] for i in range(len(ids))]
        left, right = similar_pairs(sets, similarity) if len(ids) > 1 else (np.zeros(0, np.int64),) * 2
        new = _spanning(len(ids), left, right)
        return pa.table({"a": pa.array(ids[left[new]], pa.int64()), "b": pa.array(ids[right[new]], pa.int64())})

    return compare


def _tally(batches):
    """How many n-grams of this task's sets fall into each bucket."""
    counts = np.zeros(COUNT_BUCKETS, dtype=np.int64)
    for batch in batches:
        grams = batch.column(0).flatten().to_numpy().view(np.uint64)
        np.add.at(counts, (grams % np.uint64(COUNT_BUCKETS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def _rarest(counts: np.ndarray, similarity: Fraction):
    """Join keys from the rarest n-grams of each set.

    In any fixed order of all n-grams, two sets of which one shares k with the
    other both have a common one among their first n - k + 1.
    """

    def keys(batches):
        for batch in batches:
            grams = batch.column("ngrams")
            flat, ends = grams.values.to_numpy().view(np.uint64), grams.offsets.to_numpy()
            crowds = mix(batch.column("crowd").to_numpy().view(np.uint64))
            found = []
            for i, crowd in enumerate(crowds):
                own = flat[ends[i] : ends[i + 1]]
                first = len(own) - math.ceil(similarity * len(own)) + 1
                order = np.lexsort((own, counts[(own % np.uint64(COUNT_BUCKETS)).astype(np.int64)]))
                found.append(mix(own[order[:first]] + crowd))
            ids = np.repeat(batch.column("id").to_numpy(), [len(k) for k in found])
            flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(ids)], names=["key", "id"])

    return keys


def _linked_by_key(keys: DataFrame) -> DataFrame:
    """Groups of the nodes (second column) that share keys (first column), directly or through others."""
    key, node = keys.columns
    stars = keys.repartition(key).sortWithinPartitions(key, node).mapInArrow(returning_memory(_stars), "a long, b long")
    return connected_components(stars)


def _bitmap(grams: np.ndarray) -> np.ndarray:
    """A bit for each residue class of n-grams, set if the class has an odd number of them."""
    bits = 64 * BITMAP_WORDS
    while len(grams) * BITMAP_WORDS * 64 >= 1000 * bits:
        bits *= 4
    odd = np.bincount((mix(grams) % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _set_maker(ngram: int):
    def make(batches):
        for batch in batches:
            sets = list(ngram_sets(batch.column("text"), ngram))
            first = np.array([_digest(s)[0] for s in sets], np.uint64).view(np.int64)
            table = batch.drop_columns(["text"]).append_column("ngrams", _lists(sets))
            table = table.append_column("bitmap", _lists([_bitmap(s) for s in sets]))
            # An id may occur with several texts: keep the one that was meant.
            yield table.filter(pa.array(first == batch.column("set_a").to_numpy()))

    return make


def _similar_of(pairs: DataFrame, sets: DataFrame, similarity: Fraction, one_each: bool = False) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets (``id, ngrams, bitmap``) are similar.

    An n-gram that only one of two sets has changes one bit of the bitmap at
    most. Only pairs of similar size whose bitmaps differ in few enough bits, or
    have different lengths, bring their n-grams together. With ``one_each``
    only the first such pair of each ``b`` is compared.
    """
    p, q = similarity.numerator, similarity.denominator

    def sides(*columns: str) -> list[DataFrame]:
        return [sets.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns], F.size("ngrams").alias(f"n_{x}")) for x in "ab"]

    a, b = sides("bitmap")
    bits = F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    differing = F.when(F.size("bitmap_a") == F.size("bitmap_b"), differing).otherwise(0)
    sized = F.least("n_a", "n_b").cast("long") * q >= F.greatest("n_a", "n_b").cast("long") * p
    total = F.col("n_a").cast("long") + F.col("n_b")
    likely = pairs.join(a, "a").join(b, "b").where(sized & (differing * (p + q) <= total * (q - p)))
    likely = likely.groupBy("b").agg(F.min("a").alias("a")) if one_each else likely.select("a", "b").distinct()
    a, b = sides("ngrams")
    common = F.size(F.array_intersect("ngrams_a", "ngrams_b"))
    likely = likely.checkpoint()
    drop_old_shuffles(sets.sparkSession)
    found = likely.join(a, "a").join(b, "b").where(common * (p + q) >= total * p)
    found = found.select("a", "b").checkpoint()
    drop_old_shuffles(sets.sparkSession)
    return found


def _links_by_key(rare: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Links ``a, b`` that connect all similar sets that share a key (``key, id``).

    Each set is first compared with the first one of each of its keys. This
    connects most near copies, and what is connected needs no further look.
    Then the other pairs that share a key are compared: one by one for most
    keys, in blocks for sets that are linked by keys that many have.
    """
    stars = rare.repartition("key").sortWithinPartitions("key", "id").mapInArrow(returning_memory(_stars), "a long, b long")
    near = _similar_of(stars.distinct(), sets, similarity, one_each=True)
    found = connected_components(near).withColumnRenamed("node", "id")
    grouped = rare.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    apart = grouped.join(mixed.where("low <> high").select("key", "n"), "key").checkpoint()

    few = apart.where(F.col("n") <= PAIRED_SETS)
    a = few.select("key", F.col("id").alias("a"), F.col("group").alias("group_a"))
    b = few.select("key", F.col("id").alias("b"), F.col("group").alias("group_b"))
    pairs = a.join(b, "key").where("a < b AND group_a <> group_b").select("a", "b").distinct()
    links = near.union(_similar_of(pairs, sets, similarity))

    many = apart.where(F.col("n") > PAIRED_SETS)
    if many.isEmpty():
        return links
    crowds = _linked_by_key(many.select("key", "id")).select(F.col("node").alias("id"), F.col("component").alias("crowd"))
    return links.union(_similar_links(sets.select("id", "ngrams"), crowds, similarity))


def _blocks(documents, ngrams):
    """Number of blocks for so many documents with so many n-grams in all."""
    return F.greatest(F.ceil(documents / BLOCK_DOCUMENTS), F.ceil(ngrams / BLOCK_NGRAMS)).cast("int")


def _similar_links(sets: DataFrame, crowds: DataFrame, similarity: Fraction) -> DataFrame:
    """Links ``a, b`` that connect all sets (``id, ngrams``) with a similar one in their crowd (``id, crowd``).

    First every set is compared with those of its own block and with a few
    sets that all blocks of the crowd see. This connects nearly all of a large
    group of near copies, whose pairs then need no look. Only the sets outside
    a crowd's largest group so far are compared with all others.
    """
    sized = sets.select("id", F.size("ngrams").alias("n"))
    totals = crowds.join(sized, "id").groupBy("crowd").agg(
        F.count("*").alias("size"), _blocks(F.count("*"), F.sum("n")).alias("blocks")
    )
    dealt = crowds.join(totals, "crowd").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.checkpoint()
    shown = F.pmod(F.xxhash64("id", F.lit(1)), "size") < SHOWN_TO_ALL
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    compare = _comparer(similarity)
    near = (
        sets.join(dealt.select("id", "crowd", F.when(shown, everywhere).otherwise(F.array("block")).alias("at")), "id")
        .select("id", "ngrams", "crowd", F.explode("at").alias("block"))
        .groupBy("crowd", "block")
        .applyInArrow(compare, "a long, b long")
        .checkpoint()
    )
    drop_old_shuffles(sets.sparkSession)

    found = connected_components(near).withColumnRenamed("node", "id")
    large = dealt.where("blocks > 1").join(found, "id", "left").withColumn("group", F.coalesce("component", "id"))
    core = large.groupBy("crowd", "group").count().groupBy("crowd").agg(F.max_by("group", "count").alias("core"))
    large = large.join(core, "crowd").withColumn("rest", F.col("group") != F.col("core"))
    rests = large.where("rest").join(sized, "id").groupBy("crowd").agg(
        _blocks(F.count("*"), F.sum("n")).alias("rest_blocks")
    )
    own = F.pmod(F.xxhash64("id"), "rest_blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("rest_blocks") - 1)
    # Pairs of blocks: one of the rest with one of all, or two of the rest (numbered after all).
    pairs = F.when(
        F.col("rest"),
        F.concat(
            F.transform(everywhere, lambda j: F.struct(own.alias("i"), j.alias("j"))),
            F.transform(
                others, lambda j: F.struct(F.least(own, j).alias("i"), (F.col("blocks") + F.greatest(own, j)).alias("j"))
            ),
        ),
    ).otherwise(F.transform(others, lambda i: F.struct(i.alias("i"), F.col("block").alias("j"))))
    far = (
        sets.join(large.join(rests, "crowd").select("id", "crowd", pairs.alias("pairs")), "id")
        .select("id", "ngrams", "crowd", F.explode("pairs").alias("pair"))
        .groupBy("crowd", "pair")
        .applyInArrow(compare, "a long, b long")
    )
    return near.union(far)


def ngram_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents that are linked by word n-gram similarity, directly or through others.

    Words are lower-cased (A-Z only). Returns one row per input row:
    ``id_col``, ``n_ngrams`` (distinct n-grams) and ``component_id``, the
    smallest id in the group, itself for a document without a near copy. Null
    texts and texts without words have no n-grams and link with nothing;
    equal texts always link. Rows may repeat. Other columns are ignored.

    Equal n-gram sets are collapsed first. Of the rest, only those that share
    a sketch word and a rare n-gram with another are compared, in blocks of bounded size; a task
    returns just enough links to connect what it found connected, so large
    groups of near copies never turn into lists of all their pairs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    share = Fraction(str(similarity))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    place = fresh_location(spark, "ngram-digests")
    source.mapInArrow(
        returning_memory(_digester(ngram)), "id long, n_ngrams long, set_a long, set_b long"
    ).write.parquet(place)
    digests = spark.read.parquet(place)

    # The join keys take as much room as the texts, so they are made on their way into the join and not stored.
    crowds = _linked_by_key(
        source.select("text").mapInArrow(returning_memory(_sketcher(ngram, share)), "key long, set_a long")
    )
    drop_old_shuffles(spark)
    sets = (
        digests.where("n_ngrams > 0")
        .groupBy("set_a", "set_b", "n_ngrams")
        .agg(F.min("id").alias("first_id"))
    )
    members = crowds.join(sets, crowds.node == sets.set_a).select(
        F.col("first_id").alias("id"), "set_a", F.col("component").alias("crowd")
    )
    place = fresh_location(spark, "ngram-candidates")
    source.join(members, "id").select("id", "set_a", "crowd", "text").mapInArrow(
        returning_memory(_set_maker(ngram)), "id long, set_a long, crowd long, ngrams array<long>, bitmap array<long>"
    ).write.parquet(place)
    candidates = spark.read.parquet(place)
    drop_old_shuffles(spark)

    tally = candidates.select("ngrams").mapInArrow(returning_memory(_tally), "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    bucket, n = (column.to_numpy() for column in tally.toArrow().columns)
    del tally  # it holds on to its shuffle
    counts = np.zeros(COUNT_BUCKETS, dtype=np.int64)
    counts[bucket] = n
    rare = candidates.select("id", "crowd", "ngrams").mapInArrow(returning_memory(_rarest(counts, share)), "key long, id long")
    groups = connected_components(_links_by_key(rare.checkpoint(), candidates.select("id", "ngrams", "bitmap"), share))
    remove_written(spark, place)
    drop_old_shuffles(spark)
    named = sets.join(groups, sets.first_id == groups.node, "left").select(
        "set_a", "set_b", "n_ngrams", F.coalesce("component", "first_id").alias("group")
    )
    return digests.join(
        named, ["set_a", "set_b", "n_ngrams"], "left"
    ).select(F.col("id").alias(id_col), "n_ngrams", F.coalesce("group", "id").alias("component_id"))
