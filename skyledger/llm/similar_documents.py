"""Find documents that share most of their word n-grams, exactly.

A document is the set of hashes of its n-grams.  Documents with equal sets are
one node from the start.  Then, in this order:

1. Most documents have too many n-grams that occur nowhere else to resemble
   any other.  Counting a fixed slice of all n-grams is enough to set them aside.
2. The universe of n-grams is cut into segments, their number given by the size
   band of the document.  Two similar sets differ in so few places that some
   segment must hold equal subsets, or subsets that differ by one element, of
   which the one-deletion neighbourhoods meet.  How many segments are indexed in
   which way is decided by the expected cost of each band.
3. Under the smallest few keys of each document, all are compared with one of them;
   most of a group of near copies becomes connected that way.  From then on only
   keys that more than one group has matter, and documents under these are
   compared with one of them too.  Last come the pairs that are still in different
   groups and whose sizes, and what they share with the centre of a large group, allow a link.  Every comparison counts the common
   n-grams exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.words import free_memory, mix, slices, word_hashes
from skyledger.operators.graph import connected_components
from skyledger.session import bound_batches, new_work_dir

BROADCAST_ROWS = 2_000_000  # ids that may go to every task
CROWD = 8  # sets under one key that are compared without a look at their centre; only speed depends on it
FIRST_KEYS = 8  # keys of each document and scheme that are tried before all others; only speed depends on it


def ngram_sets(texts: list[str], n: int) -> Iterator[list[np.ndarray]]:
    """The set of hashed word n-grams of each text, in lists for a few texts each; A-Z count as a-z.

    A text of fewer words has its whole row of words as the only member, one
    without words has none.
    """
    for part in slices(texts, 500_000):
        words, counts = word_hashes([t.encode().lower() for t in texts[part]])
        grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            grams = mix(grams + words[k:k + len(grams)])
        sets, begin = [], 0
        for count in counts.tolist():
            if count >= n:
                sets.append(np.unique(grams[begin:begin + count - n + 1]))
            else:
                whole = np.zeros(min(count, 1), np.uint64)
                for word in words[begin:begin + count]:
                    whole = mix(whole + word)
                sets.append(whole)
            begin += count
        yield sets
    free_memory()


def _name(members: np.ndarray) -> int:
    """A hash that names a set."""
    return int(mix(mix(members).sum(keepdims=True) + np.uint64(len(members))).view(np.int64)[0])


def size_bands(percent: int, largest: int) -> list[int]:
    """The largest set size of each band.  Similar sets lie in one band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, 100 * ends[-1] // percent))
    return ends


def segments(percent: int, largest: int, smallest: int, docs: int) -> tuple[int, int, int]:
    """How to index a band: the number of segments, how many of them with one-deletion neighbourhoods, and the spare.

    Sets differ in at most ``most`` elements.  A segment indexed by its subset
    accounts for one difference, one with neighbourhoods for two; together they
    account for ``most`` + 1 and the spare.  So similar sets agree in segments that
    account for more than the spare, and each set can do without the keys of that many
    (almost) empty segments, under which sets meet by chance.  The cost is the number
    of keys plus the pairs that still meet so.
    """
    most = 2 * largest * (100 - percent) // (100 + percent)
    choices = []
    for spare in (0, 2, 4, 8, 16):
        wide = np.arange((most + 1 + spare) // 2 + 1)
        n = most + 1 + spare - wide
        held = smallest / n
        empty = np.exp(-held) * (n + wide * held)  # segments of a set, on average; their number is about Poisson distributed
        kept = empty - spare // 2 + sum((spare // 2 - i) * np.exp(-empty) * empty ** i / math.factorial(i) for i in range(spare // 2))
        cost = docs * (n + wide * held) + docs * docs / 2 * np.maximum(kept, 0) ** 2 / n
        best = int(np.argmin(cost))
        choices.append((float(cost[best]), int(n[best]), best, spare))
    return min(choices)[1:]


def segment_keys(members: np.ndarray, scheme: int, n: int, wide: int, spare: int = 0) -> np.ndarray:
    """Keys of a set under one scheme: its subset in every segment, and the neighbourhoods of the first ``wide``.

    The first segments that have the key of the empty subset, and account for ``spare`` differences at most, go without it.
    """
    members = mix(members + np.uint64(scheme))
    segment = (members >> np.uint64(33)).astype(np.int64) % n
    order = np.argsort(segment, kind="stable")
    members, segment = members[order], segment[order]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(members)))
    edges = np.searchsorted(segment, np.arange(n + 1))
    subset, size = total[edges[1:]] - total[edges[:-1]], np.diff(edges)
    is_wide = np.arange(n) < wide
    empty = size <= is_wide
    without = empty & (np.cumsum(empty * (1 + is_wide)) <= spare)
    own = np.flatnonzero(~(without & (size == 0)))
    near = is_wide[segment] & ~without[segment]
    keys = np.concatenate((subset[own], subset[segment[near]] - members[near]))
    return np.unique(mix(keys + mix(np.concatenate((own, segment[near])).astype(np.uint64) + np.uint64(scheme << 32))))


def parity(members: np.ndarray, bits: int = 256) -> list[int]:
    """A row of bits, each the parity of the members that hash to it.

    Every member that only one of two sets has flips one bit, so the number of
    unequal bits is never more than the number of such members.
    """
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def wide_parity(members: np.ndarray) -> list[int]:
    """A parity with at least two bits for each member, so that it tells large sets apart as well as small ones."""
    return parity(members, max(256, 1 << (2 * len(members) - 1).bit_length() if len(members) else 0))


def _unequal_bits(a: Column, b: Column) -> Column:
    """The number of unequal bits of two wide parities; the longer one is folded to the length of the other."""
    part = lambda of, to, i: F.aggregate(F.sequence(i, F.size(of) - 1, F.size(to)), F.lit(0).cast("long"), lambda x, j: x.bitwiseXOR(F.get(of, j)))
    folded = lambda of, to: F.when(F.size(of) <= F.size(to), of).otherwise(F.transform(F.sequence(F.lit(0), F.size(to) - 1), lambda i: part(of, to, i)))
    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)


def _may_link(percent: int) -> Column:
    """Whether sizes, shared members and parities of two sets (n, shared, parity; the second with _2) allow a link."""
    n, n_2 = F.col("n"), F.col("n_2")
    unequal = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_2")[i])) for i in range(1, 4)),
                  F.bit_count(F.col("parity")[0].bitwiseXOR(F.col("parity_2")[0])))
    return ((F.least(n, n_2) * 100 >= F.greatest(n, n_2) * percent)
            & (F.least("shared", "shared_2") * (100 + percent) >= (n + n_2) * percent)
            & (unequal * (100 + percent) <= (n + n_2) * (100 - percent)))


def _sent_if_small(ids: DataFrame) -> DataFrame:
    """Stored ids, to be sent to every task if their number allows it; else joins shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _one_each(rows: DataFrame, key: str, path: str) -> DataFrame:
    """One row for each ``key`` of a stored table.  Only rows whose key repeats are shuffled."""
    repeated = _sent_if_small(_stored(rows.groupBy(key).count().where("count > 1").select(key), f"{path}-repeated"))
    once = _stored(rows.join(repeated, key, "left_semi").dropDuplicates([key]), f"{path}-once")
    return rows.join(repeated, key, "left_anti").unionByName(once)


def _alone(rows: DataFrame, node: str, members: str) -> DataFrame:
    """How many of each row's members no other row has: columns node, alone."""
    return (rows.select(node, F.explode(members).alias("member")).groupBy("member")
            .agg(F.count("*").alias("times"), F.min(node).alias(node)).where("times = 1")
            .groupBy(node).agg(F.count("*").alias("alone")))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between documents.

    Two documents link if their sets of word ``n``-grams have at least
    ``percent`` % of their union in common.  Returns a row per document:
    doc_id, n_shingles (size of its set) and component_id, the smallest doc_id
    that links reach, its own included.  Documents without words link with none.
    Rows without doc_id take part but don't name a component.
    Sets and their members are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = new_work_dir(spark, "similar-documents")
    share = min(0.5, 1.5 * (100 - percent) / 100)  # of all n-grams; more than may be missing from a similar set
    limit = int(share * (2 ** 64 - 2 ** 11))

    @F.pandas_udf("n long, node long, slice array<long>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for sets in ngram_sets(texts.fillna("").tolist(), n):
                yield pd.DataFrame([(len(x), _name(x), x[:np.searchsorted(x, np.uint64(limit))].view(np.int64)) for x in sets],
                                   columns=["n", "node", "slice"])

    docs = docs.select("doc_id", "text")
    docs.select("doc_id", described("text").alias("d")).select("doc_id", "d.*").write.parquet(f"{path}/documents")
    all_docs = spark.read.parquet(f"{path}/documents")

    # One document for each set that may resemble another.
    copies = all_docs.where("n > 0").groupBy("node").agg(F.min("n").alias("n"), F.min("doc_id").alias("doc_id"),
                                                          F.count("*").alias("copies"))
    lonely = _alone(all_docs, "node", "slice")
    (copies.join(lonely, "node", "left").where(F.coalesce("alone", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
     .select("doc_id", "node", "alone").write.parquet(f"{path}/chosen"))
    counted = spark.read.parquet(f"{path}/chosen")
    chosen = _sent_if_small(counted.select("doc_id").distinct())

    @F.pandas_udf("n long, node long, parity array<long>, wide array<long>, members array<long>")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for sets in ngram_sets(texts.fillna("").tolist(), n):
                yield pd.DataFrame([(len(x), _name(x), parity(x), wide_parity(x), x.view(np.int64)) for x in sets],
                                   columns=["n", "node", "parity", "wide", "members"])

    (docs.join(chosen.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
     .select(whole("text").alias("s")).select("s.*").write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets").where("n > 0")  # a filter before the write would run the function twice

    groups = _groups(_one_each(sets, "node", f"{path}/sets"), counted.where("alone > 0").select("node", "alone"), limit, percent, path)
    named = all_docs.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(least, "component").select("node", "component_id")
    return (all_docs.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
            .join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _groups(sets: DataFrame, counted: DataFrame, limit: int, percent: int, path: str) -> DataFrame:
    """The groups (node, component) that all links between ``sets`` (node, n, parity, wide, members) form.

    ``counted`` (node, alone) has the members from 0 to ``limit`` that no other set has.
    """
    largest = sets.agg(F.max("n")).first()[0] or 1
    ends = size_bands(percent, largest)
    band = lambda size: int(np.searchsorted(ends, size))
    of_set = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("n")))
    in_band = {r["band"]: r["count"] for r in sets.groupBy(of_set.alias("band")).count().collect()}
    schemes = []  # scheme j serves pairs whose larger set lies in band j
    for j, end in enumerate(ends):
        smallest = (ends[j - 2] + 1 if j > 1 else 1) if j else 1
        schemes.append(segments(percent, end, max(smallest, end * percent // 100), in_band.get(j, 0) + in_band.get(j - 1, 0)))

    @F.pandas_udf("key array<long>, own int")
    def keys(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for sizes, members in batches:
            found, own_band = [], []
            for size, own in zip(sizes, members):
                own, j = np.asarray(own, np.int64).view(np.uint64), band(size)
                each = [segment_keys(own, i, *schemes[i]).view(np.int64) for i in (j, j + 1) if i < len(schemes)]
                found.append(np.concatenate(each))
                own_band.append(len(each[0]))
            yield pd.DataFrame({"key": found, "own": own_band})

    # Sets that still have too many members of their own can't link either.
    alone = F.coalesce("alone", F.lit(0))
    rest = sets.select("node", F.filter("members", lambda x: (x < 0) | (x >= limit)).alias("members"))
    lonely = _alone(rest, "node", "members").unionByName(counted).groupBy("node").agg(F.sum("alone").alias("alone"))
    lonely = _sent_if_small(_stored(lonely, f"{path}/alone"))
    keyed = _stored(sets.join(lonely, "node", "left").where(alone * 100 <= F.col("n") * (100 - percent))
                    .select("node", "n", (F.col("n") - alone).alias("shared"), "parity", keys("n", "members").alias("k"))
                    .select("node", "n", "shared", "parity", "k.*"), f"{path}/keys")

    def by_key(rows: DataFrame, *columns: str) -> DataFrame:
        """A row for each key; the first ``own`` keys of a set are those of its own band."""
        return (rows.select(*columns, "own", F.posexplode("key").alias("place", "key"))
                .withColumn("large", F.col("place") < F.col("own")))

    side = lambda name, *of: sets.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in of))

    def both(pairs: DataFrame, column: str, name: str) -> DataFrame:
        """Stored pairs with size and ``column`` of both sets; only sets of these pairs are shuffled."""
        ends = {e: _sent_if_small(_stored(pairs.select(e).distinct(), f"{path}/{name}-{e}")) for e in ("src", "dst")}
        of = {e: side(e, "n", column).join(ids, e, "left_semi") for e, ids in ends.items()}
        return _sent_if_small(pairs).join(of["src"], "src").join(of["dst"], "dst")

    common = F.size(F.array_intersect("src_members", "dst_members"))

    def checked(pairs: DataFrame, to: str) -> DataFrame:
        """The pairs (src, dst) that are links, stored under ``to``.

        Wide parities leave hardly any other pair, and only sets of these pairs travel.
        """
        unequal = _unequal_bits(F.col("src_wide"), F.col("dst_wide"))
        pairs = _stored(pairs.distinct(), f"{path}/{to}-pairs")
        near = _stored(both(pairs, "wide", f"{to}-pairs").where(unequal * (100 + percent) <= (F.col("src_n") + F.col("dst_n")) * (100 - percent))
                       .select("src", "dst"), f"{path}/{to}-near")
        return _stored(both(near, "members", f"{to}-near").where(100 * common >= percent * (F.col("src_n") + F.col("dst_n") - common))
                       .select("src", "dst"), f"{path}/{to}")

    ordered = (F.least("node", "node_2").alias("src"), F.greatest("node", "node_2").alias("dst"))

    def with_centres(rows: DataFrame, to: str) -> tuple[DataFrame, DataFrame]:
        """Rows with one set of the band that their key is for, and the links between groups that comparing them finds."""
        kept = F.struct(-F.col("shared"), *values)
        centres = (rows.groupBy("key").agg(F.min(F.when(F.col("large"), kept)).alias("c"), F.count("*").alias("times"))
                   .where("times > 1 AND c IS NOT NULL")
                   .select("key", *(F.col(f"c.{name}").alias(f"{name}_2") for name in values)))
        met = _stored(rows.join(centres, "key"), f"{path}/{to}-met")
        return met, checked(met.where((F.col("component") != F.col("component_2")) & _may_link(percent)).select(*ordered), to)

    nodes, values = sets.select(F.col("node").alias("id")), ("node", "n", "shared", "parity", "component")
    few = F.least(F.col("place"), F.when(~F.col("large"), F.col("place") - F.col("own"))) < FIRST_KEYS
    _, early = with_centres(by_key(keyed.withColumn("component", F.col("node")), *values).where(few).drop("own", "place"), "early")
    groups = _sent_if_small(connected_components(nodes, early).withColumnRenamed("id", "node"))

    # Keys that a single group has can't add to it.
    keyed = keyed.join(groups, "node")
    shared_keys = (by_key(keyed, "component").groupBy("key")
                   .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.bool_or("large").alias("large"))
                   .where("least < most AND large").select("key"))
    shared_keys = _sent_if_small(_stored(shared_keys, f"{path}/shared-keys"))
    rows = _stored(by_key(keyed, *values).drop("own", "place").join(shared_keys, "key", "left_semi"), f"{path}/rows")
    met, first = with_centres(rows, "first")
    groups = connected_components(nodes, early.union(first)).withColumnRenamed("id", "node")

    # Then compare what shares a key but isn't connected yet.  Most of a key is one
    # group by now: only sets outside that group look for partners.
    placed = met.select("key", "node", "n", "shared", "parity", "large").join(groups, "node")
    apart = (placed.groupBy("key", "component").count().groupBy("key")
             .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"),
                  (F.sum("count") > CROWD).alias("crowded"))
             .where("groups > 1").select("key", "main", "crowded"))
    rest = _stored(placed.join(apart, "key"), f"{path}/apart")

    # Where many meet, each is compared with the centre of the key's main group first,
    # unless it meets that group under one key only, which is mostly chance.
    # Two sets have no more in common than one has with the centre, and what the
    # other shares with any set but not with the centre.
    crowded = rest.where("crowded")
    centres = crowded.where("component = main").groupBy("main").agg(F.max_by("node", F.struct("shared", "node")).alias("dst"))
    to_centre = _stored(crowded.groupBy(F.col("node").alias("src"), "shared", "main").count().where("count > 1").drop("count")
                        .join(centres, "main"), f"{path}/to-centre")
    inside = _stored(both(to_centre, "members", "to-centre")
                     .select(F.col("src").alias("node"), "main", common.alias("inside"), F.greatest(F.col("shared") - common, F.lit(0)).alias("outside")),
                     f"{path}/inside")
    rest = rest.join(inside, ["node", "main"], "left").withColumns({c: F.coalesce(c, "n") for c in ("inside", "outside")})
    left = rest.where("component <> main").drop("main")
    right = rest.select("key", *(F.col(c).alias(f"{c}_2") for c in ("node", "n", "shared", "parity", "large", "component", "main", "inside", "outside")))
    most = F.least(F.col("inside") + F.col("outside_2"), F.col("inside_2") + F.col("outside"))
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("component") != F.col("component_2"))
                      & ((F.col("component_2") == F.col("main_2")) | (F.col("node") < F.col("node_2")))
                      & (F.col("large") | F.col("large_2"))
                      & (most * (100 + percent) >= (F.col("n") + F.col("n_2")) * percent) & _may_link(percent))
    second = checked(pairs.select(*ordered), "second")

    # These links join whole groups, so only the groups are followed further.
    of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    between = _stored(second.join(of("src"), "src").join(of("dst"), "dst")
                      .select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).distinct(), f"{path}/between")
    joined = connected_components(between.select(F.col("src").alias("id")).union(between.select("dst")), between)
    return (groups.join(joined.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component", "left")
            .select("node", F.coalesce("whole", "component").alias("component")))


def without_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Repeated rows of one doc_id count as one document.  Rows without doc_id stay.
    """
    found = similar_documents(docs, n, percent)
    path = new_work_dir(docs.sparkSession, "groups")
    found.where("doc_id IS NOT NULL").select("doc_id", "component_id").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    gone = _sent_if_small(found.where("component_id < doc_id").select("doc_id"))
    repeated = _sent_if_small(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = docs.join(gone, "doc_id", "left_anti")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))
