"""Link documents whose word n-gram sets have a high Jaccard similarity.

The overlap of two documents is an entry of A x A', where A has a row per
document and a column per n-gram. The product is computed in blocks, and only
where it can reach the threshold:

1. Two sets of a linked pair differ in at most d n-grams, a bound that follows
   from their sizes. The n-grams are dealt by hash into d + 1 column groups, so
   a linked pair agrees completely in at least one of them. One hash per
   document and group therefore finds every candidate, and a passage that many
   documents share does not link them, as their groups hold other n-grams too.
2. Documents that agree in a group by chance are told apart by sketches, whose
   distance is never above the number of n-grams in which two sets differ. The
   others are joined to one of them, not all to each other; the components of
   these links contain all linked pairs.
3. Each component is cut into row blocks of bounded size, ordered by set size.
   Pairs of blocks whose sizes allow a link are multiplied: overlap counts are
   accumulated n-gram by n-gram and compared with the threshold exactly. A task
   keeps one row block and streams the column blocks past it.

Equal sets are handled once, so copies never multiply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.llm.components import connected_components
from textlens.llm.grams import mixed, shingle_set
from textlens.llm.groups import whole_groups
from textlens.llm.tables import written
from textlens.llm.vector_blocks import ranges

# First set size of each size class: classes grow by about a quarter.
SIZE_CLASSES = np.unique(np.ceil(1.25 ** np.arange(120)).astype(np.int64))
# Sets with fewer column groups than this are dealt into them several times.
LEAST_GROUPS = 32
BLOCK_NGRAMS = 500_000
# Column blocks that pass a row block in one task.
COLUMN_BLOCKS = 8
# Members from which on it pays to leave a group's own columns out of the product.
LARGE_GROUP = 8
# Members up to which one task compares the sketches of a column group.
SKETCHED_GROUP = 20_000
LEAST_SKETCH_BITS = 256
# Texts whose n-grams are held at once.
TEXTS_AT_ONCE = 1000


def set_id(ngrams: np.ndarray) -> int:
    """A 64-bit hash of a set of n-gram hashes."""
    return int(np.add.reduce(mixed(ngrams)).astype(np.int64))


def column_group_hashes(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """One hash per non-empty column group, for each size class in which the set can find a partner.

    A pair is sought in the size class of its larger set, so a set also takes
    part in the next classes as long as they hold sets it can be linked with.
    The group in which a pair agrees can be empty where groups are few; such
    sets are dealt again with other hashes until that is as unlikely as a
    clash of hashes.
    """
    size = len(ngrams)
    size_class = int(np.searchsorted(SIZE_CLASSES, size, side="right")) - 1
    out = []
    while not out or 100 * size >= percent * SIZE_CLASSES[size_class]:
        largest = int(SIZE_CLASSES[size_class + 1]) - 1
        groups = (100 - percent) * 2 * largest // (100 + percent) + 1
        for deal in range(-(-LEAST_GROUPS // groups) if groups > 1 else 1):
            dealt = mixed(ngrams + np.uint64(deal)) if deal else ngrams
            group = (dealt % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            name = (group[order][starts] * len(SIZE_CLASSES) + size_class) * LEAST_GROUPS + deal
            out.append(mixed(np.add.reduceat(mixed(ngrams[order]), starts) + mixed(name.astype(np.uint64))))
        size_class += 1
    return np.concatenate(out).astype(np.int64)


def parity_sketch(ngrams: np.ndarray) -> bytes:
    """One bit per residue of the hashes: whether an odd number of n-grams has it.

    An n-gram that only one of two sets holds changes one bit, so sketches
    differ in at most as many bits as the sets in n-grams. The length is a
    power of two, so that a sketch can be folded to the length of a shorter one.
    """
    bits = max(LEAST_SKETCH_BITS, 1 << (len(ngrams) - 1).bit_length())
    odd = np.bincount((ngrams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def near_links(sketches: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which can be linked by their sketches and sizes, as pairs of places."""
    shortest = min(map(len, sketches)) // 8
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, shortest)) for s in sketches])
    left, links = np.arange(len(sketches)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            distance = np.bitwise_count(bits[left] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * distance <= (100 - percent) * (sizes[left] + sizes[i])
            found, left = left[near], left[~near]
            links += [(i, j) for j in found]
            reached += list(found)
    return links


class _Holders:
    """Which of the ``members`` among the sets hold each n-gram: the columns of the product."""

    def __init__(self, ngrams: np.ndarray, holder: np.ndarray):
        self.ngrams, self.holder = ngrams, holder

    @classmethod
    def of(cls, sets: list[np.ndarray], members: np.ndarray) -> _Holders:
        held = np.concatenate([sets[j] for j in members])
        order = np.argsort(held, kind="stable")
        return cls(held[order], np.repeat(members, [len(sets[j]) for j in members])[order])

    def without(self, left_out: np.ndarray) -> _Holders:
        kept = ~left_out[self.holder]
        return _Holders(self.ngrams[kept], self.holder[kept])

    def linked(self, ngrams: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
        """One row of the product, compared with the threshold: the sets that it links."""
        first = np.searchsorted(self.ngrams, ngrams)
        entries = ranges(first, np.searchsorted(self.ngrams, ngrams, side="right") - first)
        overlap = np.bincount(self.holder[entries], minlength=len(sizes))
        return np.flatnonzero((overlap > 0) & (100 * overlap >= percent * (len(ngrams) + sizes - overlap)))


def spanning_links(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, percent: int) -> list[tuple]:
    """Links between the sets among ``rows`` and those among ``columns``, enough to connect all that are linked.

    The first row of a group is multiplied with all columns, and the first
    column it links with all rows. Near copies are then known to be connected,
    and their rows are multiplied only with the columns outside their group.
    """
    sizes = np.array([len(s) for s in sets])
    column_holders = _Holders.of(sets, columns)
    row_holders = column_holders if np.array_equal(rows, columns) else _Holders.of(sets, rows)
    connected = np.arange(len(sets))
    grouped = np.zeros(len(sets), bool)
    links = []

    def connect(i: int, linked: np.ndarray) -> None:
        others, at = np.unique(connected[linked], return_index=True)
        for other, j in zip(others, linked[at]):
            if other != connected[i]:
                links.append((i, j))
                connected[connected == other] = connected[i]

    for i in rows:
        if grouped[i]:
            continue
        linked = column_holders.linked(sets[i], sizes, percent)
        connect(i, linked)
        linked = linked[linked != i]
        if len(linked):
            same = row_holders.linked(sets[linked[0]], sizes, percent)
            connect(linked[0], same)
            grouped[same[same != i]] = True

    left = rows[grouped[rows]]
    left = left[np.argsort(connected[left], kind="stable")]
    for members in np.split(left, np.flatnonzero(np.diff(connected[left])) + 1):
        outside = column_holders
        if len(members) >= LARGE_GROUP:
            outside = column_holders.without(connected == connected[members[0]])
        for i in members:
            connect(i, outside.linked(sets[i], sizes, percent))
    return links


def _ngram_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id and the sketch and column group hashes, which copies in one partition give once."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                out = []
                for text in part["text"]:
                    ngrams = shingle_set(text or "", words)
                    own = set_id(ngrams) if len(ngrams) else None
                    fresh = own is not None and own not in seen
                    seen.add(own)
                    out.append((len(ngrams), own, parity_sketch(ngrams) if fresh else None,
                                column_group_hashes(ngrams, percent) if fresh else None))
                n, ids, sketches, groups = zip(*out)
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": n, "set_id": pd.array(ids, "Int64"),
                                    "sketch": pd.Series(sketches, dtype=object, index=part.index),
                                    "groups": pd.Series(groups, dtype=object, index=part.index)})

    return docs.select("doc_id", "text").mapInPandas(
        sets, "doc_id long, n_shingles long, set_id long, sketch binary, groups array<long>")


def _shared_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sets of each column group that several share, with its first one (head), for rows ordered by group.

    ``members`` is equal for groups of the same sets. The first and last group
    of a partition can go on in others: they are returned in any case, as
    ``cut``, and so are groups too large for one task to compare.
    """

    def rows(frame: pd.DataFrame, starts: np.ndarray, first: bool, last: bool) -> pd.DataFrame:
        sets = frame["set_id"].to_numpy()
        lengths = np.diff(starts, append=len(sets))
        cut = lengths > SKETCHED_GROUP
        cut[:1] |= first
        cut[-1:] |= last
        members = mixed(np.add.reduceat(mixed(sets.astype(np.uint64)), starts)).astype(np.int64)
        out = pd.DataFrame({"group": frame["group"].to_numpy(), "members": np.repeat(members, lengths), "set_id": sets,
                            "head": np.repeat(sets[starts], lengths), "cut": np.repeat(cut, lengths)})
        return out[np.repeat(cut | (lengths > 1), lengths)]

    held, first = None, True
    for whole in whole_groups(batches, ["group"]):
        if held:
            yield rows(*held, first, False)
            first = False
        held = whole
    if held:
        yield rows(*held, first, True)


def _near_members(percent: int):
    """A function from sets ordered by members to the links (a, b) that their sketches admit."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, ["members"]):
            sets, sizes, sketches = frame["set_id"].to_numpy(), frame["n"].to_numpy(), list(frame["sketch"])
            found = [(sets[start + i], sets[start + j]) for start, end in zip(starts, [*starts[1:], len(frame)])
                     for i, j in near_links(sketches[start:end], sizes[start:end], percent)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()

    return links


def _candidates(sets: DataFrame, percent: int | None = None) -> DataFrame:
    """Sets (node) by component of the links between sets that agree in a column group.

    With ``percent``, sets whose sketches rule a link out are not linked.
    Ranges of both columns split a group that very many sets share; its parts
    are joined through their heads, whatever the sketches.
    """
    shared = written(sets.select(F.explode("groups").alias("group"), "set_id")
                     .repartitionByRange("group", "set_id").sortWithinPartitions("group", "set_id")
                     .mapInPandas(_shared_groups, "group long, members long, set_id long, head long, cut boolean"),
                     "ngram-groups")
    heads = shared.filter("cut").select("group", "head").distinct()
    across = heads.join(heads.groupBy("group").agg(F.min("head").alias("b")), "group").select(F.col("head").alias("a"), "b")
    if percent is None:
        return connected_components(shared.select(F.col("set_id").alias("a"), F.col("head").alias("b")).union(across))
    sketches = (sets.filter("sketch is not null").select("set_id", F.col("n_shingles").alias("n"), "sketch")
                .dropDuplicates(["set_id"]))
    near = (shared.filter("not cut").select("members", "set_id").distinct().join(sketches, "set_id")
            .repartition("members").sortWithinPartitions("members")
            .mapInPandas(_near_members(percent), "a long, b long"))
    cut = shared.filter("cut").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    return connected_components(near.union(cut).union(across))


def _row_blocks(members: DataFrame) -> DataFrame:
    """The members with their component's number of n-grams (total) and a row block of about BLOCK_NGRAMS.

    Blocks follow the set size. Only sums over narrow ranges of sizes, at most
    some thousand a component, are put in order; a hash deals the sets of one
    range over its blocks, so a large component never sits in one task.
    """
    members = members.withColumn("sizes", F.floor(64 * F.log2("n")))
    component = Window.partitionBy("component")
    ranges = (members.groupBy("component", "sizes").agg(F.sum("n").alias("weight"))
              .withColumn("total", F.sum("weight").over(component))
              .withColumn("end", F.sum("weight").over(component.orderBy("sizes"))))
    share = F.pmod(F.xxhash64("set_id"), F.lit(1 << 20)) / (1 << 20)
    place = F.col("end") - F.col("weight") * (1 - share)
    return (members.join(ranges, ["component", "sizes"])
            .select("component", "set_id", "doc_id", "n", "total", F.floor(place / BLOCK_NGRAMS).alias("block")))


def _block_products(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each component into products of row blocks that can hold links.

    Small components share a product; ``job`` names it. The first ``block`` of
    a job is its row block, to be multiplied with itself and all later ones.
    """
    total = members.agg(F.sum("n")).first()[0] or 0
    shared_jobs = total // BLOCK_NGRAMS + 1
    members = _row_blocks(members)
    blocks = (members.groupBy("component", "block", "total")
              .agg(F.min("n").alias("least"), F.max("n").alias("most")))
    other = blocks.select("component", F.col("block").alias("to_block"), F.col("least").alias("to_least"))
    pairs = (blocks.join(other, "component")
             .filter((F.col("block") <= F.col("to_block")) & (percent * F.col("to_least") <= 100 * F.col("most"))))
    run = F.floor((F.col("to_block") - F.col("block")) / COLUMN_BLOCKS)
    job = F.when(F.col("total") > BLOCK_NGRAMS, F.xxhash64("component", "block", run)).otherwise(
        F.pmod(F.xxhash64("component"), F.lit(shared_jobs)))
    sides = pairs.select("component", job.alias("job"), F.explode(F.array("block", "to_block")).alias("block")).distinct()
    return members.join(sides, ["component", "block"]).select("job", "block", "doc_id", "set_id")


def _product_links(words: int, percent: int):
    """A function from texts ordered by job and block to links (a, b) between their sets."""

    def sets_of(block: pd.DataFrame) -> dict[int, np.ndarray]:
        sets = {}
        for own, text in zip(block["set_id"], block["text"]):
            ngrams = shingle_set(text or "", words)
            # An id can come with several texts: keep the one that the set was made of.
            if len(ngrams) and set_id(ngrams) == own:
                sets[own] = ngrams
        return sets

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        job, rows = None, {}
        for frame, starts in whole_groups(batches, ["job", "block"]):
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                columns = sets_of(frame.iloc[start:end])
                if frame["job"].iloc[start] != job:
                    job, rows = frame["job"].iloc[start], columns
                if rows and columns:
                    sets = rows | columns
                    ids = list(sets)
                    row_places = np.arange(len(rows))
                    column_places = row_places if columns is rows else np.arange(len(rows), len(sets))
                    found = spanning_links(list(sets.values()), row_places, column_places, percent)
                    yield pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return links


def near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of documents linked by 100 * overlap >= percent * union of their word n-gram sets.

    Words end at ASCII white space and ignore the case of A-Z; a text with
    fewer than ``words`` words counts as one n-gram. Returns one row per input
    row: doc_id, n_shingles (size of the set) and component_id (the smallest
    doc_id reachable by links, itself included). NULL texts and texts without
    words are linked with nothing. Rows that repeat an id are sets of their
    own; a row with a NULL id is linked through its copies that have one.
    ``percent`` is at least 70. Sets are told apart by 64-bit hashes.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be between 70 and 100")
    sets = written(_ngram_sets(docs, words, percent), "ngram-sets")
    representatives = (sets.filter("set_id is not null and doc_id is not null").groupBy("set_id")
                       .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")))
    members = written(_candidates(sets, percent).join(representatives, F.col("node") == F.col("set_id"))
                      .select("component", "set_id", "doc_id", "n"), "ngram-members")

    texts = _block_products(members, percent).join(docs.select("doc_id", "text"), "doc_id")
    links = (texts.select("job", "block", "set_id", "text").repartition("job").sortWithinPartitions("job", "block")
             .mapInPandas(_product_links(words, percent), "a long, b long"))
    components = connected_components(links)

    labelled = (sets.select("doc_id", "n_shingles", "set_id")
                .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest.filter("component is not null"), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
