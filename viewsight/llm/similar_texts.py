"""Near-duplicate documents: an exact Jaccard join of word n-grams, and its components.

A document is the set of its distinct word n-grams (shingles). Two documents link when the
Jaccard similarity of their sets reaches a percentage. Links are found without comparing
all pairs:

1. Shingles are hashed into groups. The counts per group are a point, and the summed
   minima of two points bound the overlap of their sets from above.
2. Documents meet only in blocks: those of one shingle among the rarest of each set. Sets
   this similar always share one of them, so no link is lost. A document leaves a block
   where no other is of a fitting size, as most do that share a shingle by chance.
3. In a block the points are packed into the leaves of an R-tree. Leaves, then points,
   whose bound is too low are passed over. So are pairs that could only link if they also
   shared a rarer shingle, as another block has those: texts around one common passage.
4. Surviving pairs are verified on the words of both texts.

Large blocks first compare each document with a middle one of its size. Very large ones do so
in cells, whose middle documents are then compared in the same way. Most copies are then known
to hang together, and only pairs in different components are searched further.

Defined results: documents of no words, or without a text, have an empty set and link with
nothing; one of fewer words than a shingle has its whole word sequence as its only
shingle. Repeated rows count as copies. Rows without an id have no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from viewsight.llm.arrays import Texts, fold, mix, text_blocks, windows_of, words_of
from viewsight.llm.bit_filter import may_be_in
from viewsight.llm.components import components
from viewsight.llm.stored import stored

SHINGLE_WORDS = 4
PERCENT = 85
#: Shingles treated as frequent, at most. They are only compared last: the bound decides
#: about speed, never about results.
MAX_FREQUENT = 100_000
LOCAL_FREQUENT = 5
#: Blocks of more rows start with leaders; blocks of more rows are split over tasks.
SMALL_BLOCK = 4
LEAF = 32
CELL_ROWS = 4096
#: Shingles and counts handled at once in a task, which bounds its memory.
AT_ONCE = 1 << 21


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in this order."""
    words = words_of(texts, lower=True)
    first, shingle = windows_of(words, size)
    text = words.text[first]
    count = np.diff(words.offsets)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        shingle = np.concatenate([shingle, fold(words, words.offsets[short], count[short])])
        text = np.concatenate([text, short])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[fresh], shingle[fresh]


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of frequent shingles, rarest first; at most ``MAX_FREQUENT``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_sets(texts, size)[1] for texts in text_blocks(batch.column(0))]
            parts = 1 + sum(map(len, sets)) // AT_ONCE
            for part in range(parts):
                shingle = np.concatenate([s[s % np.uint64(parts) == part] for s in sets] or [np.zeros(0, np.uint64)])
                shingle, n = np.unique(shingle, return_counts=True)
                often = n >= LOCAL_FREQUENT
                yield pa.RecordBatch.from_arrays([pa.array(shingle[often].view(np.int64)), pa.array(n[often].astype(np.int64))], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle bigint, n bigint")
    top = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT)
    return top.toPandas()["shingle"].to_numpy(np.int64)[::-1].copy().view(np.uint64)


def n_groups(n: np.ndarray) -> np.ndarray:
    """Groups for a set of ``n`` shingles: a power of two, about one for two shingles.

    Very large sets have up to 64 shingles in a group, far from the 255 that a byte counts.
    """
    wanted = np.where(n <= 2048, n / 2, np.maximum(1024, n / 64))
    return 1 << np.maximum(5, np.ceil(np.log2(np.maximum(wanted, 1)))).astype(np.int64)


def sketch_block(texts: Texts, size: int, percent: int, frequent: np.ndarray, ranks: np.ndarray) -> dict[str, pa.Array]:
    """Per text: set size, set hash, counts per group and the rarest shingles, rarest first."""
    text, shingle = shingle_sets(texts, size)
    n = np.bincount(text, minlength=len(texts))
    offsets = np.concatenate([[0], np.cumsum(n)])
    sums = np.zeros(len(shingle) + 1, np.uint64)
    np.cumsum(mix(shingle), out=sums[1:])
    node = mix((sums[offsets[1:]] - sums[offsets[:-1]]) ^ n.astype(np.uint64))
    groups = n_groups(n)
    ends = np.cumsum(groups)
    group = (shingle >> np.uint64(32)).astype(np.int64) % groups[text]
    counts = np.bincount((ends - groups)[text] + group, minlength=ends[-1]).astype(np.uint8)

    # Place of each shingle in its set: the others by hash, then the frequent by rank.
    at = np.minimum(np.searchsorted(frequent, shingle), max(len(frequent) - 1, 0))
    common = frequent[at] == shingle if len(frequent) else np.zeros(len(shingle), bool)
    rare_before = np.concatenate([[0], np.cumsum(~common)])
    place = rare_before[:-1] - rare_before[offsets[text]]
    where = np.flatnonzero(common)
    where = where[np.lexsort((ranks[at[where]], text[where]))]
    common_before = offsets - rare_before[offsets]
    rare = rare_before[offsets[1:]] - rare_before[offsets[:-1]]
    place[where] = rare[text[where]] + np.arange(len(where)) - common_before[text[where]]
    prefix = n - (percent * n + 99) // 100 + 1
    keep = np.flatnonzero(place < prefix[text])
    keep = keep[np.lexsort((place[keep], text[keep]))]
    key_offsets = np.concatenate([[0], np.cumsum(np.bincount(text[keep], minlength=len(texts)))])
    return {
        "n": pa.array(n.astype(np.int64)),
        "node": pa.array(node.view(np.int64)),
        "counts": pa.array([counts[e - g : e].tobytes() for g, e in zip(groups, ends)], pa.binary()),
        "keys": pa.ListArray.from_arrays(pa.array(key_offsets.astype(np.int32)), pa.array(shingle[keep].view(np.int64))),
    }


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Sketch of every document (columns ``doc_id``, ``text``)."""
    by_rank = frequent_shingles(docs, size)
    order = np.argsort(by_rank)
    known = docs.sparkSession.sparkContext.broadcast((by_rank[order], order))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranks = known.value
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                columns = sketch_block(texts, size, percent, frequent, ranks)
                ids = batch.column("doc_id").slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *columns.values()], ["doc_id", *columns])

    return docs.mapInArrow(sketch, "doc_id bigint, n bigint, node bigint, counts binary, keys array<bigint>")


def needed_overlap(n_a, n_b, percent: int):
    """Shared shingles that sets of these sizes need: 100 * shared >= percent * union."""
    return -(-percent * (n_a + n_b) // (100 + percent))


def with_partners(keys: DataFrame, percent: int) -> DataFrame:
    """The rows (cell, place, node, n) whose cell has another row that they might link with.

    The place in a set tells how many shingles are left to share. With the set's size, that
    bounds the size of the sets it can link with.
    """
    by_size = Window.partitionBy("cell").orderBy("n", "node")
    left = F.col("n") - F.col("place")
    # Size of the largest set that a row can link with; below its own size if there is none.
    reach = F.floor(F.least(100 * F.col("n") / percent, (100 + percent) * left / percent - F.col("n")))
    earlier = F.max("reach").over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    met = keys.withColumn("reach", reach).withColumns({"next": F.lead("n").over(by_size), "earlier": earlier})
    return met.where("next <= reach or n <= earlier").select(keys.columns)


class Points:
    """Counts per group of many sets, compared at the resolution of the smaller set."""

    def __init__(self, counts: list[bytes]):
        self.counts = counts
        self.groups = np.array([len(c) for c in counts])
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def at(self, groups: int, rows: np.ndarray) -> np.ndarray:
        """The points of some rows in this many groups; they must have at least as many."""
        if groups not in self.folded:
            fit = np.flatnonzero((self.groups == groups) | (self.groups == 2 * groups))
            place = np.zeros(len(self.groups), np.int64)
            place[fit] = np.arange(len(fit))
            fold = lambda c: np.frombuffer(c, np.uint8).reshape(-1, groups).sum(axis=0, dtype=np.uint16)
            self.folded[groups] = place, np.array([fold(self.counts[i]) for i in fit])
        place, points = self.folded[groups]
        return points[place[rows]]


def close_points(cell, rest, component, n, points: Points, percent: int, leaders: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one cell, in different components, whose bound allows a link.

    ``rest`` counts the shingles of a set from the cell's own one on, which bounds the overlap of
    pairs that share no rarer one. Rows are sorted by cell, then set size. With ``leaders``, cells of over ``SMALL_BLOCK``
    rows only pair each row with a middle one among those of a fitting size.
    """
    rows = np.arange(len(cell))
    begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else rows
    sizes = np.diff(np.append(begins, len(cell)))
    place = rows - np.repeat(begins, sizes)
    total = np.repeat(sizes, sizes)

    def survivors(a, b):
        """Of pairs with the smaller set first."""
        fits = (component[a] != component[b]) & (100 * n[a] >= percent * n[b])
        fits &= np.minimum(rest[a], rest[b]) >= needed_overlap(n[a], n[b], percent)
        a, b = a[fits], b[fits]
        for groups in np.unique(points.groups[a]).tolist():
            alike = points.groups[a] == groups
            x, y = a[alike], b[alike]
            step = max(1, AT_ONCE // groups)
            for part in range(0, len(x), step):
                u, v = x[part : part + step], y[part : part + step]
                enough = np.minimum(points.at(groups, u), points.at(groups, v)).sum(axis=1) >= needed_overlap(n[u], n[v], percent)
                yield u[enough], v[enough]

    if leaders:
        for begin, size in zip(begins[sizes > SMALL_BLOCK], sizes[sizes > SMALL_BLOCK]):
            low, end = begin, begin + size
            while low < end:
                high = begin + int(np.searchsorted(n[begin:end], 100 * n[low] // percent, "right"))
                near = np.arange(low, high)
                laid = points.at(int(points.groups[low]), near)
                leader = low + int(np.abs(laid - np.median(laid, axis=0)).sum(axis=1).argmin())
                near = np.arange(begin + int(np.searchsorted(n[begin:end], -(-percent * n[leader] // 100))), end)
                near = near[(near != leader) & (percent * n[near] <= 100 * n[leader])]
                yield from survivors(np.minimum(near, leader), np.maximum(near, leader))
                low = max(high, low + 1)
    leaf = place // LEAF
    for shift in range(1, SMALL_BLOCK if leaders else LEAF):
        a = rows[: len(rows) - shift]
        a = a[(cell[a] == cell[a + shift]) & (leaf[a] == leaf[a + shift]) & (not leaders or total[a] <= SMALL_BLOCK)]
        if not len(a):
            break
        yield from survivors(a, a + shift)
    if leaders:
        return
    for begin, size in zip(begins[sizes > LEAF], sizes[sizes > LEAF]):
        # Leaves of the tree: rows of about one size, and the largest count in each group.
        firsts = np.arange(begin, begin + size, LEAF)
        lasts = np.append(firsts[1:], begin + size) - 1
        boxes = np.array([box_of(points, a, b) for a, b in zip(firsts, lasts)])
        most = np.maximum.reduceat(rest[begin : begin + size], firsts - begin)
        one = np.minimum.reduceat(component[begin : begin + size], firsts - begin), np.maximum.reduceat(component[begin : begin + size], firsts - begin)
        for i, start in enumerate(firsts[:-1]):
            near = np.arange(i + 1, len(firsts))
            near = near[100 * n[lasts[i]] >= percent * n[firsts[near]]]
            near = near[np.minimum(most[i], most[near]) >= needed_overlap(n[start], n[firsts[near]], percent)]
            near = near[np.minimum(boxes[i], boxes[near]).sum(axis=1) >= needed_overlap(n[start], n[firsts[near]], percent)]
            near = near[(one[0][near] != one[1][near]) | (one[0][i] != one[1][i]) | (one[0][near] != one[0][i])]
            for j in near:
                mine, theirs = np.arange(start, lasts[i] + 1), np.arange(firsts[j], lasts[j] + 1)
                yield from survivors(np.repeat(mine, len(theirs)), np.tile(theirs, len(mine)))


def box_of(points: Points, first: int, last: int) -> np.ndarray:
    """The largest count in each of 32 coarse groups among some rows."""
    fold = lambda c: np.frombuffer(c, np.uint8).reshape(-1, 32).sum(axis=0, dtype=np.int64)
    return np.max([fold(c) for c in points.counts[first : last + 1]], axis=0)


def candidate_pairs(rows: DataFrame, percent: int, leaders: bool) -> DataFrame:
    """Pairs of nodes worth verifying, from rows (cell, place, node, component, n, counts)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            cell, place, node, component, n = (table[c].to_numpy() for c in ("cell", "place", "node", "component", "n"))
            for a, b in close_points(cell, n - place, component, n, Points(table["counts"].to_pylist()), percent, leaders):
                if len(a):
                    low, high = np.minimum(node[a], node[b]), np.maximum(node[a], node[b])
                    yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last cell of a batch may go on in the next one.
            cell = batch.column("cell").to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut:
                yield from pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and held[0].column("cell")[0].as_py() != cell[-1]:
                yield from pairs(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from pairs(pa.Table.from_batches(held))

    placed = rows.repartition("cell").sortWithinPartitions("cell", "n", "node")
    return placed.mapInArrow(search, "a bigint, b bigint").distinct()


def overlap_reaches(size: int, percent: int):
    """Do two texts link? Also checks that each is the text its node stands for."""

    def run(node_a: pa.Array, text_a: pa.Array, node_b: pa.Array, text_b: pa.Array) -> pa.Array:
        linked = np.zeros(len(text_a), bool)
        known: dict[int, np.ndarray] = {}
        held = 0

        def set_of(node: int, text: pa.Array) -> np.ndarray:
            nonlocal held
            if node not in known:
                (block,) = text_blocks(text)
                shingle = shingle_sets(block, size)[1]
                own = mix(np.cumsum(mix(shingle), dtype=np.uint64)[-1:] ^ np.uint64(len(shingle)))
                if own.view(np.int64).tolist() != [node]:
                    return shingle[:0]
                if held > AT_ONCE:
                    known.clear()
                    held = 0
                known[node] = shingle
                held += len(shingle)
            return known[node]

        for i, (x, y) in enumerate(zip(node_a.to_pylist(), node_b.to_pylist())):
            a, b = set_of(x, text_a.slice(i, 1)), set_of(y, text_b.slice(i, 1))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked[i] = shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared)
        return pa.array(linked)

    return F.arrow_udf(run, BooleanType())


def verified_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of nodes that link, judged on whole texts."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(nodes.select("node", "doc_id").join(used, "node"), "wanted")
    texts = stored(docs.where(may_be_in(wanted, "doc_id")).join(wanted, "doc_id").select("node", "text"), "texts")
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").where(overlap_reaches(size, percent)("a", "text_a", "b", "text_b")).select("a", "b")


def leader_rounds(blocks: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compared pairs, links and components after each row met the leaders of its blocks.

    Blocks (cell, place, node, rows) of more than ``CELL_ROWS`` rows are dealt into cells of about that
    many. One leader for each component of such a block goes on to the next round.
    """
    points = nodes.select("node", "n", "counts")
    pairs = links = None
    while True:
        parts = F.ceil(F.col("rows") / CELL_ROWS)
        cell = F.when(parts == 1, F.col("cell")).otherwise(F.xxhash64("cell", F.pmod(F.xxhash64("node"), parts)))
        rows = blocks.select(cell.alias("cell"), "place", "node").join(points, "node").withColumn("component", F.col("node"))
        found = stored(candidate_pairs(rows, percent, leaders=True), "pairs")
        linked = stored(verified_links(found, nodes, docs, size, percent), "linked")
        pairs = pairs.unionByName(found) if pairs else found
        links = links.unionByName(linked) if links else linked
        joined = stored(components(links), "components")
        split = blocks.where(F.col("rows") > CELL_ROWS)
        if not split.limit(1).count():
            return pairs, links, joined
        # The node with most links leads; those without any are left to the exact search.
        degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
        leader = F.max_by("node", F.struct("degree", "node")).alias("node")
        leaders = split.join(joined, "node").join(degree, "node").groupBy("cell", "component").agg(leader, F.count("*").alias("led")).where("led > 1")
        leaders = stored(leaders.select("cell", F.lit(0).alias("place"), "node"), "leaders")
        several = leaders.groupBy("cell").agg(F.count("*").alias("rows")).where("rows > 1")
        blocks = stored(leaders.join(several, "cell"), "blocks")
        if not blocks.limit(1).count():
            return pairs, links, joined


def similar_texts(
    docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id): the size of each document's set and the smallest
    id it reaches over links."""
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50: sets of very different sizes are not compared")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = stored(sketches(docs, size, percent), "sketches")

    # One node for each distinct set.
    first = F.min(F.struct("doc_id", "n", "counts", "keys")).alias("first")
    nodes = stored(found.where("n > 0 and doc_id is not null").groupBy("node").agg(first).select("node", "first.*"), "nodes")
    keys = nodes.select(F.posexplode("keys").alias("place", "cell"), "node", "n")
    keys = stored(with_partners(keys, percent).drop("n"), "keys")
    # Copies share many blocks; of blocks with the same members, that of the rarest shingle is enough.
    members = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")
    shared = keys.groupBy("cell").agg(F.count("*").alias("rows"), F.sum("place").alias("places"), members).where("rows > 1")
    shared = shared.groupBy("rows", "members").agg(F.min_by("cell", F.struct("places", "cell")).alias("cell")).select("cell", "rows")
    points = nodes.select("node", "n", "counts")
    blocks = stored(keys.join(shared, "cell"), "blocks")

    pairs, links, joined = leader_rounds(blocks, nodes, docs, size, percent)

    # Large blocks that still hold several components: a cell for each pair of their parts.
    large = blocks.where(F.col("rows") > SMALL_BLOCK).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = large.groupBy("cell").agg(F.min("component").alias("lowest"), F.max("component").alias("highest")).where("lowest <> highest")
    parts = F.ceil(F.col("rows") / CELL_ROWS)
    own = F.pmod(F.xxhash64("node"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    cells = (
        large.join(split.select("cell"), "cell")
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn("cell", F.when(parts == 1, F.col("cell")).otherwise(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))))
        .select("cell", "place", "node", "component")
        .join(points, "node")
    )
    more = stored(candidate_pairs(cells, percent, leaders=False).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if more.limit(1).count():
        links = links.unionByName(verified_links(more, nodes, docs, size, percent))
        joined = stored(components(links), "components")

    member = found.select("doc_id", "n", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = member.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(names, "component", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component, the smallest id stays."""
    copies = similar_texts(docs, size, percent, id_column, text_column).where("doc_id <> component_id")
    return docs.join(copies.select(F.col("doc_id").alias(id_column)).distinct(), id_column, "left_anti").select(docs.columns)


def similar_texts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over the whole ``documents`` table."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
