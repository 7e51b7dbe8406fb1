"""Near-duplicate documents by a chosen-path similarity join over minwise hashes.

A document is the set of its five-word shingles.  Documents with equal sets
are one class, so exact copies are never compared.  Each class has a signature
of minwise hashes, on which two classes agree in a place with the chance of
their similarity.  A tree node picks a few places at random and sends every
class down one branch for each, named by the hash there: similar classes often
meet again, others soon part.  Small nodes are compared exhaustively, crowded
ones in blocks and then one level deeper unless all their members are linked
already.  Independent trees repeat this until hardly a pair can be missed; since
each level parts some similar pairs, deeper nodes are given more trees.

What a node's signatures put together is confirmed on full shingle sets, and
only a spanning link per member leaves a node, so that large groups of near
copies never become all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from weatherlens.llm.batches import groups, parts_by_size
from weatherlens.llm.graph import components
from weatherlens.llm.shingles import Words, mixed, shingle_set
from weatherlens.llm.storage import checkpointed, hinted

SHINGLE = 5
PLACES = 64
FACTORS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
PLACE_KEYS = mixed(np.arange(1001, PLACES + 1001, dtype=np.uint64))
TREES = 16
MISSED = 0.01  # the share of pairs just at the threshold that may part in every tree
CROWD = 1000
SIGNS_AT_ONCE = 8_000_000
SET_BYTES_AT_ONCE = 200_000_000


def trees_needed(similarity: float, depth: int) -> int:
    """How many trees of ``depth`` levels leave at most MISSED of the pairs with this similarity apart in all of them.

    A pair whose signatures agree in ``a`` places stays together below a node
    if one of the picked places is among these and the pair stays together there.
    """
    agree = np.arange(PLACES + 1)
    share = np.array([comb(PLACES, a) * similarity**a * (1 - similarity)**(PLACES - a) for a in agree.tolist()])
    together = np.ones(PLACES + 1)
    for _ in range(depth):
        together = 1 - (1 - together / (similarity * PLACES))**agree
    trees = TREES
    while (share * (1 - together)**trees).sum() > MISSED:
        trees += 1
    return trees


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest hash under each of PLACES hash functions."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(PLACES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        least = np.minimum(least, (short[start:start + 2048, None] * FACTORS).min(axis=0))
    return least.astype(np.uint16)


def class_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a shingle set, from two sums over its hashes."""
    return np.array([mixed(shingles ^ PLACE_KEYS[i]).sum(dtype=np.uint64) for i in (0, 1)]).tobytes()


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = Words()
    for part in parts_by_size(batches, SIGNS_AT_ONCE):
        sets = [shingle_set(words.hashes(text), SHINGLE) for text in part["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([class_key(s) for s in sets], pa.binary()),
             pa.array([signature(s).tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "class", "signature"])


def _branches(paths: np.ndarray, signatures: np.ndarray, chance: float) -> tuple[np.ndarray, np.ndarray]:
    """One level down: the rows that go on, and their new paths.  Which places a node picks depends on its path alone."""
    picks = mixed(paths[:, None] ^ PLACE_KEYS) < np.uint64(chance * 2**64)
    rows, places = np.nonzero(picks)
    return rows, mixed(mixed(paths[rows] + PLACE_KEYS[places]) + signatures[rows, places].astype(np.uint64))


def _signatures(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, PLACES)


def _descend(similarity: float, levels: int, trees: range = range(0)):
    """Send classes down ``levels`` levels, from the roots of these ``trees`` or else from the node each row names."""
    chance = 1 / (similarity * PLACES)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                signatures = _signatures(part)
                if trees:
                    rows = np.tile(np.arange(len(signatures)), len(trees))
                    paths = np.repeat(mixed(np.array(trees, np.uint64) + np.uint64(1)), len(signatures))
                else:
                    rows, paths = np.arange(len(signatures)), part["node"].to_numpy().view(np.uint64)
                for _ in range(levels):
                    going, paths = _branches(paths, signatures[rows], chance)
                    rows = rows[going]
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), part["class"].take(pa.array(rows))], ["node", "class"])

    return walk


def _linked(similar: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: the first member of each row's component."""
    first = np.full(len(similar), -1)
    for start in range(len(similar)):
        if first[start] < 0:
            reached = similar[start] | (np.arange(len(similar)) == start)
            edge = reached
            while edge.any():
                new = similar[edge].any(axis=0) & ~reached
                reached, edge = reached | new, new
            first[reached] = start
    return first


def _clumps(least_agreement: float):
    """Members of a node whose signatures connect them: (clump, class), where equal clumps of different nodes get one name.

    Members with one ``root`` are linked already and need no comparison with each other.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in groups(batches, "node"):
            signatures, members = _signatures(node), np.array(node["class"].to_pylist(), object)
            close = np.array([(signatures == row).mean(axis=1) >= least_agreement for row in signatures])
            root = node["root"].to_numpy()
            close &= root[:, None] != root
            some = close.any(axis=0)
            if not some.any():
                continue
            first = _linked(close[np.ix_(some, some)])
            members = members[some]
            keys = np.array([int.from_bytes(m[:8], "little") for m in members], np.uint64)
            sums = np.zeros(len(members), np.uint64)
            np.add.at(sums, first, mixed(keys))
            yield pa.RecordBatch.from_arrays([pa.array(sums[first].view(np.int64)), pa.array(members.tolist(), pa.binary())], ["clump", "class"])

    return find


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    repeated = np.bincount(column) > 1
    number = np.cumsum(repeated) - 1
    kept = repeated[column]
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(repeated.sum()), 4096):
        own = slice(*np.searchsorted(column, (low, low + 4096)))
        block = np.zeros((len(sets), 4096), np.float32)
        block[row[own], column[own] - low] = 1
        common += block @ block.T
    return common.astype(np.int64)


def _confirm(percent: int):
    """Links (a, b) that span the components of each clump under the exact similarity of full sets."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for clump in groups(batches, "clump"):
            members = clump["class"].to_pylist()
            if len(members) < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in clump["shingles"].to_pylist()]
            sizes, common = np.array([len(s) for s in sets]), _shared(sets)
            similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
            np.fill_diagonal(similar, False)
            first = _linked(similar)
            pairs = [(members[i], members[f]) for i, f in enumerate(first) if i != f]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*pairs, strict=True)], ["a", "b"])

    return check


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = Words()
    for part in parts_by_size(batches, SIGNS_AT_ONCE):
        sets = [shingle_set(words.hashes(text), SHINGLE) for text in part["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([f(s) for s in sets], pa.binary()) for f in (class_key, np.ndarray.tobytes)], ["class", "shingles"])


def _together(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Rows with equal ``key`` side by side, in at most ``tasks`` partitions where the session's shuffles have more."""
    return rows.repartition(key).coalesce(tasks).sortWithinPartitions(key)


def _sized(nodes: DataFrame) -> DataFrame:
    """The rows of nodes with two members or more, with their node's ``size``."""
    return nodes.join(nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")


def _dealt(rows: DataFrame, crowd: int) -> DataFrame:
    """Crowded nodes' members dealt at random into nodes of about ``crowd``."""
    block = F.pmod(F.xxhash64("class", "node"), F.ceil(F.col("size") / crowd))
    return rows.withColumn("node", F.when(F.col("size") <= crowd, F.col("node")).otherwise(F.xxhash64("node", block)))


def _split_by_root(rows: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Crowded nodes in which some members are not linked to the node's largest component yet, from rows with their ``root``.

    Where those strangers are at most ``crowd``, the first result puts all of them
    into nodes with one part of the largest component each, so that all pairs
    that could still join components meet.  The second result has the nodes
    with more strangers, which have to be branched further.
    """
    largest = (rows.groupBy("node", "root").count().groupBy("node")
               .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("main_size")))
    rows = checkpointed(rows.join(largest, "node").withColumn("strangers", F.col("size") - F.col("main_size")).where("strangers > 0"))
    parts = F.ceil(F.col("main_size") / crowd)
    own_part = F.array(F.pmod(F.xxhash64("class", "node"), parts))
    part = F.explode(F.when(F.col("root") == F.col("main"), own_part).otherwise(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    facing = rows.where(F.col("strangers") <= crowd).select("node", "class", "signature", "root", part.alias("part"))
    return (facing.select(F.xxhash64("node", "part").alias("node"), "class", "signature", "root"),
            rows.where(F.col("strangers") > crowd).select("node", "class", "signature"))


def _linked_classes(docs: DataFrame, classes: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Every class with a link at ``percent`` or more of similarity, as ``id``, and the ``root`` that its component shares.

    Each turn goes one level deeper into the crowded nodes.  It also compares
    the strangers that the level above left facing a large component.  The
    classes that have to go deeper also start in as many new trees as that depth
    needs.  The root of a class is looked up once a turn, not in every node that
    holds the class.
    """
    similarity, tasks = percent / 100, 24 + classes.count() // 2000
    members = classes.select("class", "signature", F.col("class").alias("root"))
    depth, trees = 2, trees_needed(similarity, 2)
    nodes, roots, facing = members.mapInArrow(_descend(similarity, depth, range(trees)), "node bigint, class binary"), None, None
    while True:
        rows = checkpointed(_sized(checkpointed(nodes.distinct().coalesce(tasks))).join(members, "class").coalesce(tasks))
        dealt = _dealt(rows, crowd).select("node", "class", "signature", "root")
        links = _compared(docs, classes, dealt.union(facing) if facing else dealt, percent, tasks)
        roots = components(links.union(roots.select("id", "root")) if roots else links)
        crowded = rows.where(F.col("size") > crowd)
        if crowded.isEmpty():
            return roots
        members = checkpointed(crowded.select("class", "signature").dropDuplicates(["class"])
                               .join(roots.withColumnRenamed("id", "class"), "class", "left")
                               .withColumn("root", F.coalesce("root", "class")).coalesce(tasks))
        facing, deeper = _split_by_root(crowded.select("node", "class", "size").join(members, "class"), crowd)
        nodes = deeper.mapInArrow(_descend(similarity, 1), "node bigint, class binary")
        depth, known = depth + 1, trees
        trees = max(known, trees_needed(similarity, depth))
        if trees > known:
            lost = deeper.select("class", "signature").dropDuplicates(["class"])
            nodes = nodes.union(lost.mapInArrow(_descend(similarity, depth, range(known, trees)), "node bigint, class binary"))


def _by_bytes(clumps: DataFrame, classes: DataFrame) -> DataFrame:
    """Clumps whose full shingle sets are too large together, dealt into parts of which each two meet in a clump of their own."""
    sized = clumps.join(classes.select("class", "n_shingles"), "class")
    parts = sized.groupBy("clump").agg(F.ceil(8 * F.sum("n_shingles") / (SET_BYTES_AT_ONCE / 2)).alias("parts")).where("parts > 2")
    own = F.pmod(F.xxhash64("class", "clump"), F.col("parts"))
    pair = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other))))
    large = clumps.join(parts, "clump").withColumn("pair", pair).select(F.xxhash64("clump", "pair").alias("clump"), "class")
    return clumps.join(parts, "clump", "left_anti").select("clump", "class").union(large)


def _compared(docs: DataFrame, classes: DataFrame, nodes: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Compare the members of each node, first by signature, then by full sets; links (a, b) that span what is similar."""
    similarity = percent / 100
    least_agreement = similarity - 3.5 * (similarity * (1 - similarity) / PLACES) ** 0.5
    members = nodes.select("node", "class", "signature", F.xxhash64("root").alias("root"))
    clumps = checkpointed(_together(members, "node", tasks).mapInArrow(_clumps(least_agreement), "clump bigint, class binary").distinct().coalesce(tasks))
    clumps = checkpointed(_by_bytes(clumps, classes).coalesce(tasks))
    wanted = checkpointed(clumps.select("class").distinct().join(classes, "class").select("doc_id").coalesce(tasks))
    texts = docs.join(hinted(wanted, 500_000), "doc_id", "left_semi")
    sets = texts.select("text").mapInArrow(_full_sets, "class binary, shingles binary").dropDuplicates(["class"])
    return checkpointed(_together(clumps.join(sets, "class").select("clump", "class", "shingles"), "clump", tasks)
                        .mapInArrow(_confirm(percent), "a binary, b binary").distinct().coalesce(tasks))


def near_duplicate_groups(docs: DataFrame, percent: int = 75, crowd: int = CROWD) -> DataFrame:
    """Per document with an id: doc_id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of anything but ASCII blanks, with A-Z as a-z.  Two documents
    are linked if their shingle sets' intersection is at least ``percent`` of
    the union; a text of fewer than five words is one shingle, and texts without
    words are linked with nothing.  ``component_id`` is the smallest doc_id that
    links lead to, and the document with that id is the one kept.  Rows without
    a doc_id are left out, since nothing could name them; rows that share a
    doc_id are compared by their own texts.  Other columns of ``docs`` are not used.
    Nodes of more than ``crowd`` documents are branched further.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = checkpointed(rows.mapInArrow(_described, "doc_id bigint, n_shingles bigint, class binary, signature binary"))
    classes = checkpointed(described.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")))
    roots = _linked_classes(rows, classes, percent, crowd).withColumnRenamed("id", "class")
    linked = checkpointed(classes.select("class", "doc_id").join(roots, "class"))
    smallest = linked.groupBy("root").agg(F.min("doc_id").alias("_least"))
    least = linked.join(smallest, "root").select("class", "_least")
    named = classes.select("class", "doc_id").join(least, "class", "left").select("class", F.coalesce("_least", "doc_id").alias("component_id"))
    component: Column = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (described.select("doc_id", "n_shingles", "class").join(named, "class", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and those without a doc_id.

    Rows that share the kept doc_id stay together.
    """
    dropped = checkpointed(near_duplicate_groups(docs, percent).where("not kept").select("doc_id").distinct())
    return docs.join(hinted(dropped, 500_000), "doc_id", "left_anti").select(*docs.columns)
