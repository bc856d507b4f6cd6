"""Link documents whose five-word shingles overlap by four fifths or more.

Two linked documents share many of the shingles that come first in hash
order, so only documents with such a shingle in common are candidates. Of
these shingles each document leaves out its most frequent ones, as many as a
link can do without, so a common line brings few documents together. Each
document is a point: its shingles are hashed into groups and counted. Summed
coordinate minima bound how much two points, or a point and a box of points,
can share. Candidates whose bound allows a link form families. Inside a family
a tree of boxes leaves few pairs to compare shingle by shingle, and a search
that never returns to documents already reached finds each component without
going through all pairs. A family too large for one task is dealt over many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.llm.hashing import Rolling, flat, mix, word_names, words
from cohortlift.llm.repeats import ALONE, PACKED, block_rows, codes_of, compare, packed, unpack, with_columns
from cohortlift.llm.storage import briefly_stored, stored, task_count

SHINGLE_WORDS = 5
#: Linked documents share at least this percentage of the union of their shingles.
PERCENT = 80
#: Coordinates of a document's point.
GROUPS = 256
BOX = 32
#: Documents of a block whose points are counted together.
POINTS_AT_ONCE = 2048
#: Leading shingles of more documents than this are ordered by how many they have.
FREQUENT = 1000
#: Documents around one leading shingle whose points one task compares; larger groups are dealt over several.
CROWD = 10_000
#: Shingles that one task compares.
PART = 1 << 20


def shingles(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as hashes, in order, and where each text's begin (one more at the end)."""
    data, offsets = flat(table["text"])
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, first = words(lower, offsets)
    rolling = Rolling(word_names(lower, starts, ends))
    count = np.diff(first)
    each = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, count > 0)
    text = np.repeat(np.arange(len(count)), each)
    begin = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    names = rolling.of(begin, np.minimum(begin + SHINGLE_WORDS, first[text + 1]))
    order = np.lexsort((names, text))
    text, names = text[order], names[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (names[1:] != names[:-1])
    return names[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def lead_sizes(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles of a set lead it, and how many of them a linked text must share.

    Linked texts share at least 80% of the larger set, so all but 20% of a
    set's shingles are common, and its first 40% hold a fifth of the set that
    is. The partner may be smaller by a fifth, hence 16%.
    """
    return np.minimum(size, size - (size * PERCENT + 99) // 100 + size // 5 + 1), size * 16 // 100 + 1


def leading(first: np.ndarray) -> np.ndarray:
    """Places of each text's first shingles."""
    take, _ = lead_sizes(np.diff(first))
    text = np.repeat(np.arange(len(take)), take)
    return first[text] + np.arange(len(text)) - np.repeat(np.cumsum(take) - take, take)


def points(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles of each text fall into each group."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cell = text * GROUPS + (names % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(cell, minlength=(len(first) - 1) * GROUPS).reshape(-1, GROUPS)


def components(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the least index of a set that links lead to."""
    size = np.array([len(s) for s in sets])
    first = np.append(0, np.cumsum(size))
    names = np.concatenate(sets)
    at = points(names, first)
    # Sets of like size and content share a box, whose highest counts bound every set in it.
    order = np.lexsort((*at.T[:4], size))
    boxes = [order[k : k + BOX] for k in range(0, len(order), BOX)]
    tops = np.array([at[box].max(axis=0) for box in boxes])
    component = np.full(len(sets), -1)
    open_in = np.array([len(box) for box in boxes])
    box_of = np.empty(len(sets), np.int64)
    for k, box in enumerate(boxes):
        box_of[box] = k
    for root in range(len(sets)):
        if component[root] >= 0:
            continue
        component[root] = root
        open_in[box_of[root]] -= 1
        reached = [root]
        while reached:
            one = reached.pop()
            need = -(-size[one] * PERCENT // 100)
            near = np.flatnonzero((np.minimum(tops, at[one]).sum(axis=1) >= need) & (open_in > 0))
            if not len(near):
                continue
            others = np.concatenate([boxes[k] for k in near])
            others = others[component[others] < 0]
            most = np.minimum(at[others], at[one]).sum(axis=1)
            others = others[100 * most >= PERCENT * (size[others] + size[one] - most)]
            if not len(others):
                continue
            picked = np.concatenate([sets[k] for k in others])
            spot = np.minimum(np.searchsorted(sets[one], picked), size[one] - 1)
            common = np.add.reduceat(sets[one][spot] == picked, np.append(0, np.cumsum(size[others])[:-1]))
            linked = others[100 * common >= PERCENT * (size[others] + size[one] - common)]
            component[linked] = root
            np.subtract.at(open_in, box_of[linked], 1)
            reached += linked.tolist()
    return component


def _possible(table: pa.Table) -> pa.Table:
    """Connect documents with a common ``key`` whose points allow a link: ``doc``, ``low``."""
    table = table.sort_by([("key", "ascending"), ("n_shingles", "ascending")])
    key, doc, size = (table[name].to_numpy() for name in ("key", "doc", "n_shingles"))
    at = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint8).reshape(-1, GROUPS)
    # Counts end at 255; what is above may be common too.
    above = size - at.sum(axis=1, dtype=np.int64)
    root = np.arange(len(doc))
    one, step = root, 0
    while len(one):
        step += 1
        one = one[one + step < len(doc)]
        one = one[(key[one] == key[one + step]) & (100 * size[one] >= PERCENT * size[one + step])]
        a = one[root[one] != root[one + step]]
        b = a + step
        most = np.minimum(at[a], at[b]).sum(axis=1, dtype=np.int64) + np.minimum(above[a], above[b])
        near = 100 * most >= PERCENT * (size[a] + size[b] - most)
        a, b = a[near], b[near]
        while len(a):
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    other = doc[root]
    moved = other != doc
    return pa.table({"doc": np.maximum(doc, other)[moved], "low": np.minimum(doc, other)[moved]})


def _keyed(distinct: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """Leading shingles that each document shares with others: ``doc``, ``key``.

    With ``frequent``, the most frequent shingles in rising order, a document
    leaves out its last ones in that order, one fewer than a linked text must
    share. The first one that two linked texts have in common stays in both.
    """
    if frequent is not None:
        by_name = np.argsort(frequent)
        known = np.append(frequent[by_name], np.uint64(2**64 - 1))
        rank = np.append(by_name + 1, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            take, need = lead_sizes(batch["n_shingles"].to_numpy())
            keys = []
            for k, n, names, shared in zip(take, need, batch["shingles"], batch["shared"]):
                lead = np.frombuffer(names.as_buffer(), np.uint64, k)
                lead = lead[np.unpackbits(np.frombuffer(shared.as_buffer(), np.uint8), count=k).astype(bool)]
                if frequent is not None:
                    spot = np.searchsorted(known[:-1], lead)
                    order = np.argsort(np.where(known[spot] == lead, rank[spot], 0), kind="stable")
                    lead = lead[order[: len(lead) - n + 1]]
                keys.append(lead)
            doc = np.repeat(batch["doc"].to_numpy(), [len(k) for k in keys])
            key = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_pydict({"doc": pa.array(doc, pa.int64()), "key": pa.array(key.view(np.int64))})

    return distinct.select("doc", "n_shingles", "shingles", "shared").mapInArrow(run, "doc long, key long")


def _candidates(distinct: DataFrame, crowd: int, frequent: int) -> DataFrame:
    """Pairs ``doc``, ``low`` that connect all documents which may be linked."""
    often = stored(_keyed(distinct).groupBy("key").count().where(F.col("count") > frequent), "frequent")
    # There are at most as many as all leading shingles divided by ``frequent``.
    order = often.orderBy("count", "key").select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    keyed = _keyed(distinct, order)
    groups = keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc").alias("low"), F.bit_xor(F.xxhash64("doc")).alias("who")
    )
    # Neighbouring shingles often have the same documents, which need only one look.
    groups = groups.where("n > 1").groupBy("n", "low", "who").agg(F.min("key").alias("key"))
    members = stored(keyed.join(groups.select("key", "n"), "key"), "members")
    # A crowd is cut into slices, and every two slices meet in a cell of their own.
    slices = F.when(F.col("n") > crowd, F.ceil(2 * F.col("n") / crowd)).otherwise(1)
    dealt = members.withColumn("slices", slices).withColumn("slice", F.expr("pmod(xxhash64(doc), slices)"))
    dealt = dealt.join(distinct.select("doc", "n_shingles", "point"), "doc")
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
    cell = F.xxhash64("key", F.least("slice", "other"), F.greatest("slice", "other"))
    cells = dealt.select(F.when(F.col("slices") > 1, cell).otherwise(F.col("key")).alias("key"), "doc", "n_shingles", "point")
    buckets = max(4 * task_count(distinct), (members.agg(F.sum(slices)).first()[0] or 0) // 50_000)
    return cells.groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets))).applyInArrow(_possible, "doc long, low long")


def _least_reachable(edges: DataFrame) -> DataFrame:
    """The least document that pairs ``doc`` > ``low`` lead to: ``doc``, ``least``, without the least ones."""
    edges, before = stored(edges.distinct(), "edges"), None
    while True:
        # Links to higher documents move to the least one known nearby, then those to lower ones do.
        both = edges.union(edges.select(F.col("low").alias("doc"), F.col("doc").alias("low")))
        least = both.groupBy("doc").agg(F.least(F.min("low"), "doc").alias("least"))
        raised = both.join(least, "doc").where("low > doc").select(F.col("low").alias("doc"), F.col("least").alias("low"))
        raised = stored(raised.distinct(), "edges")
        lowest = raised.groupBy("doc").agg(F.min("low").alias("least"))
        onward = raised.join(lowest, "doc").select(F.col("low").alias("doc"), F.col("least").alias("low"))
        moved = lowest.select("doc", F.col("least").alias("low")).union(onward.where("doc > low")).distinct()
        moved = stored(moved, "edges")
        now = moved.agg(F.count("*"), F.bit_xor(F.xxhash64("doc", "low"))).first()
        if now == before:
            return moved.select("doc", F.col("low").alias("least"))
        edges, before = moved, now


def _link(table: pa.Table) -> pa.Table:
    docs, rows = np.unique(table["doc"].to_numpy(), return_index=True)
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].take(pa.array(rows)).to_pylist()]
    family = table["family"].slice(0, 1).to_pylist() * len(docs)
    return pa.table({"family": pa.array(family, pa.int64()), "doc": docs, "component": docs[components(sets)]})


def _dealt(members: DataFrame, part: int, name: str) -> DataFrame:
    """Deal each family's documents over tasks of about ``part`` shingles: ``name`` and the number of them."""
    total = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / part).alias(f"{name}s"))
    return members.join(total, "family").withColumn(name, F.expr(f"pmod(xxhash64(doc, '{name}'), {name}s)"))


def _linked(members: DataFrame, part: int) -> DataFrame:
    """``doc`` and ``component`` of ``members``: dealt documents of families, with their ``shingles``.

    A family of several parts is first linked part by part, then through one
    document of each component found. Most copies are together by then. Those
    outside the family's largest component are compared with all of its parts.
    """
    found = "family long, doc long, component long"
    linked = stored(members.groupBy("family", "part").applyInArrow(_link, found), "linked")
    wide = members.where("parts > 1")
    if wide.isEmpty():
        return linked.select("doc", "component")
    sets = wide.select("family", "doc", "n_shingles", "shingles")
    heads = sets.join(linked.where("doc = component").select("doc"), "doc", "left_semi")
    heads = _dealt(heads, part, "head").groupBy("family", "head").applyInArrow(_link, found)
    heads = stored(heads.select(F.col("doc").alias("component"), F.col("component").alias("joint")), "heads")
    joint = linked.join(heads, "component").select("family", "doc", "joint")
    largest = joint.groupBy("family", "joint").count().groupBy("family").agg(F.max_by("joint", "count").alias("largest"))
    outside = stored(joint.join(largest, "family").where("joint != largest").select("doc"), "outside")
    outside = _dealt(sets.join(outside, "doc", "left_semi"), part, "rest")
    spread = outside.select("family", "rests").distinct()
    cell = ["family", "doc", "shingles", "part", "rest"]
    every = wide.join(spread, "family").withColumn("rest", F.explode(F.expr("sequence(0, rests - 1)"))).select(cell)
    parts = wide.select("family", "parts").distinct()
    again = outside.join(parts, "family").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).select(cell)
    crossed = every.union(again).groupBy("family", "part", "rest").applyInArrow(_link, found)
    edges = linked.select("doc", "component").union(heads).union(crossed.select("doc", "component"))
    least = _least_reachable(edges.where("doc > component").toDF("doc", "low"))
    return linked.select("doc").join(least, "doc", "left").select("doc", F.coalesce("least", "doc").alias("component"))


def link_near_copies(docs: DataFrame, crowd: int = CROWD, part: int = PART, frequent: int = FREQUENT) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every row, from ``doc_id`` (long, unique) and ``text``.

    Words are split at ASCII white space, A to Z count as a to z. A text's set
    holds its distinct runs of five words, or its whole sequence if shorter.
    Documents link if 100 times their common shingles reach 80 times all of
    theirs; ``component_id`` is the least ``doc_id`` that links lead to. A null
    or blank text has no shingles and is alone. Equal sets are compared as one,
    so exact copies cost nothing. ``crowd`` and ``part`` bound what one task
    compares (documents around one shingle, and shingles), and shingles of more than
    ``frequent`` documents are the last to bring documents together; none of them
    changes the result.
    Columns of the added names are replaced; an empty table gives an empty one.
    """
    ranges = 4 * task_count(docs)
    long, binary = T.LongType(), T.BinaryType()
    told = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_shingles", long),
            T.StructField("content", long),
            T.StructField("shared", binary),
            T.StructField("shingles", binary),
            T.StructField("point", binary),
        ]
    )

    def first_shingles(row: dict) -> tuple[np.ndarray, np.ndarray]:
        names, first = shingles(unpack(row["payload"]))
        names = names[leading(first)]
        return names, np.zeros(len(names), np.uint64)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in block_rows(batch):
                table = unpack(row["payload"])
                names, first = shingles(table)
                lead = names[leading(first)]
                shared = codes_of((lead, np.zeros(len(lead), np.uint64)), row["lead"], ranges) != ALONE
                take, need = lead_sizes(np.diff(first))
                shared = np.split(shared, np.cumsum(take)[:-1])
                # Texts that share too few of their leading shingles are linked with none.
                able = [s.sum() >= n for s, n in zip(shared, need, strict=True)]
                sums = np.append(np.uint64(0), np.cumsum(mix(names)))
                point: list[bytes | None] = []
                for a in range(0, len(able), POINTS_AT_ONCE):
                    part = first[a : a + POINTS_AT_ONCE + 1]
                    at = np.minimum(points(names[part[0] : part[-1]], part - part[0]), 255).astype(np.uint8)
                    point += [p.tobytes() if ok else None for p, ok in zip(at, able[a:])]
                columns = {
                    "n_shingles": pa.array(np.diff(first)),
                    "content": pa.array((sums[first[1:]] - sums[first[:-1]]).astype(np.int64)),
                    "shared": pa.array([np.packbits(s).tobytes() if ok else None for s, ok in zip(shared, able)], pa.binary()),
                    "shingles": pa.array(
                        [names[a:b].tobytes() if ok else None for a, b, ok in zip(first, first[1:], able)],
                        pa.binary(),
                    ),
                    "point": pa.array(point, pa.binary()),
                }
                yield with_columns(table, columns, told)

    with briefly_stored(packed(docs.select("doc_id", "text")), "blocks", **PACKED) as blocks:
        blocks = blocks.join(compare(blocks, first_shingles, ranges, "lead"), "block", "left")
        every = stored(blocks.mapInArrow(tell, told), "shingles")
    # One document speaks for all that have the same set.
    alike = every.where("shingles is not null").groupBy("n_shingles", "content")
    speaker = F.min_by(F.struct("shared", "shingles", "point"), "doc_id").alias("of")
    distinct = alike.agg(F.min("doc_id").alias("doc"), speaker).select("n_shingles", "content", "doc", "of.*")
    distinct = stored(distinct, "distinct")
    families = _least_reachable(_candidates(distinct, crowd, frequent)).withColumnRenamed("least", "family")
    heads = families.select(F.col("family").alias("doc"), "family").distinct()
    dealt = _dealt(distinct.select("doc", "n_shingles").join(families.union(heads), "doc"), part, "part")
    # Hashing the ids saves sorting the sets, and storing them saves another shuffle of all sets.
    members = distinct.select("doc", "shingles").join(dealt.hint("shuffle_hash"), "doc")
    with briefly_stored(members, "members") as members:
        spoken = distinct.select("n_shingles", "content", "doc").join(_linked(members, part), "doc", "left")
        spoken = stored(
            spoken.select("n_shingles", "content", F.coalesce("component", "doc").alias("component_id")), "components"
        )
    found = every.select("doc_id", "n_shingles", "content").join(spoken, ["n_shingles", "content"], "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    if set(docs.columns) <= {"doc_id", "text"}:
        return found
    return docs.drop("n_shingles", "component_id").join(found, "doc_id")


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and component of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return link_near_copies(docs)
