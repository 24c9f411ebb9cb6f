"""The trie of conversations: what they share from their first turn on, and how many tokens that could save."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.common import saved

#: Conversations read for each shard to find where shards begin.
SAMPLE = 50
#: Up to this number of nodes that cross shards are sent to all tasks; more are joined by a shuffle.
SKELETON_ROWS = 1_000_000
_KEY = 32  # characters that stand for one turn in a path
_IDS = 5000

_NODES = ("seq long, branch int, parent_branch int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, words long, ends_sha256 string, ids string")
_NAMES = [column.split()[0] for column in _NODES.split(", ")]
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each as a digest of role and text and the text's number of words.

    Null roles and texts are empty. A null ``turn`` comes first; equal ones go by digest. Rows without ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda turn: F.struct(turn["key"].alias("key"), turn["words"].alias("words"))).alias("turns"))


def _shared(a: str, b: str) -> int:
    """The number of turns that two paths begin with together."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + _KEY] == b[at:at + _KEY]:
        at += _KEY
    return at // _KEY


def shard_starts(sample: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Where shards begin, as (path, conv_id): each path is cut behind the first turn that sets it apart from the one before."""
    sample, starts = sorted(sample), []
    for i in sorted({len(sample) * k // shards for k in range(1, shards)} - {0}):
        (before, _), (path, conv_id) = sample[i - 1], sample[i]
        starts.append((path, conv_id) if path == before else (path[:_KEY * (_shared(path, before) + 1)], -1 << 63))
    return sorted(set(starts))


def skeleton(starts: list[tuple[str, int]]) -> tuple[dict[tuple[int, str], int], list[int]]:
    """The trie of the paths where shards begin: each node's number by (parent's number, turn), and all parents. The root is 0."""
    numbers, parents = {}, [-1]
    for path, _ in starts:
        node = 0
        for at in range(0, len(path), _KEY):
            step = node, path[at:at + _KEY]
            if step not in numbers:
                numbers[step] = len(parents)
                parents.append(node)
            node = numbers[step]
    return numbers, parents


class _Node:
    __slots__ = ("branch", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "words", "ends", "ids")

    def __init__(self, branch: int, words: int):
        self.branch, self.words, self.conv_id = branch, words, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends, self.ids = None, []


def shard_nodes(conversations: Iterator[tuple[int, str, list[int]]], numbers: dict[tuple[int, str], int]) -> Iterator[tuple]:
    """The nodes of sorted conversations (conv_id, path, words of each turn), children before parents, as rows of ``_NODES``.

    Nodes of the skeleton (with a ``branch``) can have members in other shards: they come as this shard's part, without what
    their skeleton children bring, and with rows of the ``ids`` that end there.
    """
    stack, last, seq = [_Node(0, 0)], None, 0

    def ids_row(node: _Node, depth: int) -> tuple:
        row = (seq, node.branch, None, depth, node.ids[0], None, 0, 0, 0, 0, 0, None, ",".join(map(str, node.ids)))
        node.ids = []
        return row

    def closed() -> Iterator[tuple]:
        nonlocal seq
        node, depth = stack.pop(), len(stack)
        above = stack[-1] if stack else None
        own = node.branch < 0
        if own:
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.words
        elif node.ids:
            seq += 1
            yield ids_row(node, depth)
        if above:
            above.n_convs += node.n_convs
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            if own:
                above.n_children += 1
                above.n_leaves += node.n_leaves
                above.saved += node.saved
        seq += 1
        ends = (node.ends or hashlib.sha256()).hexdigest() if own else None
        yield (seq, None if own else node.branch, above.branch if own and above.branch >= 0 else None, depth, node.conv_id, None, node.n_convs, node.n_children,
               node.n_leaves, node.saved, node.words, ends, None)

    for conv_id, path, words in conversations:
        shared = _shared(last or "", path)
        while len(stack) > shared + 1:
            yield from closed()
        for depth in range(shared, len(path) // _KEY):
            above = stack[-1].branch
            stack.append(_Node(numbers.get((above, path[depth * _KEY:depth * _KEY + _KEY]), -1) if above >= 0 else -1, int(words[depth])))
        node, last = stack[-1], path
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        if node.branch >= 0:
            node.ids.append(conv_id)
            if len(node.ids) >= _IDS:
                seq += 1
                yield ids_row(node, len(stack) - 1)
        elif node.ends:
            node.ends.update(b",%d" % conv_id)
        else:
            node.ends = hashlib.sha256(b"%d" % conv_id)
    while stack and last is not None:
        yield from closed()


def _frames(rows: Iterator[tuple], size: int = 20_000) -> Iterator[pd.DataFrame]:
    made = []
    for row in rows:
        made.append(row)
        if len(made) >= size:
            yield pd.DataFrame(made, columns=_NAMES, dtype=object)
            made = []
    yield pd.DataFrame(made, columns=_NAMES, dtype=object)


def _with_parents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fills ``parent_conv_id`` where parents come before their children."""
    above: list[int | None] = []
    for batch in batches:
        parents = []
        for depth, conv_id, own in zip(batch["depth"].tolist(), batch["conv_id"].tolist(), batch["branch"].isna().tolist()):
            parents.append(above[depth - 1] if own and depth <= len(above) else None)
            del above[depth:]
            above += [None] * (depth - len(above)) + [conv_id if own else None]
        yield batch.assign(parent_conv_id=pd.array(parents, "Int64"))


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each branch from its sorted lists of ids."""
    branch, digest = None, None
    for batch in batches:
        for this, ids in zip(batch["branch"].tolist(), batch["ids"]):
            if this != branch:
                if digest:
                    yield pd.DataFrame({"branch": [branch], "ends_sha256": [digest.hexdigest()]})
                branch, digest = this, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield pd.DataFrame({"branch": [branch], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns (a node) of conversations as ``conversation_turns`` gives them.

    The root is the empty sequence, a conversation without turns is its member only, and no conversations have no nodes. Columns: ``conv_id``
    (the smallest member; the node is its first ``depth`` turns), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children from here on), ``saved_tokens`` (words of turns that further members repeat, from here on) and
    ``ends_sha256`` (of the ids that end here, ascending and comma-joined).

    Conversations are sorted into shards. The trie of the paths where shards begin, the skeleton, goes to all tasks: other nodes lie within one
    shard, which finishes them by itself, and the shards' parts of a skeleton node are added up. The skeleton has as many nodes as
    neighbours at these places share turns, whatever the number of conversations.
    """
    spark = turns.sparkSession
    rows = saved(turns.select("conv_id", F.array_join("turns.key", "").alias("path"), F.col("turns.words").alias("words")), "conversation-paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = min(1.0, shards * SAMPLE / max(rows.count(), 1))
    starts = shard_starts([tuple(row) for row in rows.select("path", "conv_id").sample(part, seed=1).collect()], shards)
    numbers, parents = skeleton(starts)

    @F.pandas_udf("int")
    def shard(paths: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(starts, key) for key in zip(paths, ids)], dtype="int32")

    def nodes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(shard_nodes((row for batch in batches for row in zip(batch["conv_id"].tolist(), batch["path"], batch["words"])), numbers))

    dealt = rows.withColumn("shard", shard("path", "conv_id")).repartitionById(shards, F.col("shard")).sortWithinPartitions("path", "conv_id")
    nodes = dealt.select("conv_id", "path", "words").mapInPandas(nodes_of, _NODES)
    nodes = saved(nodes.sortWithinPartitions(F.desc("seq")).mapInPandas(_with_parents, _NODES), "trie-nodes")

    parts = nodes.where("branch is not null")
    ends = parts.where("ids is not null").select("branch", "conv_id", "ids").repartition("branch").sortWithinPartitions("branch", "conv_id")
    ends = dict(map(tuple, ends.select("branch", "ids").mapInPandas(_ends, "branch int, ends_sha256 string").collect()))
    sums = parts.where("ids is null").groupBy("branch").agg(
        F.min("conv_id"), F.max("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("words"))
    whole = {branch: values for branch, *values in sums.collect()}
    for branch in sorted(whole, reverse=True):  # children have greater numbers than their parents
        _, _, n_convs, n_children, n_leaves, _, words = node = whole[branch]
        node[4] = n_leaves + (not n_children)
        node[5] += (n_convs - 1) * words
        if branch:
            above = whole[parents[branch]]
            above[3], above[4], above[5] = above[3] + 1, above[4] + node[4], above[5] + node[5]
    crossing = spark.createDataFrame(
        [(branch, conv_id, depth, whole[parents[branch]][0] if branch else None, n_convs, n_children, n_leaves, tokens, ends.get(branch, hashlib.sha256().hexdigest()))
         for branch, (conv_id, depth, n_convs, n_children, n_leaves, tokens, _) in whole.items()],
        "branch int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    above = crossing.select(F.col("branch").alias("parent_branch"), F.col("conv_id").alias("above"))
    own = nodes.where("branch is null").join(F.broadcast(above) if len(whole) <= SKELETON_ROWS else above, "parent_branch", "left")
    return own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*COLUMNS).unionAll(crossing.select(*COLUMNS))
