"""Merkle manifest of a dataset: one root hash that any single row can be checked against.

The rows of a group (a language) are the leaves of a tree in the order of
their ids, and the groups' roots are the leaves of one more tree.  A row
proves that it belongs to the dataset by its siblings on the way up.

No leaf is sorted to find its place.  Ids become bits in 64-bit words per
group, of which only those with a bit are stored, and a directory of bit
counts says how many ids come before a word; the set bits before an id's own
give its place.  Places then key the slots of arrays of ``FAN`` nodes, and
each array is reduced ``LEVELS`` levels at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 8
FAN = 1 << LEVELS
#: A node of the directory sums up to 1024 others.
_DIRECTORY_BITS = 10
#: Words are numbered from 1; word 0 holds the rows without an id.
_FIRST_WORD = (1 << 57) + 1
_NODES = [f"n{level}" for level in range(LEVELS + 1)]


def digest(*parts: Column | str) -> Column:
    """Lower-case hex sha256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value after its length in bytes, so that neighbours can't run into each other; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _shifted(value: int, bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), bits)


def _word_and_bit(key: Column) -> tuple[Column, Column]:
    key = key.cast("long")
    return (F.coalesce(F.shiftright(key, 6) + _FIRST_WORD, F.lit(0)),
            F.coalesce(key.bitwiseAND(63), F.lit(0)).cast("int"))


def _sum_before(value: str, within: list[str], order: str) -> Column:
    window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def id_words(rows: DataFrame) -> DataFrame:
    """The ids (``key``) of every ``grp`` as bits: ``word``, ``bits``, ``before`` (smaller ids in other words), ``size`` of the group."""
    word, bit = _word_and_bit(F.col("key"))
    words = rows.groupBy("grp", word.alias("word")).agg(F.bit_or(_shifted(1, bit)).alias("bits")).checkpoint()
    low, high = words.agg(F.coalesce(F.min("word"), F.lit(0)), F.coalesce(F.max("word"), F.lit(0))).first()
    nodes = words.select("grp", F.col("word").alias("node"), F.bit_count("bits").cast("long").alias("n"))
    levels = []
    while low != high:
        nodes = nodes.withColumn("parent", F.shiftright("node", _DIRECTORY_BITS))
        levels.append(nodes.withColumn("start", _sum_before("n", ["grp", "parent"], "node")))
        nodes = nodes.groupBy("grp", F.col("parent").alias("node")).agg(F.sum("n").alias("n"))
        low, high = low >> _DIRECTORY_BITS, high >> _DIRECTORY_BITS
    starts = nodes.select("grp", "node", F.lit(0).cast("long").alias("before"), F.col("n").alias("size"))
    for level in reversed(levels):
        starts = level.join(starts.withColumnRenamed("node", "parent"), ["grp", "parent"]) \
            .select("grp", "node", (F.col("before") + F.col("start")).alias("before"), "size")
    return words.join(starts.withColumnRenamed("node", "word"), ["grp", "word"])


def _placed(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``rows`` with ``at``, their place in the group from 0, and the group's ``size``."""
    word, bit = _word_and_bit(F.col("key"))
    smaller = F.col("bits").bitwiseAND(F.bitwise_not(_shifted(-1, bit)))
    return rows.withColumn("word", word).join(words, ["grp", "word"]) \
        .withColumn("at", F.col("before") + F.bit_count(smaller)).drop("word", "bits", "before")


def _pair_digests(nodes: Column) -> Column:
    firsts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(firsts, lambda i: digest(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))))


def _tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Slot arrays from the given ``nodes`` (``grp``, ``at``, ``node``, ``size``) up to one array a group.

    Column ``n0`` holds an array's nodes in order, ``n1`` and on the levels
    above them.  A level is built while the group has several nodes in it.
    """
    tiers = []
    while True:
        slots = F.array_sort(F.collect_list(F.struct("at", "node")))
        tier = nodes.groupBy("grp", F.shiftright("at", LEVELS).alias("array"), "size") \
            .agg(F.transform(slots, lambda slot: slot["node"]).alias("n0"))
        for level in range(LEVELS):
            below = F.col(_NODES[level])
            tier = tier.withColumn(_NODES[level + 1], F.when(F.col("size") > 1 << level, _pair_digests(below)).otherwise(below))
        tiers.append(tier.checkpoint())
        if largest <= FAN:
            return tiers
        largest = -(-largest // FAN)
        nodes = tiers[-1].select("grp", F.col("array").alias("at"), F.get(_NODES[-1], F.lit(0)).alias("node"),
                                 F.shiftright(F.col("size") + FAN - 1, LEVELS).alias("size"))


def _path(at: Column, tier: str) -> Column:
    """The siblings of the node at ``at`` in its array, then the path of the array itself.

    A sibling is ``L`` or ``R``, its side, and its digest; a node that stands
    alone has ``-``, and a level that a small group lacks null.
    """
    steps = []
    for level in range(LEVELS):
        slot = F.shiftright(at.bitwiseAND(FAN - 1), level).cast("int")
        left = slot % 2 == 1
        other = F.get(F.col(f"{tier}.{_NODES[level]}"), F.when(left, slot - 1).otherwise(slot + 1))
        steps.append(F.when(F.col(f"{tier}.size") > 1 << level,
                            F.coalesce(F.concat(F.when(left, "L").otherwise("R"), other), F.lit("-"))))
    return F.concat(F.array(*steps), F.col(f"{tier}.path"))


def _with_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest arrays with the ``path`` from their own node up; ``tops`` has each group's path from its root up."""
    upper = tiers[-1].join(tops, "grp")
    for tier in reversed(tiers[:-1]):
        same = (F.col("low.grp") == F.col("up.grp")) & (F.shiftright("low.array", LEVELS) == F.col("up.array"))
        upper = tier.alias("low").join(upper.alias("up"), same) \
            .select("low.*", _path(F.col("low.array"), "up").alias("path"), *[f"up.{c}" for c in tops.columns[2:]])
    return upper


def _numbered(groups: DataFrame) -> DataFrame:
    """``groups`` in the order of ``grp`` with their number ``at``, counted in every partition on its own."""
    rows = groups.orderBy("grp").withColumn("mark", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("mark", 33)
    firsts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("one")) \
        .withColumn("first", _sum_before("n", ["one"], "part"))
    return rows.withColumn("part", part).join(firsts.select("part", "first"), "part") \
        .withColumn("at", F.col("first") + F.col("mark").bitwiseAND((1 << 33) - 1)).drop("part", "first", "mark")


def attest(rows: DataFrame, group: str, key: str, leaf: Column, **carried: Column) -> DataFrame:
    """Every row's place in the manifest of ``rows``: its ``leaf``, ``path``, group's ``subroot`` and the ``root``.

    ``key`` is a whole number that orders the leaves of a ``group``; groups
    are ordered by their text, null first.  The result has ``key``, the
    columns above and those of ``carried``; other columns of ``rows`` don't
    matter.  Rows without a key share the first place.  A place has one leaf:
    equal rows of one key all prove it, of different ones only those with the
    smallest digest do, so that a repeated id doesn't pass unseen.  An empty
    table gives an empty manifest.
    """
    grp = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    words = id_words(rows.select(grp.alias("grp"), F.col(key).alias("key"))).checkpoint()
    leaves = _placed(rows.select(grp.alias("grp"), F.col(key).alias("key"), leaf.alias("leaf"),
                                 *[c.alias(name) for name, c in carried.items()]), words).checkpoint()
    nodes = leaves.groupBy("grp", "at", "size").agg(F.min("leaf").alias("node"))
    tiers = _tiers(nodes, words.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0])

    subroots = _numbered(tiers[-1].select("grp", F.get(_NODES[-1], F.lit(0)).alias("node")))
    n_groups = subroots.count()
    over = _tiers(subroots.select(F.lit("").alias("grp"), "at", "node", F.lit(n_groups).cast("long").alias("size")), n_groups)
    root = over[-1].select("grp", F.array().cast("array<string>").alias("path"), F.get(_NODES[-1], F.lit(0)).alias("root"))
    tops = subroots.alias("sub").join(_with_paths(over, root).alias("top"), F.shiftright("sub.at", LEVELS) == F.col("top.array")) \
        .select("sub.grp", _path(F.col("sub.at"), "top").alias("path"), F.col("sub.node").alias("subroot"), "top.root")

    same = (F.col("row.grp") == F.col("low.grp")) & (F.shiftright("row.at", LEVELS) == F.col("low.array"))
    return leaves.alias("row").join(_with_paths(tiers, tops).alias("low"), same).select(
        F.col("row.key").alias(key), "row.leaf", _path(F.col("row.at"), "low").alias("path"), "low.subroot", "low.root",
        *[f"row.{name}" for name in carried])


def proof_digest(path: Column) -> Column:
    """One digest over the siblings of a path."""
    return digest(F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), ""))


def climb(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    def step(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        parent = digest(F.when(sibling.startswith("L"), F.concat(other, node)).otherwise(F.concat(node, other)))
        return F.coalesce(parent, node)
    return F.aggregate(path, leaf, step)


def row_digest(*columns: Column) -> Column:
    """The leaf of a row with these values."""
    return digest(*map(field, columns))
