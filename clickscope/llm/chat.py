"""Format message trees as conversations with a loss mask.

Messages point at the message they reply to.  Pointer doubling, a self-join
per power of two, finds every root-to-leaf path in about log2(depth) joins.
Paths are ranked by score, and each chosen path becomes one formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

#: Openings of the strings that tokenizers treat as control tokens, this template's own among them:
#: every ``<|``, ``<<`` and ``</``, and the tokens written as one word in brackets.
#: A backslash after the first character makes them plain text.
_CONTROL = r"([<\[])(?=(?<=<)[|</]|(?<=<)(?:s|bos|eos|pad|unk|start_of_turn|end_of_turn)>|(?<=\[)/?[A-Z_]+\])"


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` gives the text back exactly."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branch_ends(messages: DataFrame, per_tree: int = 1) -> tuple[DataFrame, list[DataFrame]]:
    """The best leaves of every tree, and the ancestor tables of the doubling.

    ``messages`` has tree, node, parent and score.  Ancestor table i holds
    (node, up, gain): the ancestor 2**i replies up and the score gained until
    there.  A branch's score is the sum of its messages' scores; ties go to the
    longer branch, then to the smaller leaf id.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select(F.col("node").alias("parent"))
    jump = stage(nodes.join(known, "parent", "left_semi").select("node", F.col("parent").alias("up"), F.col("score").alias("gain")), "reply-jump")
    jumps, total = [], nodes.select("tree", "node", F.col("node").alias("top"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("depth"))
    while not jump.isEmpty():
        step = jump.select(F.col("node").alias("top"), F.col("up").alias("_up"), F.col("gain").alias("_gain"))
        total = stage(total.join(step, "top", "left").select(
            "tree", "node", F.coalesce("_up", "top").alias("top"), (F.col("sum") + F.coalesce("_gain", F.lit(0.0))).alias("sum"),
            (F.col("depth") + F.when(F.col("_up").isNotNull(), 1 << len(jumps)).otherwise(0)).alias("depth")), "reply-depth")
        jumps.append(jump)
        further = jump.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("gain").alias("_gain"))
        jump = stage(jump.join(further, "up").select("node", F.col("_up").alias("up"), (F.col("gain") + F.col("_gain")).alias("gain")), "reply-jump")
    parents = nodes.where("parent is not null").select(F.col("parent").alias("node"))
    roots = nodes.select(F.col("node").alias("top"), F.col("score").alias("root_score"))
    leaves = (total.join(parents, "node", "left_anti").join(roots, "top")
              .withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(
                  F.desc(F.col("sum") + F.col("root_score")), F.desc("depth"), "node")))
              .where(F.col("rank") <= per_tree))
    return leaves.select("tree", F.col("node").alias("leaf"), "rank", "depth"), jumps


def chosen_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(tree, rank, node, place) for the messages on the best ``per_tree`` branches; place 0 is the root."""
    leaves, jumps = branch_ends(messages, per_tree)
    paths = stage(leaves.select("tree", "rank", F.col("leaf").alias("node"), F.col("depth").alias("place")), "reply-paths")
    for i, jump in enumerate(jumps):
        higher = paths.join(jump, "node").select("tree", "rank", F.col("up").alias("node"), (F.col("place") - (1 << i)).alias("place"))
        paths = stage(paths.union(higher), "reply-paths")
    return paths


def format_trees(messages: DataFrame, per_tree: int = 1, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One formatted conversation for each of the best ``per_tree`` branches of every tree.

    ``messages``: tree, node (unique over all trees, not null), parent (null
    or unknown: a root), score, role, text.  Null roles and texts are empty;
    other columns are ignored.  Columns returned: tree, rank (1 is the best
    branch), n_turns, formatted, and ``loss_spans``: (start, length) in code
    points of the text of every turn whose role is learned.
    """
    paths = chosen_paths(messages, per_tree)
    # A newline ends the role, so one inside a role is escaped.
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\\n"))
    texts = messages.select(F.col("node").alias("_node"), F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"),
                            escape(F.coalesce("text", F.lit(""))).alias("body"),
                            F.coalesce(F.col("role").isin(*learn_roles), F.lit(False)).alias("learn"))
    turns = (paths.join(texts, F.col("node") == F.col("_node"))
             .groupBy("tree", "rank").agg(F.sort_array(F.collect_list(F.struct("place", "head", "body", "learn"))).alias("turns")))
    after = F.length(F.lit(CLOSE + "\n"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(turn["body"]).cast("long").alias("length")))
        return F.struct((begin + F.length(turn["body"]) + after).alias("at"),
                        F.when(turn["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE + "\n")))
    return turns.select("tree", "rank", F.size("turns").cast("long").alias("n_turns"), F.array_join(pieces, "").alias("formatted"),
                        F.aggregate("turns", start, add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    head = r"(?s)^<\|im_start\|>((?:\\.|[^\\\n])*)\n.*$"
    role = lambda p: F.regexp_extract(p, head, 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(role(p)).alias("role"), unescape(F.substring(p, F.length(role(p)) + len(OPEN) + 2, F.length(p))).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text): each turn replies to the one before.

    Rows of a turn that repeat, or have no turn, are kept as turns of their own;
    those without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    node = lambda at: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), at)
    return rows.select(F.col("conv_id").alias("tree"), node(F.col("at")).alias("node"),
                       F.when(F.col("at") > 1, node(F.col("at") - 1)).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and read them back: turns, digests of all text and of the learned text."""
    done = format_trees(thread_turns(conversations))
    read = done.select(F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"), "formatted",
                       learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
