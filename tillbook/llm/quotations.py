"""Thread reconstruction and quote removal for email and forum messages.

Lines starting with ``>`` are quotes, and the number of markers is the quote level. Quoted sentences
and lines are normalised, hashed, and joined to the earliest message in the conversation that
contains them unquoted. At each level, the source is the message with the most quoted characters.
A message's parent is its outermost source. Nested quotes also identify that source's parent, which
is used as a fallback if the source has no quotes of its own. Messages without a parent are thread
roots.

A conversation is never collected into a single task, so its length is unbounded. Linking and
ordering use only hashes and indices; the texts are shuffled once, at the end.

Null texts are treated as empty, and quote-only messages produce an empty text. Null conversation
ids and roles are treated as regular values. Messages are ordered by turn (nulls last), then by role
and hash. Duplicate rows are collapsed into one message. Quotes that match no earlier message are
removed without creating a link. Ties between sources resolve to the latest one. Empty input
produces an empty result. Other columns are dropped.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    zeroifnull,
)

from tillbook.llm.batches import rebatch_by_bytes
from tillbook.operators.running import running_total
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup

MESSAGES_PER_EXAMPLE = 64

_QUOTE_PREFIX = re.compile(r"[ \t]*+>[ \t>]*")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*+$")
_SENTENCE_END = re.compile(r"[.!?](?=\s)|\n[ \t]*+\n")
_WORD = re.compile(r"\w+")
_THREAD_COLUMNS = ("reply_to_turn", "thread_turn", "depth")
_PASSAGES_DDL = "passages array<struct<level: int, hash: long, chars: int>>"
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "hash": pa.int64(), "chars": pa.int32()})
)


def parse_message(text: str | None) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted text and the quote level, hash and length of each distinct passage.

    An attribution line such as "Sam wrote:" is treated as part of the quote it introduces. Passages
    include both sentences, to match rewrapped text, and lines, to match partial quotes.
    """
    lines, next_level = [], 0
    for line in reversed((text or "").replace("\r\n", "\n").split("\n")):
        prefix = _QUOTE_PREFIX.match(line)
        level, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if not (next_level > level and _ATTRIBUTION.search(content)):
            lines.append((level, content))
        next_level = level if content.strip() else next_level

    unquoted_lines, passages = [], set()
    for level, block in groupby(reversed(lines), key=lambda line: line[0]):
        contents = [content for _, content in block]
        unquoted_lines += contents if level == 0 else []
        for passage in {*contents, *_SENTENCE_END.split("\n".join(contents))}:
            if normalized := " ".join(_WORD.findall(passage.casefold())):
                passages.add(
                    (
                        level,
                        xxhash.xxh3_64_intdigest(normalized.encode()) >> 1,
                        len(normalized),
                    )
                )
    return "\n".join(unquoted_lines).strip(), sorted(passages)


def thread_messages(messages: DataFrame) -> DataFrame:
    """Build ordered threads from messages with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns:
        One row per message: ``conv_id``, ``position``, ``turn``, ``role``, ``text`` with quotes
        removed, ``reply_to_turn``, ``thread_turn`` (the root's turn) and ``depth`` in the thread.
        Positions are zero-based and ordered by thread, then depth, so replies follow their parents.
    """
    key_expr = (
        "struct(conv_id, turn, role, xxhash64(coalesce(text, '')) AS content) AS key"
    )
    texts = messages.selectExpr(key_expr, "text")
    parsed = materialize(
        texts.mapInArrow(_parse_batches, f"{texts.schema.toDDL()}, {_PASSAGES_DDL}")
    )
    order_by = ["key.conv_id", asc_nulls_last("key.turn"), "key"]
    message_ids = materialize(
        _with_row_index(parsed.select("key").distinct(), order_by, "message")
    )

    hierarchy = _with_root_and_depth(
        materialize(_find_reply_parents(lookup(parsed, message_ids, "key")))
    )
    threaded = (
        message_ids.join(hierarchy, "message", "left")
        .withColumns(
            {"root": coalesce("root", "message"), "depth": zeroifnull("depth")}
        )
        .withColumn("conversation", struct("key.conv_id"))
    )
    for join_key, turn_col in (("parent", "reply_to_turn"), ("root", "thread_turn")):
        turns = message_ids.selectExpr(
            f"message AS {join_key}", f"key.turn AS {turn_col}"
        )
        threaded = lookup(threaded, turns, join_key, "left")
    return (
        _with_row_index(
            threaded, ["root", "depth", "message"], "position", per="conversation"
        )
        .join(parsed.select("key", "text").dropDuplicates(["key"]), "key")
        .select(
            "key.conv_id", "position", "key.turn", "key.role", "text", *_THREAD_COLUMNS
        )
    )


def build_chat_examples(
    threaded: DataFrame, n_messages: int = MESSAGES_PER_EXAMPLE
) -> DataFrame:
    """Collect the ordered ``messages`` (``role``, ``content``) for each conversation ``part``."""
    message = struct("role", col("text").alias("content")).alias("message")
    sorted_messages = sort_array(collect_list(struct("position", message)))["message"]
    part = floor(col("position") / n_messages).alias("part")
    return threaded.groupBy("conv_id", part).agg(sorted_messages.alias("messages"))


def _with_row_index(
    df: DataFrame, order_by: list, index_col: str, per: str | None = None
) -> DataFrame:
    numbered = running_total(
        df.withColumn("one", lit(1)), "one", order_by, index_col, per
    )
    return numbered.withColumn(index_col, col(index_col) - 1).drop("one")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        texts, passages = zip(*map(parse_message, batch["text"].to_pylist()))
        columns = {
            "text": pa.array(texts),
            "passages": pa.array(passages, _PASSAGES_ARROW_TYPE),
        }
        yield pa.record_batch({"key": batch["key"], **columns})


def _find_reply_parents(parsed: DataFrame) -> DataFrame:
    """Return a (``message``, ``parent``) row for each message that replies to an earlier one."""
    passages = parsed.select("key.conv_id", "message", inline("passages")).withColumn(
        "hash", struct("conv_id", "hash")
    )
    sources = (
        passages.filter("level = 0")
        .groupBy("hash")
        .agg(F.min("message").alias("source"))
    )
    level_window = Window.partitionBy("message").orderBy("level")
    return (
        lookup(passages.filter("level > 0").drop("conv_id"), sources, "hash")
        .filter("source < message")
        .groupBy("message", "level", "source")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message", "level")
        .agg(max_by("source", struct("chars", "source")).alias("source"))
        .withColumn("reply", coalesce(lag("source").over(level_window), "message"))
        .filter("source < reply")
        .groupBy("reply")
        .agg(expr("max_by(source, struct(reply = message, source)) AS parent"))
        .withColumnRenamed("reply", "message")
    )


def _with_root_and_depth(replies: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` by pointer jumping, doubling the hops covered per iteration."""
    hierarchy = replies.selectExpr("message", "parent", "parent AS root", "1L AS depth")
    while True:
        ancestors = hierarchy.selectExpr(
            "message AS root", "root AS higher", "depth AS further"
        )
        hierarchy = materialize(
            lookup(hierarchy, ancestors, "root", "left").selectExpr(
                "message",
                "parent",
                "coalesce(higher, root) AS root",
                "depth + zeroifnull(further) AS depth",
                "further <=> depth AS may_go_on",
            )
        )
        if hierarchy.filter("may_go_on").isEmpty():
            return hierarchy.drop("may_go_on")
