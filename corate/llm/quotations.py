"""Reconstructs conversation threads from quoted text, using only built-in Spark functions.

A line's *level* is its number of leading ``>`` markers. Lines at the same level are joined and split
into *passages* at sentence and paragraph boundaries, so a quote still matches after it is rewrapped
or trimmed. Passages are compared by a hash that ignores case and punctuation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_sort,
    asc_nulls_last,
    btrim,
    coalesce,
    collect_list,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from corate.operators.ranking import number_rows
from corate.operators.skew import look_up
from corate.sources.scratch import (
    counted,
    materialize,
    materialize_with_metrics,
    materialize_result,
    release,
)

# Occurrences of a passage are bucketed into ranges of this many messages to avoid skewed partitions.
STRETCH_MESSAGES = 4096

_MARKS = r"^[ \t>]*"
_ATTRIBUTION = r"(?i)\b(wrote|writes|said|schrieb|a écrit|escribió)\s?:\s*$"
_PASSAGE_END = r"(?<=[.!?])\s+|(?<=[。！？])|\n\s*\n"


def thread_messages(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Thread ``message_id, sent_at, role, text`` rows into conversations and strip quoted text.

    A quoted passage is attributed to the latest earlier message that contains it unquoted, within
    the same value of the ``scope`` column if given. A message's parent is the one it quotes most at
    the outermost level with a known source; ties go to the later message. Output columns:

    * ``conversation``: a numeric thread ID, with the message's zero-based ``position`` in the
      thread, ordered by ``depth`` from the root message and then by time.
    * ``message_id, parent_id, role`` and the ``text`` without quotes or their "... wrote:" lines.
    * ``quote_levels``: the maximum quote nesting depth.

    Rows are deduplicated. Timestamp ties are broken by ID, and null timestamps sort last. Null IDs
    and roles are preserved, and null text is treated as empty. A message with no matched quote
    starts a conversation. Other columns are ignored, and empty input produces an empty result.
    """

    def job() -> DataFrame:
        parsed = materialize(_parse_messages(messages, scope))
        numbered = _number_messages(parsed)
        passages = look_up(
            parsed.select("row", "passages"),
            numbered.select("row", "n"),
            ["row"],
            ["row"],
        )
        replies = _find_parents(passages.selectExpr("n", "inline(passages)"))
        positions = _assign_positions(
            _resolve_ancestry(numbered.select("n").join(replies, "n", "left"))
        )
        parent_ids = numbered.selectExpr("n as parent", "message_id as parent_id")
        positions = look_up(positions, parent_ids, ["parent"], ["n"], "left").join(
            numbered.select("n", "row"), "n"
        )
        threaded = positions.join(parsed, "row")
        return threaded.select(
            "conversation",
            "position",
            "depth",
            "message_id",
            "parent_id",
            "role",
            "text",
            "quote_levels",
        )

    return materialize_result(messages.sparkSession, job)


def build_transcripts(threaded: DataFrame, max_turns: int = 256) -> DataFrame:
    """Return ``conversation, part, turns``, with up to ``max_turns`` ordered ``role, text`` turns per part."""
    parts = threaded.groupBy(
        "conversation", expr(f"position div {max_turns}").alias("part")
    )
    sorted_turns = array_sort(collect_list(struct("position", "role", "text")))
    return parts.agg(
        transform(sorted_turns, lambda turn: turn.dropFields("position")).alias("turns")
    )


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Materialize one ``row`` per distinct message with its chronological number ``n``, without sorting text."""
    deduplicated = parsed.groupBy("sent_at", "message_id", "content").agg(
        F.min("row").alias("row")
    )
    numbered = number_rows(
        deduplicated, [asc_nulls_last("sent_at"), "message_id", "content"], "n"
    )
    return counted(numbered.select("row", "n", "message_id"))


def _parse_messages(messages: DataFrame, scope: str | None) -> DataFrame:
    """Extract each message's unquoted ``text`` and distinct ``passages`` (``level, passage, length``)."""

    def parse_line(text: Column) -> Column:
        level = regexp_count(regexp_extract(text, _MARKS, 0), lit(">"))
        return struct(level.alias("level"), text.alias("text"))

    def is_content(line: Column, index: Column) -> Column:
        next_line = get("lines", index + 1)
        after_next = get("lines", index + 2)
        next_level = when(
            next_line["text"].rlike(f"{_MARKS}$"), after_next["level"]
        ).otherwise(next_line["level"])
        return ~(
            coalesce(next_level > line["level"], lit(False))
            & line["text"].rlike(_ATTRIBUTION)
        )

    def extract_passages(level: Column) -> Column:
        def to_passage_struct(passage_text: Column) -> Column:
            passage_hash = xxhash64("scope", passage_text)
            return struct(
                level.alias("level"),
                passage_hash.alias("passage"),
                length(passage_text).alias("length"),
            )

        def get_text_at_level(line: Column) -> Column:
            return when(
                line["level"] == level, regexp_replace(line["text"], _MARKS, "")
            ).otherwise("")

        passages = split(
            lower(array_join(transform("lines", get_text_at_level), "\n")), _PASSAGE_END
        )
        normalised = transform(
            passages, lambda text: regexp_replace(text, r"[^\p{L}\p{N}]+", "")
        )
        return transform(
            array_remove(array_distinct(normalised), ""), to_passage_struct
        )

    text = coalesce("text", lit("")).alias("text")
    scope_hash = xxhash64(scope or lit(0)).alias("scope")
    df = messages.select("message_id", "sent_at", "role", text, scope_hash)
    df = df.withColumn("lines", transform(split("text", r"\r\n|\r|\n"), parse_line))
    df = df.withColumn("lines", F.filter("lines", is_content))
    unquoted_text = array_join(
        F.filter("lines", lambda line: line["level"] == 0)["text"], "\n"
    )
    return df.select(
        monotonically_increasing_id().alias("row"),
        "message_id",
        "sent_at",
        "role",
        xxhash64("role", "text", "scope").alias("content"),
        btrim(unquoted_text, lit(" \t\n")).alias("text"),
        array_max("lines.level").alias("quote_levels"),
        flatten(transform(array_distinct("lines.level"), extract_passages)).alias(
            "passages"
        ),
    )


def _find_parents(occurrences: DataFrame) -> DataFrame:
    """Return ``n, parent`` for each message with a quote that matches an earlier message."""
    occurrences = occurrences.withColumns(
        {
            "stretch": expr(f"n div {STRETCH_MESSAGES}"),
            "author": expr("if(level = 0, n, null)"),
        }
    )
    bucket_window = (
        Window.partitionBy("passage")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = occurrences.groupBy("passage", "stretch").agg(
        F.max("author").alias("author")
    )
    # Seed each bucket with the latest source message from earlier buckets, as an extra row that sorts first.
    seeds = buckets.withColumns(
        {"author": F.max("author").over(bucket_window), "n": lit(0), "level": lit(0)}
    )
    message_window = (
        Window.partitionBy("passage", "stretch")
        .orderBy("n")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    quotes = occurrences.unionByName(
        seeds.filter("author is not null"), allowMissingColumns=True
    )
    quotes = quotes.withColumn("parent", F.max("author").over(message_window)).filter(
        "level > 0 and parent is not null"
    )
    quote_lengths = quotes.groupBy("n", "level", "parent").agg(
        F.sum("length").alias("length")
    )
    return quote_lengths.groupBy("n").agg(
        expr("max(struct(-level, length, parent)).parent as parent")
    )


def _resolve_ancestry(parents: DataFrame) -> DataFrame:
    """Add ``conversation`` and ``depth`` by pointer jumping, doubling the distance covered each iteration."""
    state = parents.selectExpr(
        "n",
        "parent",
        "coalesce(parent, n) as conversation",
        "if(parent is null, 0L, 1L) as depth",
        "parent is null as done",
    )
    state, metrics = materialize_with_metrics(state, n_open="count_if(not done)")
    while metrics["n_open"]:
        ancestors = state.selectExpr(
            "n as via", "conversation", "depth as further", "done"
        )
        pending = state.filter("not done").selectExpr(
            "n", "parent", "conversation as via", "depth"
        )
        updated = look_up(pending, ancestors, ["via"], ["n"]).withColumn(
            "depth", expr("depth + further")
        )
        previous_state = state
        next_state = state.filter("done").union(updated.select(*state.columns))
        state, metrics = materialize_with_metrics(
            next_state, n_open="count_if(not done)"
        )
        release(previous_state)
    return state.drop("done")


def _assign_positions(ancestry: DataFrame) -> DataFrame:
    """Add each message's ``position``. Global row numbering distributes large conversations across tasks."""
    numbered = materialize(
        number_rows(ancestry, ["conversation", "depth", "n"], "position")
    )
    root_offsets = counted(
        numbered.filter("depth = 0").selectExpr("conversation", "position as first")
    )
    with_offsets = look_up(numbered, root_offsets, ["conversation"], ["n"])
    return with_offsets.withColumn("position", expr("position - first")).drop("first")
