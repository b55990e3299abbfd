"""Reconstruct conversation threads from the quoted text in email and forum messages.

These messages often lack reply headers, but quote parts of their parent with one ">" prefix per nesting level.
Quoted passages are normalised, hashed and joined to their source messages. Replies are then ordered and their
quotes stripped, so that quoted passages are not duplicated in the training data.

Input columns are `message_id`, `role`, `text`, `sent` (any orderable type) and `topic` (e.g. a mailing list or
subject). Messages are linked only within a topic; null is treated as a regular topic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roadpulse.functions.numbers import deterministic_random
from roadpulse.llm.frames import ASCII_WHITESPACE, materialise
from roadpulse.operators.unions import union_all
from roadpulse.sources.storage import scratch_folder

# Occurrences of a frequent passage are range-partitioned into periods of about this many rows. Periods are larger
# if that would need more than `MAX_BOUNDARIES` boundaries in total, which bounds the broadcast sizes.
ROWS_PER_PERIOD = 256
MAX_BOUNDARIES = 8191

# Possessive quantifiers avoid backtracking and stack growth on long texts.
_PARAGRAPH_PATTERN = r"(?md)^(>*+).++(?:\n\1[^>\n].*+)*+"
_QUOTED_LINE_PATTERN = r"(?md)^(?:.*\bwrote:[ \t]*+\n++)?[ \t]*+>.*+\n*+"
_SENTENCE_TERMINATORS = ".!?。！？"
_IGNORED_CHARS_PATTERN = rf"[^a-z\p{{L}}\p{{M}}\p{{N}}\n{_SENTENCE_TERMINATORS}]++"

# Votes are integers so that their sums do not depend on row order.
_VOTES_PER_CHARACTER = 1000


def _message_key() -> Column:
    """Build a key that sorts messages by send time, nulls last, and is equal only for duplicate rows."""
    content_hash = xxhash64(isnull("topic"), "topic", isnull("role"), "role", "text")
    return struct(
        isnull("sent").alias("is_undated"),
        "sent",
        "message_id",
        content_hash.alias("content"),
    )


def _normalise_newlines() -> Column:
    return replace(coalesce("text", lit("")), lit("\r\n"), lit("\n"))


def _extract_passages(messages: DataFrame, min_length: int) -> DataFrame:
    """Return one row per `message` with its `passages`: hash, `length` and quote `depth` (0 for unquoted text).

    Both sentences and lines are passages, because sentences still match after rewrapping and lines still match
    when a quote is trimmed mid-sentence. Case, punctuation and whitespace are ignored.
    """

    def parse_paragraph(paragraph: Column) -> Column:
        sentences = split(
            regexp_replace(paragraph, _IGNORED_CHARS_PATTERN, ""),
            f"[{_SENTENCE_TERMINATORS}]",
        )
        return struct(
            length(regexp_extract(paragraph, "^>*", 0)).alias("depth"),
            sentences.alias("sentences"),
        )

    def hash_passages(paragraph: Column) -> Column:
        def build_passage(text: Column) -> Column:
            hash_and_length = xxhash64("topic", text).alias("passage"), length(
                text
            ).alias("length")
            return struct(*hash_and_length, paragraph["depth"].alias("depth"))

        sentences = transform(
            paragraph["sentences"], lambda sentence: replace(sentence, lit("\n"))
        )
        lines = split(concat_ws("", paragraph["sentences"]), "\n")
        return transform(array_union(sentences, lines), build_passage)

    # Remove spaces and tabs so that a line's leading quote markers are contiguous regardless of their spacing.
    normalised = lower(replace(replace(_normalise_newlines(), lit(" ")), lit("\t")))
    paragraphs = transform(
        regexp_extract_all(normalised, lit(_PARAGRAPH_PATTERN), 0), parse_paragraph
    )
    passages = F.filter(
        flatten(transform(paragraphs, hash_passages)),
        lambda x: x["length"] >= max(min_length, 1),
    )
    return messages.select(
        _message_key().alias("message"), passages.alias("passages")
    ).dropDuplicates(["message"])


def _assign_periods(occurrences: DataFrame, scratch: str) -> DataFrame:
    """Add `period`, a range partition index over `message` within each passage, or null if the passage is not split.

    Boundaries are sampled by hash, so a passage's number of periods is proportional to its row count.
    """
    sample_rate = min(1 / ROWS_PER_PERIOD, MAX_BOUNDARIES / max(occurrences.count(), 1))
    candidates = occurrences.select(
        "passage", "message", deterministic_random("passage", "message").alias("draw")
    )
    sample = (
        candidates.filter(col("draw") < sample_rate)
        .orderBy("draw")
        .limit(MAX_BOUNDARIES)
    )
    bounds = materialise(
        sample.groupBy("passage").agg(
            sort_array(collect_list("message")).alias("cuts")
        ),
        scratch,
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get("cuts", index + step - 1) <= col("message"), index + step
        ).otherwise(index)

    step_sizes = lit([2**bit for bit in reversed(range(MAX_BOUNDARIES.bit_length()))])
    period = when(isnotnull("cuts"), aggregate(step_sizes, lit(0), binary_search_step))
    return (
        occurrences.join(broadcast(bounds), "passage", "left")
        .withColumn("period", period)
        .drop("cuts")
    )


def _resolve_quote_sources(occurrences: DataFrame) -> DataFrame:
    """Resolve each quoted passage to its `source`, the latest earlier message that contains it unquoted.

    `n_authors` counts all unquoted occurrences of the passage. Each period is scanned in one sorted pass, and
    needs only the latest author and the author count from the other periods.
    """
    author = when(col("depth") == 0, col("message"))
    periods = occurrences.filter("period is not null").groupBy("passage", "period")
    by_passage = Window.partitionBy("passage")
    period_stats = periods.agg(
        F.max(author).alias("last"), count(author).alias("count")
    ).select(
        "passage",
        "period",
        F.max("last")
        .over(by_passage.orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
        .alias("last_before"),
        F.sum("count").over(by_passage).alias("n_in_all"),
    )
    # Sort a message's quotes before its unquoted text so that it is never its own source.
    by_period = Window.partitionBy("passage", "period").orderBy(
        "message", desc("depth")
    )
    running, full = (
        by_period.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    scanned = occurrences.withColumns(
        {"last_here": F.max(author).over(running), "n_here": count(author).over(full)}
    )
    quotes = scanned.filter("depth > 0").join(
        broadcast(period_stats), ["passage", "period"], "left"
    )
    source_cols = {
        "source": coalesce("last_here", "last_before"),
        "n_authors": coalesce("n_in_all", "n_here"),
    }
    return (
        quotes.withColumns(source_cols)
        .filter("source is not null")
        .select("message", "depth", "length", *source_cols)
    )


def _find_parent_messages(passages: DataFrame, scratch: str) -> DataFrame:
    """Return the `parent` of each `message` that quotes an earlier one, and the `quote_depth` of the match."""
    quotes = _resolve_quote_sources(
        _assign_periods(passages.select("message", inline("passages")), scratch)
    )
    votes = quotes.groupBy("message", "depth", "source").agg(
        expr(f"sum(bigint(length) * {_VOTES_PER_CHARACTER} div n_authors) as votes")
    )
    best = votes.groupBy("message").agg(
        F.max(struct(-col("depth"), "votes", "source", "depth")).alias("best")
    )
    return best.selectExpr(
        "message", "best.source as parent", "best.depth as quote_depth"
    )


def _assign_turns(parents: DataFrame, scratch: str) -> DataFrame:
    """For each first reply, find the root (`opener`) of its chain of first replies and its distance from it (`turn`).

    Pointer jumping doubles the distance covered in each iteration. Chains never branch, so there are no hot join keys.
    """
    first_replies = parents.groupBy("parent").agg(F.min("message").alias("message"))
    active = materialise(
        first_replies.selectExpr("message", "parent as opener", "1L as turn"), scratch
    )
    resolved = [active.limit(0)]
    while not active.isEmpty():
        pointers = union_all([active, *resolved]).toDF(
            "opener", "further", "turns_further"
        )
        # Once only long chains remain, Spark can broadcast their keys and avoid shuffling the resolved rows.
        ancestors = pointers.join(active, "opener", "left_semi")
        updated = active.join(ancestors, "opener", "left").selectExpr(
            "message",
            "coalesce(further, opener) as opener",
            "turn + coalesce(turns_further, 0) as turn",
            "turns_further <=> turn as may_go_on",
        )
        updated = materialise(updated, scratch)
        active = materialise(updated.filter("may_go_on").drop("may_go_on"), scratch)
        resolved.append(updated.filter("not may_go_on").drop("may_go_on"))
    return union_all(resolved)


def link_replies(messages: DataFrame, min_length: int = 12) -> DataFrame:
    """Link each message to its parent, assign its conversation and turn, and strip its quotes.

    A quoted passage of at least `min_length` letters and digits is matched to the latest earlier message that
    contains it unquoted. The parent is chosen at the shallowest quote depth with a match, which skips over missing
    messages. At that depth, each passage's vote is its length divided by its number of authors, which downweights
    signatures. Ties go to the later message.

    A message's first reply continues its conversation. Each later reply starts a new one, whose first `parent_id`
    is the branch point, so every message appears once. Returns `conversation_id` (the first message's id), `turn`
    (zero-based), `message_id`, `parent_id`, `quote_depth`, `topic`, `role`, `text` and `opener` (a key that
    identifies the conversation even when ids are null or duplicated).

    Quoted lines, any preceding "... wrote:" line, and leading and trailing whitespace are removed. Text is never
    truncated, and null text is treated as empty. Messages are ordered by `sent`, nulls last, then by id. Duplicate
    rows count as one message. Other columns are ignored, and empty input produces an empty result.
    """
    with scratch_folder(messages.sparkSession) as scratch:
        parents = materialise(
            _find_parent_messages(
                materialise(_extract_passages(messages, min_length), scratch), scratch
            ),
            scratch,
        )
        links = materialise(
            parents.join(_assign_turns(parents, scratch), "message", "left")
        )
    unquoted_text = btrim(
        regexp_replace(_normalise_newlines(), _QUOTED_LINE_PATTERN, ""),
        lit(ASCII_WHITESPACE),
    )
    cleaned = messages.select(
        _message_key().alias("message"), "topic", "role", unquoted_text.alias("text")
    )
    linked = cleaned.dropDuplicates(["message"]).join(links, "message", "left")
    return linked.withColumn("opener", coalesce("opener", "message")).selectExpr(
        "opener.message_id as conversation_id",
        "coalesce(turn, 0) as turn",
        "message.message_id",
        "parent.message_id as parent_id",
        "quote_depth",
        "topic",
        "role",
        "text",
        "opener",
    )


def build_chat_records(linked: DataFrame, turns_per_record: int = 256) -> DataFrame:
    """Group `link_replies` output into records with `messages`, a list of `role` and `content` in reply order.

    To bound row size, conversations longer than `turns_per_record` are split into records numbered by `part`.
    `replies_to` is the parent of a record's first message, and `message_ids` lists the messages in the record.
    """
    part = expr(f"turn div {turns_per_record:d} as part")
    turn = struct(
        "turn",
        "message_id",
        "parent_id",
        struct("role", col("text").alias("content")).alias("said"),
    )
    records = linked.groupBy("opener", "topic", part).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return records.selectExpr(
        "opener.message_id as conversation_id",
        "part",
        "topic",
        "turns[0].parent_id as replies_to",
        "turns.message_id as message_ids",
        "turns.said as messages",
    )
