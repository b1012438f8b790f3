"""Chats from mailing lists and forums, where only its quotations tell which message a reply answers.

Each message is split into its own words and its quotations, level by level of `>`. The sentences and lines of
both are normalised and hashed, which survives re-wrapping and partial quoting, and a join on those hashes leads
from each quoted level to the message that said it. Words that several messages said are traced by a sweep over
their writers in order of time. The links form reply trees. These are cut into chains in which every turn answers
the one before it, and the chains become chats without the quotations. Everything is done with built-in functions.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_union,
    asc_nulls_first,
    btrim,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    format_string,
    inline,
    last,
    lead,
    length,
    lit,
    lower,
    min_by,
    nullif,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trialmart.functions.lists import evaluate_once
from trialmart.operators.joins import lookup_join
from trialmart.operators.ordering import with_row_numbers, with_running_totals_per_key
from trialmart.operators.rows import union_all
from trialmart.sources.scratch import materialize, materialize_with_metric

logger = logging.getLogger(__name__)

_SENTENCE_TERMINATORS = ".!?。！？"
_QUOTE_PREFIX_PATTERN = r"(?:\h*+>)*+"
# Code between fences of backticks or tildes. Only the marks before its first fence quote it; any others are code.
_FENCED_CODE_PATTERN = (
    rf"(?<quoted>{_QUOTE_PREFIX_PATTERN})\h*+(?<fence>`{{3,}}+|~{{3,}}+)[^`\n]*+"
    r"(?:\n\k<quoted>(?!\h*+\k<fence>).*+)*+\n\k<quoted>\h*+\k<fence>.*+"
)
# A line such as "On Monday, Sam wrote:" directly above a quotation that is nested deeper than the line itself.
_ATTRIBUTION_PATTERN = (
    rf"(?<marks>{_QUOTE_PREFIX_PATTERN}).*(?=:)(?<=(?:wrote|writes|said|schrieb|a écrit|escribió)\h?):\h*+\n"
    r"(?=(?:\k<marks>\h*\n)?\k<marks>\h*>)"
)


def _split_quote_blocks(messages: DataFrame) -> DataFrame:
    """Replace `text` by `blocks`: its runs of lines with the same number of quotation marks, as `level` and `text`."""

    def marks(line: Column) -> Column:
        return regexp_extract(line, f"^{_QUOTE_PREFIX_PATTERN}", 0)

    def without_marks(line: Column) -> Column:
        line_break = lit("\n")
        return substr(
            replace(
                concat(line_break, line), concat(line_break, marks(line)), line_break
            ),
            lit(2),
        )

    ended = concat(regexp_replace(nvl("text", lit("")), r"\r\n?", "\n"), lit("\n"))
    text = regexp_replace(
        ended, f"(?md)^(?:({_FENCED_CODE_PATTERN})|{_ATTRIBUTION_PATTERN})", "$1"
    )
    lines = regexp_extract_all(text, lit(f"(?d)({_FENCED_CODE_PATTERN}|.*+)\n"))
    levels = transform("lines", lambda line: regexp_count(marks(line), lit(">")))
    unmarked = transform("lines", without_marks)
    starts = "filter(sequence(0, size(levels)), i -> NOT get(levels, i) <=> get(levels, i - 1))"
    blocks = """transform(slice(starts, 1, size(starts) - 1), (start, n) -> struct(
        levels[start] AS level, array_join(slice(unmarked, start + 1, starts[n + 1] - start), '\\n') AS text))"""
    # Exploding an array of one binds its values. Inlined into the lambdas, they would be computed for every line.
    return (
        messages.withColumn("lines", lines)
        .select(
            *messages.columns,
            inline(array(struct(levels.alias("levels"), unmarked.alias("unmarked")))),
        )
        .withColumn("starts", expr(starts))
        .select(*messages.drop("text").columns, expr(blocks).alias("blocks"))
    )


def _get_levels_with_content(blocks: Column) -> Column:
    return array_distinct(
        F.filter(
            blocks, lambda block: block["text"].rlike(rf"[^\n{_SENTENCE_TERMINATORS}]")
        )["level"]
    )


def _normalize_blocks(blocks: Column) -> Column:
    """The blocks with only their letters, digits and ends of sentences. A level without any keeps its signs, in hex."""

    def reduce(block: Column) -> Column:
        text = regexp_replace(
            replace(lower(block["text"]), lit(" ")),
            rf"[^a-z\n{_SENTENCE_TERMINATORS}\p{{L}}\p{{N}}]+",
            "",
        )
        return struct(block["level"].alias("level"), text.alias("text"))

    def keep_signs(reduced: Column, worded_levels: Column) -> Column:
        def choose(block: Column, bare: Column) -> Column:
            signs = F.hex(regexp_replace(block["text"], r"(?U)\s+", ""))
            return when(array_contains(worded_levels, bare["level"]), bare).otherwise(
                bare.withField("text", signs)
            )

        return zip_with(blocks, reduced, choose)

    def complete(reduced: Column) -> Column:
        return evaluate_once(
            _get_levels_with_content(reduced),
            lambda levels: keep_signs(reduced, levels),
        )

    return evaluate_once(transform(blocks, reduce), complete)


def _hash_passages(block: Column) -> Column:
    """The `level`, `digest` and number of `letters` of each sentence and each line of a bare block."""

    def pieces(bare: Column) -> Column:
        sentences = transform(
            split(bare, rf"[{_SENTENCE_TERMINATORS}]|\n\n"),
            lambda sentence: replace(sentence, lit("\n")),
        )
        return array_remove(
            array_union(
                sentences,
                split(regexp_replace(bare, f"[{_SENTENCE_TERMINATORS}]", ""), "\n"),
            ),
            "",
        )

    def described(piece: Column) -> Column:
        digest = xxhash64(piece).alias("digest")
        letters = length(piece).alias("letters")
        return struct(block["level"].alias("level"), digest, letters)

    return transform(pieces(block["text"]), described)


def _hash_level_texts(blocks: Column) -> Column:
    """One more passage for the whole wording of each level of bare blocks. It is marked by having no `letters`."""

    def wording(level: Column) -> Column:
        text = array_join(
            F.filter(blocks, lambda block: block["level"] == level)["text"], ""
        )
        digest = xxhash64(
            lit(">"), regexp_replace(text, rf"[\n{_SENTENCE_TERMINATORS}]", "")
        )
        return struct(
            level.alias("level"), digest.alias("digest"), lit(0).alias("letters")
        )

    return transform(_get_levels_with_content(blocks), wording)


def _parse_messages(messages: DataFrame) -> DataFrame:
    def trimmed(block: Column) -> Column:
        return when(
            block["level"] == 0, nullif(btrim(block["text"], lit(" \t\n")), lit(""))
        )

    def passages(bare: Column) -> Column:
        return concat(flatten(transform(bare, _hash_passages)), _hash_level_texts(bare))

    return _split_quote_blocks(messages).select(
        *messages.drop("text").columns,
        array_join(transform("blocks", trimmed), "\n\n").alias("text"),
        array_max("blocks.level").alias("quote_levels"),
        evaluate_once(_normalize_blocks(col("blocks")), passages).alias("passages"),
    )


def _summarize_quoted_levels(passages: DataFrame, min_share: float) -> DataFrame:
    """One row per `message_no` and quoted `level`. If the level counts, `original` is where its words first stood.

    That is its source if it `is_certain`. `subject` is alike for quotations of the same words, and `nested` is the
    subject of the next level. Of the levels that count, this is number `step`, and `remaining` go from here inwards.
    `child` is the message that answered the level, where that is certain.
    """
    # One row per passage, so that a greeting that everybody writes and quotes does not pair them all.
    originals = (
        passages.filter("level = 0")
        .groupBy("channel", "digest")
        .agg(
            F.min("message_no").alias("writer"),
            (F.min("message_no") == F.max("message_no")).alias("sole"),
        )
    )
    votes = (
        lookup_join(
            passages.filter("level > 0"), originals, ["channel", "digest"], "left"
        )
        .groupBy(
            "message_no",
            "level",
            expr("if(writer < message_no, writer, NULL) AS original"),
        )
        .agg(
            expr("sum(if(sole, letters, 0)) AS telling"),
            expr("sum(letters) AS letters"),
            expr("max(if(letters = 0, digest, NULL)) AS wording"),
        )
    )
    merit = (
        "struct(original IS NOT NULL, wording IS NOT NULL, telling, letters, original)"
    )
    levels = (
        votes.repartition("message_no")
        .groupBy("message_no", "level")
        .agg(
            expr(f"max({merit}) AS best"),
            expr(
                "sum(letters) FILTER (WHERE original IS NOT NULL) / sum(letters) AS share"
            ),
            F.max("wording").alias("wording"),
        )
        .withColumn("original", when(col("share") >= min_share, col("best.original")))
        .withColumns(
            {
                "is_certain": col("best.telling") > 0,
                "subject": nvl("original", "wording"),
            }
        )
    )
    inwards = Window.partitionBy("message_no").orderBy("level")
    outer = inwards.rowsBetween(Window.unboundedPreceding, -1)
    above = last(
        when(col("original").isNotNull(), struct("original", "is_certain")), True
    ).over(outer)
    passed = F.count("original").over(outer)
    return levels.select(
        *levels.drop("best", "share", "wording").columns,
        lead("subject").over(inwards).alias("nested"),
        lead("original").over(inwards).alias("nested_original"),
        (row_number().over(inwards) == 1).alias("is_outermost"),
        (passed + 1).alias("step"),
        (F.count("original").over(Window.partitionBy("message_no")) - passed).alias(
            "remaining"
        ),
        when(above.isNull(), col("message_no"))
        .when(above["is_certain"], above["original"])
        .alias("child"),
    )


def _find_latest_source_candidates(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """For each quoted passage, the last `writer` before `child` in each of up to three queues.

    One holds all its writers (null), one those who answered the nested subject, and one those who quote nothing (0).
    A running count of a queue's writers tells which was the last, so writers and quotations are never paired up.
    """
    keys = ["channel", "digest", "queue"]
    writers = written.withColumn(
        "queue", expr("explode(array(NULL, nvl(answered, 0)))")
    )
    seekers = quoted.withColumn(
        "queue", expr("explode(nvl2(nested, array(NULL, nested, 0), array(NULL)))")
    )
    events = writers.selectExpr(*keys, "writer AS time", "writer").unionByName(
        seekers.selectExpr(*keys, "child AS time", "message_no", "level"),
        allowMissingColumns=True,
    )
    order = ["time", asc_nulls_first("writer"), "message_no", "level"]
    swept = with_running_totals_per_key(
        events, keys, order, nth=expr("nvl2(writer, 1, 0)")
    )
    numbered = swept.filter("writer IS NOT NULL").select(*keys, "nth", "writer")
    found = lookup_join(
        swept.filter("writer IS NULL").drop("writer"), numbered, [*keys, "nth"]
    )
    return found.select("message_no", "level", "writer")


def _match_candidate_passages(
    named: DataFrame, quoted: DataFrame, written: DataFrame
) -> DataFrame:
    """For each level and `named` candidate, every quoted passage that it wrote, also if somebody repeated it later.

    Each pair goes through the passages of whichever side has fewer. So neither a digest that quotes thousands of
    writers nor a long post that thousands quote is multiplied by the other side.
    """
    keys = ["message_no", "level"]
    digests = written.select("writer", "digest")
    sized = lookup_join(
        named, quoted.groupBy(*keys).agg(F.count("*").alias("quoted")), keys
    )
    sized = materialize(
        lookup_join(
            sized,
            written.groupBy("writer").agg(F.count("*").alias("written")),
            ["writer"],
        )
    )
    by_quotation = sized.filter("quoted <= written").join(
        quoted.select(*keys, "digest").distinct(), keys
    )
    tried = by_quotation.unionByName(
        sized.filter("quoted > written").join(digests, "writer")
    )
    return lookup_join(tried, written.drop("channel"), ["digest", "writer"]).join(
        quoted, [*keys, "digest"]
    )


def _resolve_quote_sources(
    levels: DataFrame, passages: DataFrame, answers: DataFrame
) -> DataFrame:
    """The source `reply_to` of each of the `levels`, whose words several messages may have written."""
    keys = ["message_no", "level"]
    quoted = materialize(
        lookup_join(
            passages.filter("level > 0"), levels.select(*keys, "child", "nested"), keys
        )
    )
    said = passages.filter("level = 0").selectExpr(
        "channel", "digest", "message_no AS writer"
    )
    said = lookup_join(
        said, quoted.select("channel", "digest").distinct(), ["channel", "digest"]
    ).distinct()
    written = materialize(lookup_join(said, answers, ["writer"], "left"))

    named = (
        _find_latest_source_candidates(quoted, written)
        .union(levels.select(*keys, "original"))
        .distinct()
    )
    scores = (
        _match_candidate_passages(named, quoted, written)
        .groupBy(*keys, "writer", "answered")
        .agg(
            F.sum("letters").alias("letters"), expr("bool_or(letters = 0) AS is_whole")
        )
    )
    most_letters = F.max("letters").over(Window.partitionBy(*keys))
    scores = scores.withColumn(
        "wrote_most", col("is_whole") | (col("letters") == most_letters)
    )
    fit = """CASE WHEN nested IS NULL THEN 0 WHEN answered = nested THEN 2
        WHEN answered IS NULL AND writer > nvl(nested_original, 0) THEN 1 ELSE 0 END"""
    best = expr(
        f"max_by(writer, struct(writer < child, wrote_most, {fit}, is_whole, writer)) AS reply_to"
    )
    return scores.join(levels, keys).groupBy(*keys, "step", "child").agg(best)


def _find_reply_parents(parsed: DataFrame, min_share: float) -> DataFrame:
    """Each `message_no` that has a parent, with that parent as `reply_to`. A parent is always the earlier one."""
    passages = parsed.select("channel", "message_no", inline("passages"))
    levels = materialize(_summarize_quoted_levels(passages, min_share))
    answers = levels.filter("is_outermost").selectExpr(
        "message_no AS writer", "subject AS answered"
    )
    reaches = levels.filter("is_outermost").selectExpr(
        "message_no AS child", "remaining AS reach"
    )
    counted = levels.filter("original IS NOT NULL")

    # Each level also says whom the level above it answered, in case that message's own quotation is gone. Its source
    # precedes that message, so a level in doubt waits for the one above, and is skipped if that quotes as deep itself.
    links = []
    ready = counted.filter("child IS NOT NULL")
    while True:
        links.append(
            ready.filter("is_certain").selectExpr(
                "child", "step", "original AS reply_to"
            )
        )
        doubtful = lookup_join(
            ready.filter("NOT is_certain"), reaches, ["child"], "left"
        )
        doubtful, count = materialize_with_metric(
            doubtful.filter("step = 1 OR remaining > nvl(reach, 0)"), F.count("*")
        )
        if not count:
            break
        chosen = materialize(_resolve_quote_sources(doubtful, passages, answers))
        links.append(chosen.select("child", "step", "reply_to"))
        below = chosen.selectExpr("message_no", "step + 1 AS step", "reply_to AS child")
        ready = (
            counted.filter("child IS NULL")
            .drop("child")
            .join(below, ["message_no", "step"])
        )
    parent = expr("max_by(reply_to, struct(step = 1, reply_to)) AS reply_to")
    return (
        union_all(links)
        .filter("reply_to < child")
        .groupBy(col("child").alias("message_no"))
        .agg(parent)
    )


def _assign_conversations(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Place `messages` in their `conversation` and `chain`. Every pass doubles the distance that each has climbed."""
    answered = replies.selectExpr(
        "reply_to AS message_no", "false AS is_leaf"
    ).distinct()
    first_choice = expr(
        "min_by(message_no, struct(nvl(is_leaf, true), is_empty, message_no)) AS message_no"
    )
    candidates = replies.join(messages, "message_no").join(
        answered, "message_no", "left"
    )
    heirs = candidates.groupBy("reply_to").agg(first_choice)
    linked = messages.drop("is_empty").join(replies, "message_no", "left")
    state = linked.join(
        heirs.selectExpr("message_no", "true AS continues"), "message_no", "left"
    ).selectExpr(
        *linked.columns,
        "nvl(reply_to, message_no) AS conversation",
        "nvl2(reply_to, 1L, 0L) AS depth",
        "if(continues, NULL, message_no) AS chain",
        "0L AS position",
        "reply_to IS NULL AS done",
    )
    while True:
        state, climbing = materialize_with_metric(state, count_if(~col("done")))
        if not climbing:
            return state.drop("done")
        above = state.selectExpr(
            "message_no", "struct(conversation, depth, chain, position, done)"
        )
        climbed = lookup_join(
            state.filter("NOT done"),
            above.toDF("conversation", "above"),
            ["conversation"],
        ).selectExpr(
            *linked.columns,
            "above.conversation",
            "depth + above.depth",
            "nvl(chain, above.chain)",
            "nvl2(chain, position, depth + above.position)",
            "above.done",
        )
        state = state.filter("done").union(climbed)


def link_replies(messages: DataFrame, *, min_share: float = 0.25) -> DataFrame:
    """Arrange `messages` (`channel`, `sent`, `role`, `text`) into conversations; one row per message.

    `text` loses its quotations and the lines that introduce them; fenced code stays whole. Added are `message_no`
    (from 1, by channel and `sent`), `quote_levels`, `reply_to`, `conversation` (the number of its first message),
    `depth`, `chain` (likewise) and `position` in that (from 0). A chain goes on with the earliest reply that was
    answered in turn, else with the earliest, empty ones last; every other reply opens a chain of its own.

    Quotations are looked up in their own channel. A level counts if at least `min_share` of it is found in earlier
    messages. It is credited to a message with just that wording, else to the one that alone wrote most of it. Where
    several wrote the words, the latest writers of each passage are compared with the first: by how much of the level
    they wrote, then by whether they answered what the next level quotes, then by wording; ties go to the later. A
    message answers its outermost level that counts, and without one starts a conversation.

    A turn without letters or digits is recognised by its signs. An empty or null one cannot be quoted, so its reply
    answers the next level instead. Null is a channel like any other and the earliest time. Equal times are ordered
    by role and by a hash of the text, and a repeated row is another message.
    """
    keys = ["channel", "sent", "role"]
    parsed = _parse_messages(
        messages.select(*keys, xxhash64("text").alias("text_hash"), "text")
    )
    parsed = materialize(
        parsed.selectExpr(
            "*", "monotonically_increasing_id() AS row_id", "text = '' AS is_empty"
        )
    )
    numbered = with_row_numbers(
        parsed.drop("text", "quote_levels"),
        [*keys, "text_hash", "row_id"],
        "message_no",
    )
    replies, reply_count = materialize_with_metric(
        _find_reply_parents(numbered, min_share), F.count("*")
    )
    if not reply_count:
        logger.warning(
            "no message quotes an earlier one, so each is a conversation of its own"
        )
    placed = _assign_conversations(
        numbered.select("message_no", "row_id", "is_empty"), replies
    )
    return (
        parsed.drop("passages", "text_hash", "is_empty")
        .join(placed, "row_id")
        .drop("row_id")
    )


def format_chats(
    linked: DataFrame, *, max_turns: int = 64, template: str = "<|%s|>\n%s<|end|>\n"
) -> DataFrame:
    """Turn each chain of `link_replies` into a chat, filling `template` with the role and text of each message.

    A chain is cut into parts of `max_turns`, so none has to fit into one row. The columns are `channel`,
    `conversation`, `chain`, `part` (from 0), `reply_to` (the message that the first turn answers, if any), `turns`,
    and the `chat` itself. A null role is written as `unknown`.
    """
    turn = struct(
        "position",
        format_string(template, nvl("role", lit("unknown")), "text").alias("turn"),
    )
    parts = linked.groupBy(
        "channel", "conversation", "chain", expr(f"position div {max_turns} AS part")
    ).agg(
        min_by("reply_to", "position").alias("reply_to"),
        F.count("*").alias("turns"),
        collect_list(turn).alias("chat"),
    )
    return parts.withColumn("chat", array_join(sort_array("chat")["turn"], ""))
