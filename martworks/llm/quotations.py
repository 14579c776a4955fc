"""Reconstruct reply threads from the quoted text in messages, and strip the quotes.

Lines are grouped by their `>` quote depth. The lines and sentences of each group are normalised
and hashed, and quoted hashes are joined to the message they first appeared in unquoted. The
resulting reply tree is ordered depth-first.

Small conversations are shuffled once, then joined and ordered within a single task. Larger ones are
distributed across the cluster: hashes are matched with shuffle joins, and the tree is ordered by
list ranking its Euler tour. Both paths produce the same rows.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    nvl,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from martworks.llm.columns import apply_row_udf, text_or_empty, with_struct_fields
from martworks.operators.joins import broadcast_if_small, lookup_join
from martworks.operators.windows import apply_ordered_window
from martworks.storage import materialize

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]{0,3}>)*+")
# The attribution line email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r".{0,200}\b(?:wrote|writes|schrieb\b.{0,100}|a écrit|escribió)\s?:\s*"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|[。！？]")
_WORD_PATTERN = re.compile(r"\w+")

_PARSED_MESSAGE_SCHEMA = """
    text string, quote_depth int, passages array<struct<level: int, hash: long, length: int>>
"""
_THREAD_SCHEMA = """array<struct<
    number: int, text: string, depth: long, parent: int, parent_position: long, link: string,
    quote_depth: int
>>"""

# Per-message overhead, on top of role and text, when estimating a conversation's size.
_MESSAGE_BYTES = 100


def _extract_passages(lines: list[str]) -> set[str]:
    """Return the lines and sentences, normalised to lowercase words.

    Sentences are included because they still match after lines are rewrapped.
    """
    parts = [*lines, *_SENTENCE_END_PATTERN.split(" ".join(lines))]
    return {" ".join(_WORD_PATTERN.findall(part.casefold())) for part in parts} - {""}


def _split_quote_prefixes(text: str) -> Iterator[tuple[str, str]]:
    """Yield (quote prefix, line) pairs. In fenced code, `>` is a prompt or operator, not a quote."""
    in_code = False
    for line in text.split("\n"):
        in_code ^= line.startswith("```") and line.count("```") == 1
        yield "" if in_code else _QUOTE_PREFIX_PATTERN.match(line)[0], line


def _parse_message(text: str) -> tuple:
    """Return a message's unquoted text, maximum quote depth and hashed passages.

    Unquoted passages have level 0.
    """
    prefixed_lines = _split_quote_prefixes(text)
    blocks = [
        (level, [line[len(prefix) :] for prefix, line in lines])
        for level, lines in itertools.groupby(
            prefixed_lines, lambda entry: entry[0].count(">")
        )
    ]
    unquoted_blocks, passages = [], set()
    for (level, lines), (next_level, _) in itertools.pairwise([*blocks, (0, [])]):
        last_non_blank = max(
            (idx for idx, line in enumerate(lines) if line.strip()), default=0
        )
        if next_level > level and _ATTRIBUTION_PATTERN.fullmatch(lines[last_non_blank]):
            lines = lines[:last_non_blank]
        passages.update((level, passage) for passage in _extract_passages(lines))
        if level == 0 and (block_text := "\n".join(lines).strip("\r\n")).strip():
            unquoted_blocks.append(block_text)
    hashed = [
        (level, xxhash.xxh3_64_intdigest(p) >> 1, len(p)) for level, p in passages
    ]
    return "\n".join(unquoted_blocks), max(level for level, _ in blocks), sorted(hashed)


def _find_thread_parents(passages: Sequence[list[tuple]]) -> list[tuple]:
    """Return each message's parent and link type, using the same rules as `_find_quoted_parents`."""
    sources_by_hash = defaultdict(list)
    parent_candidates = defaultdict(list)
    for message_idx, message_passages in enumerate(passages):
        for level, digest, _ in message_passages:
            if level == 0:
                sources_by_hash[digest].append(message_idx)

    for message_idx, message_passages in enumerate(passages):
        scores = defaultdict(dict)
        for level, digest, length in message_passages:
            if (
                level > 0
                and digest in sources_by_hash
                and (source := sources_by_hash[digest][0]) < message_idx
            ):
                unique_length, total_length, _ = scores[level].get(
                    source, (0, 0, source)
                )
                unique_length += length if len(sources_by_hash[digest]) == 1 else 0
                scores[level][source] = unique_length, total_length + length, source
        best_sources = (max(scores[level].values())[-1] for level in sorted(scores))
        for nesting, (child, parent) in enumerate(
            itertools.pairwise([message_idx, *best_sources])
        ):
            if parent < child:
                parent_candidates[child].append((nesting, parent))

    parents = [
        (None, None),
        *((prev_idx, "sequence") for prev_idx in range(len(passages) - 1)),
    ]
    for child, candidates in parent_candidates.items():
        nesting, parent = min(
            candidates, key=lambda candidate: (candidate[0], -candidate[1])
        )
        parents[child] = parent, "nested quote" if nesting else "quote"
    return parents


def _build_thread(texts: list[str]) -> list[tuple]:
    """Return a conversation's messages in depth-first reply order, given `texts` in turn order."""
    unquoted_texts, quote_depths, passages = zip(
        *map(_parse_message, texts), strict=True
    )
    parents = _find_thread_parents(passages)
    replies = defaultdict(list)
    for message_idx, (parent, _) in enumerate(parents):
        replies[parent].append(message_idx)

    ordered, stack = [], [(0, 0, None)]
    while stack:
        idx, depth, parent_position = stack.pop()
        stack += [(reply, depth + 1, len(ordered)) for reply in reversed(replies[idx])]
        parent, link = parents[idx]
        ordered.append(
            (
                idx,
                unquoted_texts[idx],
                depth,
                parent,
                parent_position,
                link,
                quote_depths[idx],
            )
        )
    return ordered


def _link_within_tasks(messages: DataFrame) -> DataFrame:
    """Link and order conversations that are each small enough to aggregate into a single row."""
    message = struct("unplaced", "turn", "role", "tie", "text")
    threads = messages.groupBy("conversation").agg(
        sort_array(collect_set(message)).alias("given")
    )
    threads = threads.select(
        "conversation",
        col("given.turn").alias("turns"),
        col("given.role").alias("roles"),
        apply_row_udf(_build_thread, _THREAD_SCHEMA, col("given.text")).alias("thread"),
    )

    def enrich_message(entry: Column, position: Column) -> Column:
        return (
            entry.withField("position", position.cast("long"))
            .withField("turn", get("turns", entry["number"]))
            .withField("role", get("roles", entry["number"]))
            .withField("parent_turn", get("turns", entry["parent"]))
            .dropFields("number", "parent")
        )

    return threads.select("conversation", inline(transform("thread", enrich_message)))


def _message_key(number: Column | str) -> Column:
    """Build the composite (`conversation`, `number`) key of a message or Euler tour step."""
    number = col(number) if isinstance(number, str) else number
    return when(number.isNotNull(), struct("conversation", number.alias("number")))


def _find_quoted_parents(messages: DataFrame) -> DataFrame:
    """Return (`message`, `parent`, `link`) for messages whose parent can be inferred from quotes.

    Each quote level is attributed to the earlier message that contributed most of its text, ranked
    first by passages with a unique source. The shallowest level identifies the message's own parent.
    Each deeper level identifies the parent of the previous level's source, and is used only if that
    source has no matched quotes of its own.
    """
    passages = messages.select("conversation", "number", inline("passages"))
    passages = passages.withColumn("passage", xxhash64("conversation", "hash"))
    passage_sources = passages.filter(col("level") == 0).groupBy("passage")
    passage_sources = passage_sources.agg(
        F.min("number").alias("source"), (count("*") == 1).alias("is_sure")
    )
    is_earlier = col("source") < col("number")
    unique_length = F.sum(when(col("is_sure"), col("length")).otherwise(0))
    quote_chains = (
        lookup_join(
            passages.filter(col("level") > 0),
            passage_sources,
            "passage",
            "inner",
            is_earlier,
        )
        .groupBy("conversation", "number", "level", "source")
        .agg(
            struct(
                unique_length.alias("sure"), F.sum("length").alias("length"), "source"
            ).alias("vote")
        )
        .groupBy("conversation", "number", "level")
        .agg(F.max("vote")["source"].alias("source"))
        .groupBy("conversation", "number")
        .agg(
            sort_array(collect_list(struct("level", "source")))["source"].alias(
                "sources"
            )
        )
        .select("*", posexplode("sources").alias("hearsay", "parent"))
    )
    child = nvl(get("sources", col("hearsay") - 1), col("number"))
    return (
        quote_chains.filter(col("parent") < child)
        .groupBy(_message_key(child).alias("message"))
        .agg(
            min_by("parent", struct("hearsay", -col("parent"))).alias("parent"),
            when(F.min("hearsay") == 0, "quote")
            .otherwise("nested quote")
            .alias("link"),
        )
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build an entry and an exit `step` per message, each linked to its predecessor by `before`.

    The exit step of message n is numbered -n. `position` and `depth` hold each step's deltas.
    """
    nodes = tree.select("conversation", "number", "parent")
    nodes = nodes.withColumn("siblings", struct("conversation", "parent"))
    nodes = apply_ordered_window(
        nodes,
        "siblings",
        ["number"],
        lambda window, df: window.with_previous(df, "number"),
    )
    last_children = tree.groupBy(_message_key("parent").alias("message")).agg(
        F.max("number").alias("youngest")
    )
    tour_lengths = tree.groupBy("conversation").agg((2 * count("*")).alias("length"))
    nodes = lookup_join(
        nodes.withColumn("message", _message_key("number")), last_children, "message"
    )

    def build_step(
        number: Column, predecessor: Column, position_delta: int, depth_delta: int
    ) -> Column:
        return struct(
            _message_key(number).alias("step"),
            _message_key(predecessor).alias("before"),
            lit(position_delta).cast("long").alias("position"),
            lit(depth_delta).cast("long").alias("depth"),
        )

    number = col("number")
    entry_step = build_step(number, coalesce(-col("previous.number"), "parent"), 1, 1)
    exit_step = build_step(-number, coalesce(-col("youngest"), number), 0, -1)
    nodes = lookup_join(nodes, tour_lengths, "conversation")
    return nodes.select("length", inline(array(entry_step, exit_step)))


def _compute_depth_first_order(tree: DataFrame) -> DataFrame:
    """Return each `message` with its zero-based depth-first `position` and `depth`.

    Uses pointer jumping: each iteration doubles the span of the tour summed at every step. A
    conversation is filtered out once its tour is covered, so later iterations process only long ones.
    """
    tour = materialize(_build_euler_tour(tree))
    span = 1
    max_length = tour.agg(F.max("length")).first()[0] or 0
    ranked_tours = [tour.limit(0)]
    while span < max_length:
        tour = tour.filter(col("length") > span)
        predecessors = tour.select(
            col("step").alias("before"), struct("*").alias("behind")
        )
        partial_sums = (
            (col(name) + nvl(col("behind")[name], lit(0))).alias(name)
            for name in ("position", "depth")
        )
        joined = lookup_join(
            tour.filter(col("before").isNotNull()), predecessors, "before", "inner"
        )
        updated_steps = joined.select("length", "step", "behind.before", *partial_sums)
        tour = materialize(updated_steps.union(tour.filter(col("before").isNull())))
        span = 2 * span
        ranked_tours.append(tour.filter(col("length") <= span))
    entry_steps = reduce(DataFrame.union, ranked_tours).filter(col("step.number") > 0)
    zero_based_cols = ((col(name) - 1).alias(name) for name in ("position", "depth"))
    return entry_steps.select(col("step").alias("message"), *zero_based_cols)


def _link_across_tasks(messages: DataFrame) -> DataFrame:
    """Link and order conversations of any size using distributed joins."""
    numbered = apply_ordered_window(
        messages,
        "conversation",
        ["unplaced", "turn", "role", "tie"],
        lambda window, df: window.with_running_totals(df, number=lit(1)),
    )
    parsed = with_struct_fields(
        numbered, apply_row_udf(_parse_message, _PARSED_MESSAGE_SCHEMA, col("text"))
    )
    parsed = materialize(parsed).withColumn("message", _message_key("number"))

    linked = lookup_join(parsed, _find_quoted_parents(parsed), "message")
    has_previous = col("number") > 1
    tree = materialize(
        linked.select(
            "message",
            "conversation",
            "number",
            "turn",
            coalesce("parent", when(has_previous, col("number") - 1)).alias("parent"),
            coalesce("link", when(has_previous, "sequence")).alias("link"),
        )
    )

    ranked = tree.join(_compute_depth_first_order(tree), "message")
    parents = ranked.select(
        col("message").alias("answered"),
        col("position").alias("parent_position"),
        col("turn").alias("parent_turn"),
    )
    # Give root messages parent 0 within their conversation to avoid skew on a null join key.
    with_parent_key = ranked.withColumn("answered", _message_key(nvl("parent", lit(0))))
    return (
        lookup_join(with_parent_key, parents, "answered")
        .join(parsed.select("message", "role", "text", "quote_depth"), "message")
        .drop("message", "number", "parent", "answered")
    )


def link_quotations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    bytes_per_task: int = 2**20,
) -> DataFrame:
    """Return one row per message, with quotes removed and its position in the reply tree.

    The output has the four named columns plus `position` (zero-based, depth-first, earliest reply
    first), `depth`, `parent_position`, `parent_turn`, `quote_depth` and `link`. `link` is `quote` if
    the message quotes its parent, `nested quote` if the parent is inferred from a later message, and
    `sequence` if the parent defaults to the previous message. It is null for the first message.

    Null text is treated as empty. Null conversation ids form one conversation, and null turns sort
    last. Ties on turn are broken by role, then by text hash. Duplicate rows are dropped. A quote
    with no earlier source in the conversation is removed without creating a link.

    Conversation sizes are computed eagerly, and a conversation larger than `bytes_per_task` is never
    collected into a single task. This limit does not affect the result.
    """
    normalised = messages.select(
        struct(col(conversation).alias("id")).alias("conversation"),
        col(turn).isNull().alias("unplaced"),
        col(turn).alias("turn"),
        col(role).alias("role"),
        make_valid_utf8(text_or_empty(text)).alias("text"),
    ).withColumn("tie", xxhash64("text"))

    size_bytes = F.sum(
        octet_length(concat_ws("", "role", "text")).cast("long") + _MESSAGE_BYTES
    )
    conversation_sizes = normalised.groupBy("conversation").agg(
        size_bytes.alias("size")
    )
    large_conversations = broadcast_if_small(
        conversation_sizes.filter(col("size") > bytes_per_task).drop("size")
    )
    linked = _link_within_tasks(
        lookup_join(normalised, large_conversations, "conversation", "left_anti")
    )
    if not large_conversations.isEmpty():
        large_conversation_messages = materialize(
            lookup_join(normalised, large_conversations, "conversation", "left_semi")
        )
        linked = linked.unionByName(_link_across_tasks(large_conversation_messages))
    return linked.select(
        col("conversation.id").alias(conversation),
        "position",
        col("turn").alias(turn),
        col("role").alias(role),
        col("text").alias(text),
        "depth",
        "parent_position",
        "parent_turn",
        "link",
        "quote_depth",
    )
