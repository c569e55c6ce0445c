"""Convert reply trees into training conversations: the top-scoring root-to-leaf paths, formatted, with a loss mask.

A turn consists of `<s>`, the role, a newline, the text and `</s>`. Non-assistant text is also wrapped in
`[INST] ` and ` [/INST]`. Special tokens inside roles and texts are escaped, and `parse_turns` unescapes them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmill.distributed.ordering import top_n_per_group
from hearthmill.distributed.scratch import scratch_scope
from hearthmill.llm.frames import bind_once, null_to_empty, stored

LOSS_ROLE = "assistant"
TURN_START = "<s>"
TURN_END = "</s>"
PROMPT_START = "[INST] "
PROMPT_END = " [/INST]"

# Each entry is (character, regex matching the occurrences to escape, replacement entity).
_TEXT_ESCAPES = (
    ("&", "&", "&amp;"),
    ("<", "<(?=/?s>)", "&lt;"),
    ("[", r"\[(?=/?INST\])", "&#91;"),
)
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "\n", "&#10;"))

# `tree` wraps the conversation id in a struct, which makes it a null-safe join key.
_MESSAGE_KEYS = ["tree", "node"]
_BRANCH_KEYS = ["tree", "leaf"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) into messages that each reply to the previous one.

    Every row becomes a message. Null turns sort last, and ties on turn are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", F.row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def format_reply_trees(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Select and format the top `max_branches` root-to-leaf paths of each reply tree.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Returns `conv_id`,
    `branch_rank`, `leaf_id`, `branch_score`, `formatted` and `loss_spans`, which holds the UTF-8 byte offsets
    `start` and `stop` of each assistant text. Paths are ranked by mean score, then by leaf id; null and non-finite
    scores are excluded from the mean.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root and produce no
    path. Duplicate message ids are resolved by keeping the highest score, and a null id is replaced by a hash of
    the row. Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Trees
    can be any size, but each path becomes a single value and must fit in a task's memory. Extra columns are ignored
    regardless of their names, and empty input returns no rows.
    """
    node_id = F.coalesce(
        F.col("message_id").cast("bigint"), F.xxhash64("parent_id", "role", "text")
    )
    # Decimal sums are order-independent, so ties between branches are deterministic.
    score = F.col("score").try_cast("decimal(28, 10)").alias("score")
    rows = messages.select(
        F.struct("conv_id").alias("tree"),
        node_id.alias("node"),
        F.col("parent_id").cast("bigint").alias("ancestor"),
        score,
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    nodes = stored(
        top_n_per_group(
            rows,
            _MESSAGE_KEYS,
            [F.desc("score"), "role", "text", "ancestor"],
            1,
            "copy",
        ),
        "messages",
    )
    replies = nodes.join(
        nodes.select("tree", F.col("node").alias("ancestor")),
        ["tree", "ancestor"],
        "left_semi",
    )
    replies = stored(replies.select(*_MESSAGE_KEYS, "ancestor"), "replies")
    leaves = nodes.join(
        replies.select("tree", F.col("ancestor").alias("node")).distinct(),
        _MESSAGE_KEYS,
        "left_anti",
    )

    with scratch_scope(messages.sparkSession) as keep:
        path_scores, jump_tables = _accumulate_ancestor_scores(nodes, replies)
        branch_scores = path_scores.join(leaves, _MESSAGE_KEYS, "left_semi").select(
            "tree",
            F.col("node").alias("leaf"),
            F.try_divide("total", "scores").alias("branch_score"),
        )
        top_branches = top_n_per_group(
            branch_scores,
            ["tree"],
            [F.desc("branch_score"), "leaf"],
            max_branches,
            "branch_rank",
        )
        path_nodes = keep(
            stored(
                _expand_branch_paths(stored(top_branches, "branches"), jump_tables),
                "paths",
            )
        )
    return _format_branches(
        path_nodes.join(nodes.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        def extract_fields(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(TURN_START) + 1))
            body = parts[1]
            prompt = F.substr(
                body,
                F.lit(len(PROMPT_START) + 1),
                F.length(body) - len(PROMPT_START + PROMPT_END),
            )
            text = F.when(role == LOSS_ROLE, body).otherwise(prompt)
            return F.struct(
                _unescape(role).alias("role"), _unescape(text).alias("text")
            )

        return bind_once(F.split(turn, "\n", 2), extract_fields)

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""

    def slice_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substr(
                encoded, span["start"] + 1, span["stop"] - span["start"]
            ).cast("string"),
        )

    return _unescape(F.array_join(bind_once(formatted.cast("binary"), slice_spans), ""))


def _accumulate_ancestor_scores(
    nodes: DataFrame, replies: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the score sum (`total`) and count (`scores`) along the path to the root, for each message that has one.

    Uses pointer jumping: each message holds partial sums up to some `ancestor`, and each iteration adds that
    ancestor's partial sums, doubling the distance covered. The number of iterations is logarithmic in the depth, and
    none has more rows than there are messages. Also returns one jump table per iteration, mapping each message to
    its ancestor at distance 1, 2, 4 and so on.
    """
    max_tree_size = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    initial_sums = (
        nodes.drop("ancestor")
        .join(replies, _MESSAGE_KEYS, "left")
        .selectExpr(
            *_MESSAGE_KEYS,
            "ancestor",
            "coalesce(score, 0) AS total",
            "bigint(score IS NOT NULL) AS scores",
        )
    )
    partial_sums = lookup = stored(initial_sums, "ascents")
    resolved = [partial_sums.filter("ancestor IS NULL")]
    jump_tables = []
    while (
        1 << len(jump_tables) < max_tree_size
        and not (pending := partial_sums.filter("ancestor IS NOT NULL")).isEmpty()
    ):
        ancestor_sums = lookup.selectExpr(
            "tree", "node AS ancestor", "struct(ancestor, total, scores) AS above"
        )
        joined = stored(pending.join(ancestor_sums, ["tree", "ancestor"]), "jumps")
        partial_sums = joined.selectExpr(
            *_MESSAGE_KEYS,
            "above.ancestor",
            "CAST(total + above.total AS decimal(37, 10)) AS total",
            "scores + above.scores AS scores",
        )
        # A previously resolved message can be a jump target again only if it was one in this iteration.
        resolved_targets = joined.filter("above.ancestor IS NULL").selectExpr(
            "tree", "ancestor AS node", "above.*"
        )
        lookup = partial_sums.union(resolved_targets.distinct())
        resolved.append(partial_sums.filter("ancestor IS NULL"))
        jump_tables.append(joined.select(*_MESSAGE_KEYS, "ancestor"))
    return reduce(DataFrame.union, resolved), jump_tables


def _expand_branch_paths(
    branches: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Expand each branch into one narrow row per message on its path, with the message's `height` above the leaf.

    Each jump table doubles the expanded length of a path. Rows too close to the root to jump leave the frontier.
    """
    frontier = branches.withColumns(
        {"node": F.col("leaf"), "height": F.lit(0).cast("bigint")}
    )
    path_parts = [frontier]
    for level, jump_table in enumerate(jump_tables):
        joined = stored(frontier.join(jump_table, _MESSAGE_KEYS), "path-steps")
        ancestors = joined.withColumns(
            {"node": F.col("ancestor"), "height": F.col("height") + (1 << level)}
        )
        path_parts.append(ancestors.drop("ancestor"))
        frontier = joined.union(ancestors).drop("ancestor")
    return reduce(DataFrame.unionByName, path_parts)


def _format_branches(path_messages: DataFrame) -> DataFrame:
    is_loss_role = F.col("role") == LOSS_ROLE
    text = _escape(F.col("text"), _TEXT_ESCAPES)
    body = F.when(is_loss_role, text).otherwise(
        F.concat(F.lit(PROMPT_START), text, F.lit(PROMPT_END))
    )
    turn = F.concat(
        F.lit(TURN_START),
        _escape(F.col("role"), _ROLE_ESCAPES),
        F.lit("\n"),
        body,
        F.lit(TURN_END),
    )

    turn_bytes = F.octet_length("turn")
    end_offset = (
        F.sum(turn_bytes)
        .over(Window.partitionBy(*_BRANCH_KEYS).orderBy(F.desc("height")))
        .cast("int")
    )
    start = F.col("end") - turn_bytes + len(f"{TURN_START}{LOSS_ROLE}\n")
    stop = F.col("end") - len(TURN_END)
    loss_span = F.when(is_loss_role, F.struct(start.alias("start"), stop.alias("stop")))
    return (
        path_messages.withColumn("turn", turn)
        .withColumn("end", end_offset)
        .groupBy(*_BRANCH_KEYS, "branch_rank", "branch_score")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"], ""
            ).alias("formatted"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
        .withColumns(
            {
                "leaf_id": F.col("leaf"),
                "branch_score": F.col("branch_score").cast("double"),
            }
        )
        .select(
            "tree.conv_id",
            "branch_rank",
            "leaf_id",
            "branch_score",
            "formatted",
            "loss_spans",
        )
    )


def _escape(text: Column, escapes: tuple[tuple[str, str, str], ...]) -> Column:
    for _, pattern, entity in escapes:
        text = F.regexp_replace(text, pattern, entity)
    return text


def _unescape(text: Column) -> Column:
    for character, _, entity in reversed(_ROLE_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
