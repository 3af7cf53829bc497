r"""Convert conversations to training examples, one per assistant reply, without Python UDFs.

An example is ``<s>`` followed by its turns::

    <s>[SYS]be brief[/SYS][INST]a question[/INST][REPLY]an answer</s>[ROLE]tool[TEXT]42[/ROLE]

Text and role names are escaped so that content cannot open or close a turn: backslashes are
doubled, and a backslash is inserted after the first character of a control string, as in ``<\/s>``.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.corpus import text_or_empty
from farelane.session import shuffle_partitions

ASSISTANT = "assistant"
BEGIN = "<s>"
# Opening and closing turn markers for each standard role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# Markers for custom roles: before the role name, before the text and after the text.
OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BEGIN,
    *(m for pair in MARKERS.values() for m in pair),
    *OTHER_MARKERS,
)

_EXAMPLES_PER_BATCH = 32


def expand_replies(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one training example per assistant turn, with all earlier turns as context.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``example`` (zero-based), ``is_last``, ``text`` and a loss mask over
    the final reply's text: ``loss_length`` code points starting at ``loss_start`` (zero-based).

    Each conversation is rendered once, and its examples are prefixes of the rendered text. The
    last example contains every turn, so a conversation must fit in one row. Output size is
    quadratic in conversation length, so a long conversation's examples are spread across tasks.

    Null text and roles are treated as empty. A null ``conv_id`` is grouped like any other id. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Empty input gives empty output.

    Args:
        keep_unanswered: for a conversation that does not end in a reply, also emit one example
            with all its turns and an empty loss mask, so that no turn is dropped.
    """
    rendered = _render_conversations(turns)
    targets = F.col("targets")
    if keep_unanswered:
        length = F.length("text")
        ends_with_reply = F.try_element_at(targets, F.lit(-1))["stop"].eqNullSafe(
            length
        )
        empty_target = _target_struct(length, F.lit(0), length)
        targets = F.when(ends_with_reply, targets).otherwise(
            F.array_append(targets, empty_target)
        )

    count = F.size("targets")
    batch_starts = F.when(
        count > 0, F.sequence(F.lit(0), count - 1, F.lit(_EXAMPLES_PER_BATCH))
    )
    batches = (
        rendered.withColumn("targets", targets)
        .select("*", count.alias("examples"), F.explode(batch_starts).alias("first"))
        .withColumn(
            "targets", F.slice("targets", F.col("first") + 1, _EXAMPLES_PER_BATCH)
        )
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "first")
    )
    example_index = F.col("first") + F.col("place")
    return batches.select("*", F.posexplode("targets").alias("place", "target")).select(
        "conv_id",
        example_index.alias("example"),
        (example_index == F.col("examples") - 1).alias("is_last"),
        F.left("text", "target.stop").alias("text"),
        "target.loss_start",
        "target.loss_length",
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text back into an array of ``role`` and ``text`` structs."""
    role_marker, text_marker, end_marker = OTHER_MARKERS
    close_markers = [
        *(close_marker for _, close_marker in MARKERS.values()),
        end_marker,
    ]
    segments = F.split(
        _strip_prefix(example, BEGIN), "|".join(map(re.escape, close_markers))
    )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def parse_segment(segment: Column) -> Column:
        role_name = _strip_prefix(
            F.substring_index(segment, text_marker, 1), role_marker
        )
        parsed = build_turn(
            unescape(role_name), F.substring_index(segment, text_marker, -1)
        )
        for role, (open_marker, _) in MARKERS.items():
            standard_turn = build_turn(F.lit(role), _strip_prefix(segment, open_marker))
            parsed = F.when(segment.startswith(open_marker), standard_turn).otherwise(
                parsed
            )
        return parsed

    return F.transform(F.array_remove(segments, ""), parse_segment)


def trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask in a row from :func:`expand_replies`."""
    return unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def escape(text: Column) -> Column:
    """Reversibly escape backslashes and control strings in ``text``."""
    control_patterns = [
        f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS
    ]
    return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def _render_conversations(turns: DataFrame) -> DataFrame:
    """Return each conversation's rendered ``text`` and its reply offsets as ``targets``."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )

    role_marker, text_marker, close_marker = map(F.lit, OTHER_MARKERS)
    open_marker = F.concat(role_marker, escape(F.col("role")), text_marker)
    for role_name, markers in MARKERS.items():
        open_marker = F.when(F.col("role") == role_name, markers[0]).otherwise(
            open_marker
        )
        close_marker = F.when(F.col("role") == role_name, markers[1]).otherwise(
            close_marker
        )
    rendered = turns.withColumn("body", escape(F.col("text")))
    rendered = rendered.withColumn(
        "marked", F.concat(open_marker, "body", close_marker)
    )

    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    running_length = F.sum(F.length("marked")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "stop", (running_length + len(BEGIN)).cast("int")
    )

    loss_start = F.col("stop") - F.length(close_marker) - F.length("body")
    target = F.when(
        F.col("role") == ASSISTANT,
        _target_struct(loss_start, F.length("body"), F.col("stop")),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("stop", "marked")))["marked"]
    return with_offsets.groupBy("conv_id").agg(
        F.concat(F.lit(BEGIN), F.array_join(sorted_turns, "")).alias("text"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )


def _target_struct(loss_start: Column, loss_length: Column, stop: Column) -> Column:
    return F.struct(
        loss_start.alias("loss_start"),
        loss_length.alias("loss_length"),
        stop.alias("stop"),
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
