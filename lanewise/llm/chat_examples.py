r"""Build one training example per assistant reply in a conversation, using only SQL functions.

A turn is formatted as ``<turn><role>ROLE</role>TEXT</turn>`` plus a newline. If a role or text
contains one of these four tags, it is escaped with a backslash after the ``<``. Tags that already
have backslashes, such as ``<\/turn>``, get one more. This prevents content from being parsed as a
turn, is reversible, and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    greatest,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

ASSISTANT = "assistant"
EXAMPLES_PER_STRIPE = 64

_TURN_START = "<turn><role>"
_TEXT_START = "</role>"
_TURN_END = "</turn>\n"
_TAG_LOOKAHEAD = r"(?=\\*/?(?:turn|role)>)"


def build_prefix_examples(
    conversations: DataFrame,
    keep_unanswered: bool = False,
    stripe: int = EXAMPLES_PER_STRIPE,
) -> DataFrame:
    """Build one example per assistant row of (conv_id, turn, role, text), with all prior turns.

    Each example has ``conv_id``, a zero-based ``example_no``, ``is_last``, the formatted ``text``
    and a loss mask covering exactly the reply: ``loss_chars`` characters from the zero-based offset
    ``loss_start``. With ``keep_unanswered``, a conversation that does not end in a reply gets a
    final example with all its turns and an empty mask, so that no turn is dropped.

    Rows are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Empty input returns no rows.

    Turns are shuffled before being expanded into examples. A task collects one conversation at a
    time, which is no more data than its last example contains. Output size is quadratic in
    conversation length, so long conversations are split across tasks in chunks of ``stripe``
    examples.
    """
    short_examples, long_examples = _build_examples_by_length(
        conversations, keep_unanswered, stripe
    )
    return short_examples.union(long_examples)


def audit_round_trip(
    conversations: DataFrame, stripe: int = EXAMPLES_PER_STRIPE
) -> DataFrame:
    """Run :func:`audit_examples` on :func:`build_prefix_examples` output, keeping unanswered turns.

    Short conversations are audited in the task that expands them, without another shuffle.
    """
    short_audit, long_audit = map(
        audit_examples, _build_examples_by_length(conversations, True, stripe)
    )
    return short_audit.union(long_audit)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct conversations from example texts and masks, and return digests for validation.

    ``n_turns`` and ``turns_sha256`` describe the last example, with each turn serialized as role,
    newline, text, newline. ``loss_chars`` and ``loss_sha256`` describe all masked text, unescaped
    and in order. ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    masked_text = unescape(substring("text", col("loss_start") + 1, col("loss_chars")))
    parsed = examples.select(
        "conv_id",
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        struct("example_no", masked_text.alias("text")).alias("masked"),
        length("text").alias("n_chars"),
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(transform("turns", serialize_turn), ""), 256)).alias(
            "turns_sha256"
        ),
        array_join(sort_array(collect_list("masked"))["text"], "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, _TEXT_START, 1), lit(len(_TURN_START) + 1))
        text = substring_index(turn, _TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, _TURN_END), ""), parse_turn)


def escape(text: Column) -> Column:
    """Escape any chat template tags in ``text``."""
    return regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def _build_examples_by_length(
    conversations: DataFrame, keep_unanswered: bool, stripe: int
) -> tuple[DataFrame, DataFrame]:
    """Build examples separately for conversations of up to ``stripe`` turns and for longer ones."""
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    turn = struct(isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    sorted_turns = sort_array(collect_list(turn)).alias("turns")
    grouped = conversations.repartition("conv_id").groupBy("conv_id").agg(sorted_turns)
    is_long = size("turns") > stripe
    short_convs, long_convs = (
        _with_example_boundaries(grouped.filter(condition), keep_unanswered)
        for condition in (~is_long, is_long)
    )

    stripe_starts = sequence(lit(0), greatest(col("last_no"), lit(0)), lit(stripe))
    stripes = long_convs.withColumn(
        "first_no", explode_outer(stripe_starts)
    ).withColumn("stops", F.slice("stops", col("first_no") + 1, stripe))
    return _explode_examples(short_convs), _explode_examples(
        stripes.repartition("conv_id", "first_no")
    )


def _with_example_boundaries(grouped: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Format the turns and find the boundaries (``stops``) of examples ``first_no`` to ``last_no``."""

    def to_boundary(turn: Column, index: Column) -> Column:
        reply_chars = when(turn["role"] == ASSISTANT, length(escape(turn["text"])))
        return struct((index + 1).alias("n_turns"), reply_chars.alias("reply_chars"))

    def ends_example(boundary: Column) -> Column:
        is_final = boundary["n_turns"] == size("turns")
        return boundary["reply_chars"].isNotNull() | (is_final & lit(keep_unanswered))

    with_boundaries = grouped.select(
        "conv_id",
        transform("turns", _format_turn).alias("formatted"),
        F.filter(transform("turns", to_boundary), ends_example).alias("stops"),
    )
    return with_boundaries.withColumns(
        {"first_no": lit(0), "last_no": size("stops") - 1}
    )


def _explode_examples(with_boundaries: DataFrame) -> DataFrame:
    # posexplode_outer prevents the optimizer from inferring a filter that recomputes ``stops``.
    exploded = with_boundaries.select(
        "*", posexplode_outer("stops").alias("step", "stop")
    )
    example_no = col("first_no") + col("step")
    examples = exploded.filter(col("step").isNotNull()).select(
        "conv_id",
        example_no.alias("example_no"),
        (example_no == col("last_no")).alias("is_last"),
        array_join(F.slice("formatted", 1, col("stop.n_turns")), "").alias("text"),
        coalesce("stop.reply_chars", lit(0)).alias("loss_chars"),
    )
    reply_end = length("text") - len(_TURN_END)
    return examples.withColumn("loss_start", reply_end - col("loss_chars"))


def _format_turn(turn: Column) -> Column:
    role = escape(turn["role"])
    text = escape(turn["text"])
    return concat(lit(_TURN_START), role, lit(_TEXT_START), text, lit(_TURN_END))
