"""Metric lines: ``<node>.<indicator> <value> <epoch seconds>``.

A line is decoded once, split once into whitespace-free tokens, and every
field is read from those tokens with native expressions.  A line whose epoch
cannot be read is flagged with a reason instead of failing the job; a
measurement that is not a finite number becomes NULL and the sample is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Separators between tokens: space, tab, CR, LF, vertical tab and form feed.
TOKEN_PATTERN = r"[^ \t\r\n\x0B\f]+"

# A number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Largest epoch accepted: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799

REASON_EMPTY = "empty"
REASON_FEW_TOKENS = "too_few_tokens"
REASON_BAD_EPOCH = "bad_epoch"


def decode_utf8(binary: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def to_number(token: Column) -> Column:
    """The token as a double when it is written as a number, else NULL."""
    return F.when(token.rlike(NUMBER_PATTERN), token.try_cast("double"))


def finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def extract_node(path: Column) -> Column:
    """Everything before the first dot of the metric path, the whole path without one."""
    return F.substring_index(path, ".", 1)


def extract_indicator(path: Column) -> Column:
    """Everything after the first dot, inner dots kept; NULL without a dot."""
    return F.get(F.split(path, r"\.", 2), 1)


def parse_lines(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse the ``value`` of each message into sample fields plus a ``reason``.

    Output columns: ``keep`` (default ``message_id``), ``line`` (decoded text),
    ``node``, ``indicator``, ``value``, ``ts`` and ``reason``, which is NULL for
    a valid line and otherwise ``empty``, ``too_few_tokens`` or ``bad_epoch``.
    Tokens after the third are ignored; a fractional epoch is truncated toward
    zero.
    """
    keep = keep or ["message_id"]
    decoded = messages.select(*keep, decode_utf8(F.col("value")).alias("line"))
    tokens = F.regexp_extract_all("line", F.lit(TOKEN_PATTERN), 0)
    # One token array per line, produced by a generator: a filter on any field
    # is then evaluated on the array instead of re-running the tokenizer for
    # each field it references.
    tokenized = decoded.select(*keep, "line", F.explode(F.array(tokens)).alias("_tokens"))
    fields = tokenized.select(
        *keep,
        "line",
        F.when(F.col("_tokens").isNull(), 0).otherwise(F.size("_tokens")).alias("_n"),
        F.get("_tokens", 0).alias("_path"),
        finite(to_number(F.get("_tokens", 1))).alias("value"),
        to_number(F.get("_tokens", 2)).alias("_epoch"),
    )
    epoch = F.col("_epoch")
    epoch_ok = (epoch > -1) & (epoch < MAX_EPOCH_SECONDS + 1)
    whole_seconds = F.when(epoch_ok, F.when(epoch >= 0, F.floor(epoch)).otherwise(F.lit(0)))
    reason = (
        F.when(F.col("_n") == 0, F.lit(REASON_EMPTY))
        .when(F.col("_n") < 3, F.lit(REASON_FEW_TOKENS))
        .when(~F.coalesce(epoch_ok, F.lit(False)), F.lit(REASON_BAD_EPOCH))
    )
    return fields.select(
        *keep,
        "line",
        extract_node(F.col("_path")).alias("node"),
        extract_indicator(F.col("_path")).alias("indicator"),
        F.when(reason.isNull(), F.col("value")).alias("value"),
        F.when(reason.isNull(), F.timestamp_seconds(whole_seconds)).alias("ts"),
        reason.alias("reason"),
    )


SAMPLE_COLUMNS = ["message_id", "node", "indicator", "value", "ts"]


def drop_landed_copies(df: DataFrame) -> DataFrame:
    """Drop rows landed twice, which are equal in every column.

    Grouping on every non-floating-point column and keeping the first
    floating-point value plans a hash aggregate (fixed-width buffers, partial
    on the map side) instead of the sort aggregate ``dropDuplicates`` needs
    for string columns, and keeps the stored bits of each value (``-0.0``
    stays ``-0.0``, which a grouping key would normalise).
    """
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    keys = [c for c in df.columns if c not in floats]
    if not floats:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats]).select(*df.columns)


def parse_metric_lines(
    metric_messages: DataFrame,
    keep: list[str] | None = None,
    condition: Column | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Valid samples, one per distinct message id: ``message_id, node, indicator, value, ts``.

    Parsing is narrow (no shuffle).  ``condition`` (for example a day window on
    ``ts``) is applied before the copies of a message landed twice are
    dropped, so the de-duplicating shuffle moves only the typed columns of the
    rows that are kept.  A source whose ids are unique by construction (a
    Kafka read, where the id comes from topic, partition and offset) can pass
    ``deduplicate=False`` and skip that shuffle.
    """
    keep = keep or ["message_id"]
    parsed = parse_lines(metric_messages, keep).where(F.col("reason").isNull())
    if condition is not None:
        parsed = parsed.where(condition)
    samples = parsed.select(*keep, "node", "indicator", "value", "ts")
    return drop_landed_copies(samples) if deduplicate else samples


def quarantine_bad_lines(metric_messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages whose line cannot be parsed: ``message_id, value_text, reason``."""
    keep = keep or ["message_id"]
    parsed = parse_lines(metric_messages, keep)
    bad = parsed.where(F.col("reason").isNotNull())
    return drop_landed_copies(bad.select(*keep, F.col("line").alias("value_text"), "reason"))
