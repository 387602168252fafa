"""Personal data in texts: fixed patterns, and identifiers found by the words around known ones.

Everything here is a DataFrame operation.  Patterns are written so that a text of any
length is scanned once, without retries from every position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored

KINDS = ("email", "ip", "card", "phone")
NAME = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{NAME})){NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits with single blanks or hyphens between them, of the right length.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "token": r"(?<!\S)(?:[^\s0-9]*+[0-9](?:[^\s0-9]*+[0-9]){4}|[^\s@]++@)\S*+",  # a word with five digits or an @
}
# What a text must hold for a pattern to be tried at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]", "token": "[0-9@]"}

WORD = 200  # characters of a word that count in a context
ROUNDS = 3  # of scoring contexts by what they hold, and identifiers by their contexts
SEEDS = 5  # different known identifiers that a context must have
SURE = 0.8  # the least score of a context that makes what it holds personal data


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit is right."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def sound(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.coalesce(x.try_cast("int"), F.lit(256)) <= 255)
    size = F.length(digits(value))
    if kind == "card":
        return luhn(digits(value))
    if kind == "phone":
        return size.between(10, 15)
    return F.lit(True)


def places(kind: str) -> Column:
    """Start and end of each match, in code points: the lengths of the matches and of what lies between, added up."""
    between, matches = F.col(f"_between_{kind}"), F.col(f"_{kind}")

    def add(a: Column, i: Column) -> Column:
        start = a["at"] + F.length(F.get(between, i))
        end = start + F.length(F.get(matches, i))
        return F.struct(end.alias("at"), F.array_append(a["all"], F.struct(start.alias("start"), end.alias("end"))).alias("all"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    zero = F.struct(F.lit(0).alias("at"), none.alias("all"))
    return F.when(F.size(matches) > 0, F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), zero, add, lambda a: a["all"]))


def scan(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add to the columns ``keep`` of each row its fixed-pattern matches ``_base``, its words like identifiers ``_tokens`` and a number ``_row``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    for kind, pattern in PATTERNS.items():
        hint = text.contains("@") if kind == "email" else text.rlike(HINTS[kind])
        found = F.when(hint, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        rows = rows.withColumn(f"_{kind}", found)
        rows = rows.withColumn(f"_between_{kind}", F.when(F.size(f"_{kind}") > 0, F.split(text, pattern, -1)))
        rows = rows.withColumn(f"_at_{kind}", places(kind))

    def matches(kind: str) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        at = F.transform(
            F.col(f"_at_{kind}"), lambda x, i: F.struct(x["start"].alias("start"), number, x["end"].alias("end"), F.get(f"_{kind}", i).alias("value"))
        )
        at = F.transform(F.filter(at, lambda x: sound(kind, x["value"])), lambda x: F.struct(x["start"], x["kind"], x["end"]))
        return F.coalesce(at, F.array().cast("array<struct<start:int,kind:int,end:int>>"))

    def words_before(i: Column) -> Column:
        """The text before an identifier; what is before the one ahead of it counts too, which is itself a word."""
        ahead = F.when(i == 0, F.lit("< <")).otherwise(F.concat(F.get("_between_token", i - 1), F.when(i == 1, "").otherwise("#"), F.lit("#")))
        return F.concat(F.right(ahead, F.lit(WORD)), F.lit(" "), F.right(F.get("_between_token", i), F.lit(2 * WORD)))

    def context(i: Column) -> Column:
        return F.reverse(F.regexp_extract(F.reverse(F.lower(words_before(i))), r"^\s+(\S+\s+\S+)", 1))

    tokens = F.transform(
        F.col("_at_token"),
        lambda x, i: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.get("_token", i).alias("value"), context(i).alias("context")),
    )
    base = F.array_sort(F.concat(*(matches(kind) for kind in KINDS)))
    return rows.select(*keep, "_row", F.inline(F.array(F.struct(base.alias("_base"), tokens.alias("_tokens")))))


def discovered(scanned: DataFrame) -> DataFrame:
    """Identifiers that no fixed pattern finds but whose context otherwise holds known ones.

    A context is the two words before.  Contexts and the values seen in them form a
    graph: a context scores the mean of its values, known identifiers counting 1, and a
    value the best of its contexts.  Columns: ``_row``, ``start``, ``kind``, ``end``.
    """
    seen = scanned.select("_row", "_base", F.explode("_tokens").alias("t"))
    over = F.filter("_base", lambda b: (b["start"] < F.col("t.end")) & (b["end"] > F.col("t.start")))
    seen = seen.select("_row", "t.*", over.alias("over")).where("context != ''")
    first = F.get("over", F.lit(0))
    seen = seen.where((F.size("over") == 0) | (first["start"] >= F.col("start")))
    seen = seen.withColumn("known", first["kind"]).drop("over")
    seen = stored(seen, "identifiers")

    links = seen.groupBy("context", "value").agg(F.max("known").alias("known"))
    seeded = links.groupBy("context").agg(F.count("known").alias("seeds")).where(F.col("seeds") >= SEEDS).select("context")
    links = stored(links.join(seeded, "context"), "links")
    scores = links.groupBy("value").agg(F.max(F.when(F.col("known").isNotNull(), 1.0).otherwise(0.0)).alias("score"))
    for _ in range(ROUNDS):
        held = links.join(scores, "value").groupBy("context")
        contexts = held.agg((F.sum("score") / (F.count("*") + 1)).alias("sure"), F.mode("known").alias("kind"))
        best = F.greatest(F.max("sure"), F.max(F.when(F.col("known").isNotNull(), 1.0).otherwise(0.0)))
        scores = links.join(contexts, "context").groupBy("value").agg(best.alias("score"))
    found = seen.where("known IS NULL").join(contexts.where(F.col("sure") >= SURE), "context")
    return found.select("_row", "start", "kind", "end")


def with_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, ``_base``, the spans of fixed patterns, and ``_spans``, which also has what contexts disclose."""
    scanned = stored(scan(docs, keep), "scanned")
    more = discovered(scanned).groupBy("_row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("_more"))
    more = stored(more, "discovered")  # small as a rule, and then joined without moving the documents
    rows = scanned.drop("_tokens").join(more, "_row", "left")
    spans = F.array_sort(F.concat("_base", F.coalesce("_more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return rows.withColumn("_spans", spans).drop("_row", "_more")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``base`` and ``spans`` for every document.

    Both are arrays of ``start``, ``kind`` (a position in KINDS) and ``end`` in code
    points, sorted, the end exclusive; ``spans`` also has what contexts disclose.  A
    null text counts as empty, repeated rows stay, and other columns are ignored.
    """
    return with_spans(docs, ["doc_id"]).select("doc_id", F.col("_base").alias("base"), F.col("_spans").alias("spans"))


def show_spans(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``<email>``; each row by its own text."""
    rows = with_spans(docs, docs.columns)
    names, text = F.array(*map(F.lit, KINDS)), F.col("text")

    def replace(a: Column, x: Column) -> Column:
        before = F.substring(text, a["at"] + 1, x["start"] - a["at"])
        new = F.when(x["start"] >= a["at"], F.concat(a["out"], before, F.lit("<"), F.get(names, x["kind"]), F.lit(">")))
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), new.otherwise(a["out"]).alias("out"))

    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("_spans", zero, replace, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return rows.withColumn("text", F.when(F.size("_spans") > 0, masked).otherwise(text)).select(docs.columns)
