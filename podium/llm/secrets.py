"""Secrets in texts, found with column expressions alone: no row leaves the JVM or its task.

Known forms (assignments of passwords and keys, cloud access keys, long hexadecimal strings) are
found by pattern. Unknown ones are found by entropy: over every long run of key-like characters a
window slides, the counts of its characters are kept up to date as one enters and one leaves, and
the run is reported if the entropy of some window is too high for the run's class of characters.
An allow-list of patterns suppresses runs that are no secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The known forms in order: pattern, the group that holds the value, and its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ENTROPY = "entropy"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits a character from which a window is suspect, by class of characters; the first match counts.
CLASSES = {r"^[0-9A-Fa-f]+$": 2.9, r"^[0-9A-Za-z]+$": 3.5, r"^.+$": 3.7}
#: Runs that are no secrets: words, numbers, dates, rules, names in snake or kebab case, UUIDs. No
#: pattern repeats a group without bound, since each repeat would need room on the stack.
ALLOWED = (
    r"^[A-Za-z]?[a-z]+$", r"^[A-Z]+$", r"^[0-9+/_=-]+$", r"^[A-Za-z]+[+/_=-][A-Za-z+/_=-]*$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$")

_SPAN = "array<struct<start:long,kind_order:int,end:long,kind:string,value:string>>"
_STEP = 256


def running_totals(lengths: Column) -> Column:
    """For each length the sum of those before it. Done by parts of a fixed size, since a fold that
    appends to an array copies it each time."""
    count = F.ceil(F.size(lengths) / _STEP)
    parts = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda part: F.slice(lengths, (part - 1) * _STEP + 1, _STEP))

    def cumulated(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, length: F.concat(done, F.array(F.element_at(done, -1) + length)))

    whole = F.transform(parts, lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda total, length: total + length))
    starts = cumulated(whole, F.lit(0).cast("long"))
    inside = F.zip_with(parts, F.slice(starts, 1, F.size(parts)), lambda part, start: F.slice(cumulated(part, start), 1, F.size(part)))
    return F.flatten(inside)


def _located(frame: DataFrame, name: str, pattern: str, group: int) -> DataFrame:
    """Adds ``name``: an array of (start, end, value) of the pattern's matches in ``text``, counted
    in characters, from the lengths of the matches and of the text between them."""
    has = F.col("text").rlike(pattern)
    empty = F.array().cast("array<string>")
    frame = frame.withColumns({
        "between": F.when(has, F.split("text", pattern, -1)).otherwise(empty),
        "matches": F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(empty),
        "values": F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).otherwise(empty)})
    steps = F.zip_with(F.slice("between", 1, F.size("matches")), "matches", lambda gap, match: (F.length(gap) + F.length(match)).cast("long"))
    frame = frame.withColumn("steps", steps)
    frame = frame.withColumn("starts", F.when(F.size("steps") > 0, running_totals(F.col("steps"))).otherwise(F.array().cast("array<long>")))
    ends = F.zip_with("starts", "steps", lambda start, step: start + step)
    spans = F.transform(F.arrays_zip(ends.alias("end"), F.col("matches").alias("match"), F.col("values").alias("value")), lambda one: F.struct(
        (one.getField("end") - F.length(one.getField("match"))).alias("start"), one.getField("end").alias("end"), one.getField("value").alias("value")))
    return frame.withColumn(name, spans).drop("between", "matches", "values", "steps", "starts")


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of the (ASCII) value; null if
    the value is shorter than a window. Each step changes two counts and corrects one sum."""
    codes = F.transform(F.split(value, ""), lambda character: F.ascii(character))
    term = lambda count: F.when(count > 1, count * F.log2(count)).otherwise(0.0)
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state.getField("counts"), step.getField("enters"), step.getField("leaves")
        gone = F.when(leaves >= 0, F.get(counts, leaves)).otherwise(0)
        here = F.get(counts, enters) - F.when(leaves == enters, 1).otherwise(0)
        total = state.getField("sum") - term(gone) + term(gone - 1) - term(here) + term(here + 1)
        full = step.getField("place") >= window - 1
        return F.struct(
            F.transform(counts, lambda count, code: count + F.when(code == enters, 1).otherwise(0) - F.when(code == leaves, 1).otherwise(0)).alias("counts"),
            total.alias("sum"), F.when(full, F.least(state.getField("least"), total)).otherwise(state.getField("least")).alias("least"))

    steps = F.transform(codes, lambda code, place: F.struct(
        place.alias("place"), code.alias("enters"), F.when(place >= window, F.get(codes, place - window)).otherwise(-1).alias("leaves")))
    return F.log2(F.lit(float(window))) - F.aggregate(steps, start, slide).getField("least") / window


def _suspect(value: Column, allowed: tuple[str, ...]) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | value.rlike(pattern)
    return F.when(harmless, False).otherwise(highest_entropy(value) >= limit)


def _of_kind(spans: Column, kind: str, order: int, least: int) -> Column:
    """The spans whose value is long enough, labelled with their kind."""

    def labelled(one: Column) -> Column:
        return F.struct(
            one.getField("start").alias("start"), F.lit(order).alias("kind_order"), one.getField("end").alias("end"),
            F.lit(kind).alias("kind"), one.getField("value").alias("value"))

    return F.transform(F.filter(spans, lambda one: F.length(one.getField("value")) >= least), labelled).cast(_SPAN)


def secret_spans(documents: DataFrame, *, text: str = "text", into: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Adds the column ``into``: all secrets in the row's text, an array of (start, kind_order, end,
    kind, value) ordered by start and then by kind as listed, entropy last. Positions count
    characters from 0, the end is exclusive. The matches of one kind never overlap; those of several
    kinds may. A run found by entropy is left out where a known form covers it, or if it matches a
    pattern in ``allowed``. A null or empty text has an empty array. Every other column is kept."""
    # The scan works on columns of its own, so that none of the input's can clash with them.
    frame = documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        frame = _located(frame, kind, pattern, group)
        known.append(_of_kind(F.col(kind), kind, order, least))
    frame = _located(frame, ENTROPY, CANDIDATE, 0).withColumn("known", F.concat(*known))
    covered = lambda one: F.exists("known", lambda form: (form.getField("start") <= one.getField("start")) & (one.getField("end") <= form.getField("end")))
    runs = F.filter(F.filter(ENTROPY, lambda one: ~covered(one)), lambda one: _suspect(one.getField("value"), allowed))
    runs = _of_kind(runs, ENTROPY, len(FORMS), 0)
    kept = [F.col("row").getField(name).alias(name) for name in documents.columns if name != into]
    return frame.select(*kept, F.array_sort(F.concat("known", runs)).alias(into))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch that secrets cover replaced by a mark. Null stays null."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        at, begin = state.getField("at"), span.getField("start")
        between = F.array(F.substring(text, (at + 1).cast("int"), (begin - at).cast("int")), F.lit(mark))
        parts = F.when((begin >= at) & ((at == 0) | (begin > at)), F.concat(state.getField("parts"), between)).otherwise(state.getField("parts"))
        return F.struct(F.greatest(at, span.getField("end")).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state.getField("parts"), ""), F.substring(text, (state.getField("at") + 1).cast("int"), F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, finish)).otherwise(text)
