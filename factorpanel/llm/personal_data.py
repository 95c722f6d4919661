"""Personal data in documents, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Removing those isn't enough
where a rare name always stands beside the same number.  So the corpus tells how much a term reveals
about each value: the information it carries about the value, as a part of all the information
there is (1 means that the term never occurs without it).  Terms above a threshold are marked too,
unless chance alone could have put them beside the value so often.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import fresh_name, saved

#: Part of a value's information from which on a term is marked.
DISCLOSED = 0.9
#: Terms that may be marked by chance, expected over the whole corpus.
BY_CHANCE = 0.05
#: Characters from which on a line counts as several, so that one long line doesn't pair all it holds.
LINE_LENGTH = 500

#: Matches whose places are summed at a time.
GROUPED = 64

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LOCAL = "[A-Za-z0-9._%+-]"
#: Patterns by kind.  A search may begin only where the one before ended or where a run of the
#: first characters begins, and runs aren't given back; both keep long runs from being read over
#: and over, and neither changes what is found.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TERM = r"\p{L}++"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        doubled = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
            lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(2 * x.cast("int") - F.when(x >= "5", 9).otherwise(0)),
        )
        luhn = F.aggregate(doubled, F.lit(0), lambda total, x: total + x) % 10 == 0
        return F.when(F.length(digits).between(16, 19), luhn).otherwise(F.lit(False))
    return F.lit(True)


def _valid_span(kind: str, span: Column) -> Column:
    return _valid(kind, span["value"])


def _found(text: Column, kind: str, pattern: Column, values: Column) -> Column:
    """Kind, start, end and value of each match; what stands between matches gives their places."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    starts = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<kind:string,start:int,end:int,value:string>>>").alias("spans"))

    def span(begin: Column, end: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["between"]
        end = begin + F.length(pair["value"])
        spans = F.array_append(state["spans"], span(begin, end, pair["value"]))
        return F.struct(end.alias("at"), spans.alias("spans"))

    def join(state: Column, group: Column) -> Column:
        moved = F.transform(group["spans"], lambda x: span(x["start"] + state["at"], x["end"] + state["at"], x["value"]))
        return F.struct((state["at"] + group["at"]).alias("at"), F.array_append(state["spans"], moved).alias("spans"))

    # Appending copies an array, so places are first summed within groups of matches, then over the groups.
    def places(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(GROUPED))
        groups = F.transform(firsts, lambda first: F.aggregate(F.slice(pairs, first, GROUPED), start, add))
        return F.flatten(F.aggregate(groups, starts, join)["spans"])

    pairs = F.arrays_zip(F.slice(between, 1, F.size(values)).alias("between"), values.alias("value"))
    # The array of one element makes the pairs a variable, computed once and not for each group.
    return F.when(F.size(values) > 0, F.transform(F.array(pairs), places)[0]).otherwise(empty)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``: kind, start, end (code points, end exclusive) and value of all matches.

    They come by kind in the order of :data:`PATTERNS`, then by place.  Matches that fail their
    kind's check (numbers above 255, the wrong number of digits, a wrong check digit) are dropped.
    NULL texts count as empty.
    """
    whole = F.coalesce(text, F.lit(""))
    values = {kind: fresh_name(docs, f"{kind}_values") for kind in PATTERNS}
    docs = docs.withColumns(
        {column: F.regexp_extract_all(whole, F.lit(PATTERNS[kind]), F.lit(0)) for kind, column in values.items()}
    )
    found = [
        F.filter(_found(whole, kind, F.lit(PATTERNS[kind]), F.col(column)), partial(_valid_span, kind))
        for kind, column in values.items()
    ]
    return docs.withColumn("base", F.concat(*found)).drop(*values.values())


def revealing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """The terms (``term``) that reveal a value of the kinds in :data:`PATTERNS`.

    Terms are runs of letters that stand beside the value in a line.  With ``p`` the part of a term's
    lines that hold the value, and ``q`` the part of all lines that do, the term carries
    log(p / q) / log(1 / q) of the value's information; :data:`DISCLOSED` is the least.  The chance
    that lines drawn at random hold the value so often, times the number of terms and values, must be
    at most :data:`BY_CHANCE`.  Lines that repeat count as often as they stand there for ``p`` and
    ``q``, but as one draw.
    """
    lines = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[^\n]{{1,{LINE_LENGTH}}}"), F.lit(0))).alias("line"))
    values = (F.filter(F.regexp_extract_all("line", F.lit(x), F.lit(0)), partial(_valid, k)) for k, x in PATTERNS.items())
    beside = saved(lines.where(F.col("line").rlike("[0-9@]")).select(F.array_distinct(F.concat(*values)).alias("values"), "line"))
    beside = beside.select(F.explode("values").alias("value"), "line")
    beside = saved(beside.groupBy("value", "line").agg(F.count("*").alias("copies")))
    rest = F.replace("line", F.col("value"), F.lit(" "))
    joint = beside.select("value", "copies", F.explode(_terms(rest)).alias("term")).groupBy("value", "term").agg(
        F.sum("copies").alias("both"), F.count("*").alias("different")
    )
    holds = saved(beside.groupBy("value").agg(F.sum("copies").alias("lines")))
    # The empty term stands in every line, so its count is the number of lines.
    counts = saved(
        lines.select(F.explode(F.array_append(_terms("line"), F.lit(""))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )
    total = F.lit(counts.where("term = ''").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0])
    tried = F.lit(float(max(counts.count() * holds.count(), 1)))
    p, q = F.col("both") / F.col("n"), F.col("lines") / total
    # Chernoff's bound for ``different`` hits in ``different`` / p draws.
    missed = F.when(p < 1, (1 - p) / p * F.log((1 - p) / (1 - q))).otherwise(0.0)
    evidence = F.col("different") * (F.log(p / q) + missed)
    found = joint.join(holds, "value").where(F.col("different") * F.log(1 / q) >= F.log(tried / BY_CHANCE))
    found = found.join(counts, "term").where((q < 1) & (F.log(p / q) >= DISCLOSED * F.log(1 / q)))
    return found.where(evidence >= F.log(tried / BY_CHANCE)).select("term").distinct()


def _terms(text: Column | str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)))


def mark_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base`` (see :func:`find_personal_data`), ``spans`` and ``sanitised``.

    ``spans`` are those of ``base`` and, of kind ``term``, all places of revealing terms.
    ``sanitised`` is the text with each span replaced by its kind in brackets; of spans that overlap,
    the first is replaced.  NULL texts count as empty, rows that repeat are all marked, and existing
    columns of the same names are replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("base", "spans", "sanitised")
    row, found = fresh_name(docs, "row"), fresh_name(docs, "terms")
    revealing = saved(revealing_terms(docs, text))
    keyed = docs.withColumn(row, F.xxhash64(text))
    hits = keyed.select(row, F.explode(_terms(text)).alias("term")).join(revealing, "term")
    hits = saved(hits.groupBy(row).agg(F.array_sort(F.collect_set("term")).alias(found)))
    whole = F.coalesce(text, F.lit(""))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(found, "|"), F.lit(r")(?!\p{L})"))
    places = _found(whole, "term", pattern, F.regexp_extract_all(whole, pattern, F.lit(0)))
    marked = find_personal_data(keyed.join(hits, row, "left"), text)
    marked = marked.withColumn("spans", F.concat("base", places))
    return marked.drop(row, found).withColumn("sanitised", _sanitised(whole))


def _sanitised(text: Column) -> Column:
    spans = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["end"], x["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["text"], before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < state["at"], state).otherwise(F.struct(span["end"].alias("at"), new.alias("text")))

    done = F.aggregate(spans, start, replace)
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
