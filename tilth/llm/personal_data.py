"""Personal data in texts: fixed forms, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers have forms of their own.  Other
identifiers do not, but people announce them alike (``password=``, ``customer
number``).  The one to three words before every known entity are candidate patterns.
They and the values that follow them make a graph, which is scored in rounds: a
pattern that known values follow nearly everywhere is trusted, and what else it
announces counts as known in the next round.  Whatever trusted patterns announce is reported too.

All of it is DataFrame work: texts are read twice, for their spans and to count how
often patterns occur; the other steps see only spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import fresh_dir, read_table

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that only their context gives away.
ANNOUNCED = "other"

# Possessive quantifiers keep very long runs from overflowing the stack; the
# look-behinds skip starts inside a run whose beginning failed already.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Values without a form of their own: a digit and this many characters at least.
VALUE = r"(?<![A-Za-z0-9_+-])(?=[A-Za-z_./+-]*+[0-9])[A-Za-z0-9_+-]++(?:[./][A-Za-z0-9_+-]++)*+"
LEAST_LENGTH = 6
#: Characters before a span that are searched for announcing words, and most words of a pattern.
LEAD, CUE_WORDS = 64, 3
#: A value that is an identifier by its looks: long, of letters and digits.
KEY_LIKE = r"^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9_-]{16,}$"

ROUNDS = 3
#: Confidence, and distinct known values, that a pattern needs.
CONFIDENCE, SUPPORT = 0.6, 3.0

SPANS = "array<struct<start:int,end:int,found:string,lead:string>>"


def spans_of(text: Column, form: str, holds) -> Column:
    """Matches of ``form`` that ``holds`` accepts, as structs of ``start``,
    ``end`` (code points, end exclusive), ``found`` and ``lead``, the text just before."""
    pieces = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("found"))
    nothing = F.array().cast(SPANS)

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        own = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"), F.substring(piece["gap"], -LEAD, LEAD).alias("lead"))
        accepted = F.coalesce(piece["found"].isNotNull() & holds(piece["found"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(accepted, F.concat(done["spans"], F.array(own))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done["spans"])


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


ACCEPTED = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": lambda m: F.length(digits(m)).between(12, 19) & F.call_function("luhn_check", digits(m)),
    "phone": lambda m: F.length(digits(m)).between(9, 15),
}
#: Cheap tests that spare most texts the search for a form.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append one array of spans per kind, and ``values``: whatever else could be an
    identifier if its context says so."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast(SPANS)
    found = {}
    for kind, form in FORMS.items():
        spans = spans_of(text, form, ACCEPTED[kind])
        maybe = text.contains(SIGNS[kind]) if kind in SIGNS else text.rlike("[0-9]")
        found[kind] = F.when(maybe, spans).otherwise(none)
    values = spans_of(text, VALUE, lambda m: F.length(m) >= LEAST_LENGTH)
    return docs.withColumns(found | {"values": F.when(text.rlike("[0-9]"), values).otherwise(none)})


def plain(text: Column) -> Column:
    """Text in lower case, with one space for white space, quotes and opening brackets,
    and none around the signs ``=``, ``:`` and ``#``."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"[\s\"'(\[{]+", " "), r"\x20?([=:#])\x20?", "$1")


def cues(lead: Column) -> Column:
    """The last word of ``lead``, the last two and so on, each with the space or sign
    after it; none where something else comes last."""
    found = [F.regexp_extract(plain(lead), rf"(?:^|(?<=[\x20=:#]))((?:[\p{{L}}_]{{1,20}}[\x20=:#]){{{n}}})$", 1) for n in range(1, CUE_WORDS + 1)]
    return F.array_remove(F.array_distinct(F.array(*found)), "")


def cue_totals(texts: DataFrame, candidates: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``cue`` of ``candidates`` occurs in all texts, whatever follows it."""
    words = texts.select(F.split(plain(F.col(text_col)), r"(?<=[\x20=:#])").alias("words"))

    def ending_at(word: Column, at: Column) -> Column:
        runs = [word]
        for back in range(1, CUE_WORDS):
            runs.append(F.concat(F.get("words", at - back), runs[-1]))
        return F.array(*runs)

    runs = words.select(F.explode(F.transform("words", ending_at)).alias("runs")).select(F.explode("runs").alias("cue"))
    return runs.join(candidates, "cue").groupBy("cue").agg(F.count("*").alias("total"))


def confident_patterns(graph: DataFrame, totals: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Cues that announce identifiers, from a graph of ``cue``, ``value``, whether it is
    ``known`` (0 or 1) and their number ``n``, and from each cue's ``total``.

    A cue's confidence is the share of its occurrences that known values follow, so
    everyday words have little.  A value that a trusted cue announces counts as known
    in the next round, as much as that cue is trusted.
    """
    scored = graph.withColumn("score", F.col("known").cast("double"))
    for _ in range(rounds):
        sums = scored.groupBy("cue").agg(F.sum(F.col("n") * F.col("score")).alias("followed"), F.sum("score").alias("support"))
        rated = sums.where(F.col("support") >= SUPPORT).join(totals, "cue").withColumn("confidence", F.least(F.lit(1.0), F.col("followed") / F.col("total")))
        trusted = rated.where(F.col("confidence") >= CONFIDENCE).select("cue", "confidence")
        values = graph.join(trusted, "cue").groupBy("value").agg(F.max("confidence").alias("best"))
        scored = graph.join(values, "value", "left").withColumn("score", F.greatest(F.col("known").cast("double"), F.coalesce("best", F.lit(0.0))))
    return trusted.select("cue")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``, ``n_other`` and the ``spans`` as structs of ``start``, ``kind``
    and ``end``, in that order.

    Fixed forms are matched kind by kind from the left; spans of different kinds
    may overlap.  Identifiers known by context alone have the kind ``other`` and
    never touch a span of a fixed form.  Null texts hold nothing; repeated rows
    are reported as often as they occur.
    """
    spark = docs.sparkSession
    place = fresh_dir(spark, "personal-data")
    found = with_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text").drop("text")
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(place)
    found = spark.read.parquet(place)

    fixed = F.concat(*KINDS)
    loose = (
        found.where(F.size("values") > 0)
        .select("row", F.filter("values", lambda v: ~F.exists(fixed, lambda s: (s["start"] < v["end"]) & (s["end"] > v["start"]))).alias("values"))
        .select("row", F.explode("values").alias("m"))
        .select("row", "m.start", "m.end", F.col("m.found").alias("value"), F.explode(cues(F.col("m.lead"))).alias("cue"))
    )
    seeds = found.select(F.explode(fixed).alias("m")).select(F.explode(cues(F.col("m.lead"))).alias("cue"), F.col("m.found").alias("value"), F.lit(1).alias("known"))
    known = seeds.unionByName(loose.select("cue", "value", F.col("value").rlike(KEY_LIKE).cast("int").alias("known")))
    place = fresh_dir(spark, "mentions")
    known.groupBy("cue", "value").agg(F.max("known").alias("known"), F.count("*").alias("n")).write.parquet(place)
    graph = spark.read.parquet(place)
    # Written first, so that Spark knows their size and spares the texts a shuffle if they are few.
    place = fresh_dir(spark, "cues")
    graph.groupBy("cue").count().where(F.col("count") >= SUPPORT).select("cue").write.parquet(place)
    candidates = spark.read.parquet(place)
    place = fresh_dir(spark, "cue-totals")
    cue_totals(docs, candidates, text_col).write.parquet(place)
    span = F.struct("start", F.lit(len(KINDS)).alias("order"), "end")
    more = loose.join(confident_patterns(graph, spark.read.parquet(place)), "cue").groupBy("row").agg(F.collect_set(span).alias("more"))

    ordered = F.concat(*(_numbered(kind, number) for number, kind in enumerate(KINDS)))
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    names = F.array(*map(F.lit, [*KINDS, ANNOUNCED]))
    return (
        found.join(more, "row", "left")
        .withColumn("__all", F.array_sort(F.concat(ordered, F.coalesce("more", none))))
        .select(
            F.col("id").alias(id_col),
            *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
            F.size(F.coalesce("more", none)).cast("long").alias("n_other"),
            F.transform("__all", lambda s: F.struct(s["start"].alias("start"), F.get(names, s["order"]).alias("kind"), s["end"].alias("end"))).alias("spans"),
        )
    )


def _numbered(spans: str, number: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("order"), s["end"].alias("end")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of the spans of fixed form."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    fixed = joined(F.filter("spans", lambda s: s["kind"] != ANNOUNCED))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2(fixed.cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), "n_other")
