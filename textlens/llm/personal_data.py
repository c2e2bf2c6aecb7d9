"""Find personal data, and the words that would give it away once it is masked.

Four kinds of values are found by pattern: e-mail and IP addresses, payment
cards and phone numbers. Each distinct value is a protected entity. Words that
stand near an entity are weighed by information theory: with

    disclosure = PMI(word, entity) / IC(entity)
               = ln(P(entity | word) / P(entity)) / -ln(P(entity)),

the share of the entity's information that the word alone reveals. Words that
reveal enough are generalised to a placeholder, and those that reveal nearly
everything are removed. All of it runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.tables import written

BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# The patterns find what the plain ones in the comments find. Possessive repeats and look-behinds keep
# them linear in the length of a text: a match can only start where a run starts or a match has ended.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"\p{L}++"
WHOLE_WORD = r"(?<=\P{L})\p{L}++(?=\P{L})"
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]",
                "removed": ""}


def located(text: Column, pattern: Column | str) -> Column:
    """All matches of a pattern in order: array of (start, end, value), in code points, end exclusive.

    The text between the matches gives their places.
    """
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    parts = F.filter(F.zip_with(found, between, lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"))), lambda part: part["value"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(F.regexp_count(text, pattern) > 0, spans).otherwise(none)


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit is doubled and its digits summed; the total ends in 0."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add one array column per kind: its valid values as (start, end, value)."""
    text = F.coalesce("text", F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(located(text, PATTERNS[kind]), lambda s: _is_valid(kind, s["value"]))

    return docs.withColumns({kind: valid(kind) for kind in PATTERNS})


def _words(text: Column, pattern: str = WORD) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda w: F.lower(w)))


def _contexts(holders: DataFrame, reach: int) -> DataFrame:
    """Row key and values of the texts that hold personal data, one row each.

    Each value comes as entity, context and terms: the terms are the whole words
    within ``reach`` characters of it.
    """
    text = F.col("text")

    def value(kind: str, s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - reach, F.lit(0)) + 1, F.least(s["start"], F.lit(reach)))
        after = F.substring(text, s["end"] + 1, F.lit(reach))
        # Words end at the value and at both ends of the text, but not where the surroundings are cut.
        around = F.concat(F.when(s["start"] <= reach, " ").otherwise(""), before, F.lit("  "), after,
                          F.when(s["end"] + reach >= F.length(text), " ").otherwise(""))
        return F.struct(F.concat(F.lit(f"{kind}:"), F.lower(s["value"])).alias("entity"),
                        F.xxhash64(before, after).alias("context"), _words(around, WHOLE_WORD).alias("terms"))

    values = F.concat(*[F.transform(kind, lambda s, kind=kind: value(kind, s)) for kind in PATTERNS])
    return holders.select("_key", F.explode(values).alias("v")).select("_key", "v.*")


def revealing_terms(docs: DataFrame, values: DataFrame, min_disclosure: float) -> DataFrame:
    """Entity, term and disclosure of the pairs that reach ``min_disclosure``.

    Probabilities are shares of documents. Most values occur once, so a single
    context counts as well, with less weight: P(entity | word) is multiplied by
    c / (c + 1) for c different contexts of the pair. Copies of a text repeat a
    context and so are no further evidence.
    """
    entities = values.groupBy("entity").agg(F.count_distinct("_key").alias("n_entity"))
    pairs = (values.withColumn("term", F.explode("terms")).groupBy("entity", "term")
             .agg(F.count_distinct("_key").alias("n_pair"), F.count_distinct("context").alias("contexts")))
    frequency = docs.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    rarity = F.lit(float(docs.count())) / F.col("n_entity")
    given_word = F.col("contexts") / (F.col("contexts") + 1) * F.col("n_pair") / F.col("n_term")
    return (pairs.join(entities, "entity").join(frequency, "term")
            .withColumn("disclosure", F.log(given_word * rarity) / F.log(F.greatest(rarity, F.lit(2.0))))
            .filter(F.col("disclosure") >= min_disclosure).select("entity", "term", "disclosure"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind's placeholder; overlapping spans act as one."""
    placeholders = F.create_map(*[F.lit(x) for pair in PLACEHOLDERS.items() for x in pair])

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["start"] >= done["at"], placeholders[span["kind"]]).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], kept, label).alias("out"))

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    masked = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _places(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                s["end"].alias("end")))


def _terms_to_mask(holders: DataFrame, values: DataFrame, revealing: DataFrame, remove_from: float) -> DataFrame:
    """Row key and _terms: the words of a text that reveal a value it holds, with their kind of span.

    Only words that reveal any value at all are paired with the values of
    their text, so long lists of values stay cheap.
    """
    words = (holders.dropDuplicates(["_key"]).select("_key", F.explode(_words(F.col("text"))).alias("term"))
             .join(revealing.select("term").distinct(), "term", "left_semi"))
    pairs = words.join(values.select("_key", "entity").distinct(), "_key")
    kind = F.when(F.col("disclosure") >= remove_from, "removed").otherwise("term")
    return (pairs.join(revealing, ["entity", "term"])
            .groupBy("_key", "term").agg(F.max("disclosure").alias("disclosure"))
            .groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("term", kind))).alias("_terms")))


def sanitise(docs: DataFrame, reach: int = 60, min_disclosure: float = 0.5, remove_from: float = 0.8) -> DataFrame:
    """Add base_spans, spans (array of kind, start, end) and masked_text; all input columns stay.

    ``base_spans`` holds the values found by pattern, ``spans`` also the words
    that reveal them, wherever they stand in a text that holds the value: kind
    ``term`` from ``min_disclosure`` on, ``removed`` from ``remove_from`` on.
    What a word discloses is estimated from the ``reach`` characters around
    the values. Order: kind as listed in PATTERNS, then start. NULL and
    empty texts have no spans and stay as they are. Rows equal in id and text
    are treated alike. Input columns named like an added one are replaced.
    """
    docs = docs.drop("base_spans", "spans", "masked_text", *PATTERNS)
    found = (find_personal_data(docs.withColumn("_key", F.xxhash64("doc_id", "text")))
             .withColumn("base_spans", F.concat(*map(_places, PATTERNS))))
    holds_values = F.size("base_spans") > 0
    holders = written(found.filter(holds_values), "texts-with-personal-data")
    values = written(_contexts(holders, reach), "personal-values")
    revealing = written(revealing_terms(docs, values, min_disclosure), "revealing-terms")
    terms = written(_terms_to_mask(holders, values, revealing, remove_from), "terms-to-mask")

    text = F.col("text")
    spelled = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))),
                       lambda w: F.map_contains_key("_terms", F.lower(w)))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(spelled, "|"), F.lit(r")(?!\p{L})"))
    places = F.transform(located(text, F.col("_pattern")), lambda s: F.struct(
        F.col("_terms")[F.lower(s["value"])].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    outside_values = F.array_sort(F.filter(places, lambda s: ~F.exists(
        "base_spans", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"]))))
    masked = (holders.join(terms, "_key", "left")
              .withColumn("_pattern", F.when(F.col("_terms").isNotNull(), pattern))
              .withColumn("spans", F.when(F.col("_terms").isNull(), F.col("base_spans"))
                          .otherwise(F.concat("base_spans", outside_values))))
    masked = written(masked.drop("_terms", "_pattern"), "spans-to-mask").withColumn("masked_text", _masked(text, F.col("spans")))
    # Texts without values, nearly all of them, stay where they are.
    none = F.array().cast(found.schema["base_spans"].dataType)
    others = found.filter(~holds_values).withColumns({"base_spans": none, "spans": none, "masked_text": text})
    return others.unionByName(masked).drop("_key", *PATTERNS)


def listed(spans: str) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
