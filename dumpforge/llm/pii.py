"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words decide the rest.

All of it is SQL functions.  A pattern's matches and the text between them give
each match's place by a running sum over the lengths, kept per document, so a
log file with a million addresses is no harder than a million short texts.
Only lengths and scores are shuffled, never text.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.llm.common import ids_and_texts

#: Characters before and after a match in which words count as its context, and what one adds to the score.
CONTEXT = 40
CONTEXT_BONUS = 0.4
#: The fewest characters of a match whose kind has a context.
SHORTEST = 10
#: Spans with a lower score are dropped.
LEAST_SCORE = 0.5

#: Countries by the length of their account numbers (IBAN), country and check digits included.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in ACCOUNT_COUNTRIES.items())


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _bytes_at_most_255(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _mod_97(match: Column) -> Column:
    """The account number check: the first four characters go to the end, letters count from 10, the rest is 1."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))
    value = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))
    return value == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``needs`` is a string without which a text can't have a match."""

    name: str
    pattern: str
    confirms: object = None
    score: float = 1.0
    context: str = ""
    needs: str = ""


#: A lookbehind keeps a failed match from being tried again at each character of the same run.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _bytes_at_most_255),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length, needs="+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", _mod_97, 0.9),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", None, 0.3,
         r"\b(?:ssn|social security|tax ?id)\b"),
    Kind("birth_date", r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])", None, 0.2, r"\b(?:born|birth|dob)\b"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _near(runs: Column, before: Column, i: Column) -> Column:
    """The ``CONTEXT`` characters before match ``i`` and those after it, joined by a line feed.

    ``runs`` has each match with the text before it, and last the text after all
    matches; joined they are the whole text.  So the context reaches across other
    matches, and as these have a least length, a few runs are enough.
    """
    reach = range(1, ceil(CONTEXT / SHORTEST) + 1)
    left = [F.coalesce(F.substring(F.get(runs, i - k), -CONTEXT, CONTEXT), F.lit("")) for k in reversed(reach)]
    right = [F.coalesce(F.substring(F.get(runs, i + k), 1, CONTEXT), F.lit("")) for k in reach]
    return F.concat(F.substring(F.concat(*left, F.substring(before, -CONTEXT, CONTEXT)), -CONTEXT, CONTEXT), F.lit("\n"),
                    F.substring(F.concat(*right), 1, CONTEXT))


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """The matches of a kind as structs: number, i, step (characters since the last match's end, its own included), size, score."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern))

    def scored(pairs: Column, runs: Column | None = None) -> Column:
        def of_pair(pair: Column, i: Column) -> Column:
            match, before = pair["0"], pair["1"]
            score = F.lit(kind.score)
            if kind.context:
                score = score + F.when(F.lower(_near(runs, before, i)).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            if kind.confirms:
                score = F.when(kind.confirms(match), score).otherwise(0.0)
            size = F.length(match)
            return F.struct(F.lit(number).alias("kind"), i.alias("i"), (F.length(before) + size).cast("long").alias("step"),
                            size.alias("size"), score.alias("score"))

        return F.transform(F.filter(pairs, lambda p: p["0"].isNotNull()), of_pair)

    if kind.context:
        # As the one element of an array, the runs are made once per text and not once per match.
        runs = F.transform(pairs, lambda p: F.concat(p["1"], F.coalesce(p["0"], F.lit(""))))
        found = F.flatten(F.transform(F.array(F.struct(pairs.alias("pairs"), runs.alias("runs"))), lambda t: scored(t["pairs"], t["runs"])))
    else:
        found = scored(pairs)
    return F.when(text.contains(kind.needs), found) if kind.needs else found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id and spans, an array of (kind, start, end, score) in the order of ``KINDS`` and of the text.

    Places count in characters, from 0, the end exclusive.  A null or empty text
    has no spans.
    """
    texts = ids_and_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    none = F.array().cast("array<struct<kind:int,i:int,step:bigint,size:int,score:double>>")
    every = F.flatten(F.array(*[F.coalesce(_matches(F.col("text"), n, k), none) for n, k in enumerate(KINDS)]))
    rows = texts.select("row", "doc_id", F.explode_outer(every).alias("m")).select("row", "doc_id", "m.*").repartition("row")
    end = F.sum("step").over(Window.partitionBy("row", "kind").orderBy("i"))
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    spans = F.sort_array(F.collect_list(F.when(F.col("score") >= LEAST_SCORE, F.struct("kind", "start", "end", "score"))))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return placed.groupBy("row", "doc_id").agg(spans.alias("spans")).select("doc_id", F.transform("spans", lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score"))).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of addresses, cards and phones, a digest of their places, and all spans as text."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(number_of, BASE_KINDS), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
