"""Licence scan: ordered signature rules over the words of a text.

A text is lowered and reduced to its words with one space between them. Texts
without any licence keyword are done after that. For the rest, a rule's pattern is tried
only if its keyword occurs. A detection is dropped if another of the same or a better rank
contains it; those that merely overlap both stay.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.license_rules import Rule, rules
from usage_analytics.llm.shared import text_of

#: Phrases that are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Ranks of the rules, from 1.
RANKS = 5
ABBREVIATIONS = {"gpl", "lgpl", "agpl", "bsd", "cc0", "0bsd"}
#: Every text that any rule matches has one of these.
HINTS = ["licens", "licenc", "gpl", "gfdl", "creative commons", "spdx", " cc ", "cc0", " bsd", " mit no ", " apache 2", " org ", "public domain", "rights reserved", " mpl ", " mplv2", "wtfpl", "eupl", "odbl", "cddl", " under ", " net ", " hereby ", " redistribution ", " redistribute ", " endorse ", " unencumbered ", " misrepresented "]


def words_of(text: Column) -> Column:
    """' w0 w1 ... ' in lower case: one space around every word, a single space if there is none.

    Lowering letters beyond A-Z too makes no difference: they are word characters either way.
    """
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _words(padded: Column) -> Column:
    """How many words a stretch with a space after each of them holds."""
    return F.length(padded) - F.length(F.replace(padded, F.lit(" "), F.lit("")))


def _gate(keyword: str) -> str:
    """A rule's keyword as it stands in the spaced words; abbreviations may have a version attached."""
    return f" {keyword}" if keyword in ABBREVIATIONS else f" {keyword} "


def _detections(words: Column, table: list[Rule]) -> Column:
    """Every place where a rule's pattern matches, as (start, negative end, rank, label, sure) by start.

    Of matches of one rule inside each other, as with an optional first word, the inner one counts.
    """
    listed = F.array(*[
        F.struct(
            F.lit(_gate(r.keyword)).alias("keyword"), F.lit(f"(?<= )(?={r.pattern} )").alias("starts"), F.lit(f"^{r.pattern}(?= )").alias("whole"),
            F.lit(r.rank).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.sure).alias("sure"),
        )
        for r in table
    ])
    none = F.array().cast("array<struct<start:int,stop:int,rank:int,label:string,sure:double>>")

    def places(rule: Column) -> Column:
        def step(state: Column, stretch: Column) -> Column:
            length = F.length(F.call_function("regexp_extract", stretch, rule["whole"], F.lit(0)))
            hit = F.struct(state["at"].alias("start"), (-state["at"] - length).alias("stop"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["sure"].alias("sure"))
            found = F.when(length > 0, F.concat(state["found"], F.array(hit))).otherwise(state["found"])
            return F.struct((state["at"] + F.length(stretch)).alias("at"), found.alias("found"))

        return F.aggregate(F.split(words, rule["starts"]), F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])

    # Each keyword is looked for once; the one-element array hands the finds to the filter as a value.
    keywords = F.array(*[F.lit(k) for k in sorted({_gate(r.keyword) for r in table})])
    present = F.array(F.filter(keywords, lambda k: F.contains(words, k)))
    tried = F.flatten(F.transform(present, lambda found: F.filter(listed, lambda r: F.array_contains(found, r["keyword"]))))
    return F.array_sort(F.flatten(F.transform(tried, places)))


def _resolve(found: Column) -> Column:
    """Drop every detection that one of the same or a better rank contains.

    Detections come by start, longer ones first, so only earlier ones can contain a later one. It is
    enough to know how far those of each rank have reached.
    """
    none = F.filter(found, lambda _: F.lit(False))

    def step(state: Column, hit: Column) -> Column:
        end = -hit["stop"]
        better = F.array_max(F.slice(state["reach"], 1, hit["rank"]))
        reach = F.transform(state["reach"], lambda r, i: F.when(i == hit["rank"] - 1, F.greatest(r, end)).otherwise(r))
        return F.struct(reach.alias("reach"), F.when(better >= end, state["kept"]).otherwise(F.concat(state["kept"], F.array(hit))).alias("kept"))

    start = F.struct(F.array_repeat(F.lit(0), RANKS).alias("reach"), none.alias("kept"))
    return F.aggregate(found, start, step, lambda state: state["kept"])


def scan(docs: DataFrame, table: list[Rule] | None = None) -> DataFrame:
    """Licence phrases and labels of every text in ``docs``.

    Returns doc_id, n_words, n_base (places of the phrases in PHRASES), first_word and last_word
    (their smallest and largest first word, from 0; null without any), base_labels, labels (those
    of the rules too; both distinct, sorted, comma-joined), score (0 to 1, the surest detection)
    and detections (start and end in the spaced words, rank, label, sure). Null texts count as
    empty; repeated rows repeat their result; other columns are ignored.
    """
    table = rules() if table is None else table
    gate = reduce(operator.or_, [F.contains("words", F.lit(hint)) for hint in HINTS])
    phrase = f"(?<= )(?=(?:{'|'.join(PHRASES)}) )"
    words = docs.select("doc_id", words_of(text_of()).alias("words"))
    staged = words.withColumn("gated", gate).select(
        "doc_id", (_words(F.col("words")) - 1).cast("bigint").alias("n_words"), "words",
        F.when(F.col("gated"), F.split("words", F.lit(phrase))).alias("parts"),
        F.when(F.col("gated"), _resolve(_detections(F.col("words"), table))).alias("detections"),
    )
    has_base = F.coalesce(F.size("parts") > 1, F.lit(False))
    base = F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), label) for p, label in PHRASES.items()]))
    named = staged.withColumn("base", F.array_sort(F.when(has_base, base).otherwise(F.array().cast("array<string>"))))
    labels = F.array_sort(F.array_distinct(F.concat("base", F.coalesce(F.transform("detections", lambda d: d["label"]), F.array().cast("array<string>")))))
    sure = F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0))
    return named.select(
        "doc_id", "n_words",
        F.when(has_base, F.size("parts") - 1).otherwise(0).cast("bigint").alias("n_base"),
        F.when(has_base, _words(F.col("parts")[0]) - 1).cast("bigint").alias("first_word"),
        F.when(has_base, F.col("n_words") - _words(F.element_at("parts", -1))).cast("bigint").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        sure.alias("score"),
        F.coalesce("detections", F.array().cast("array<struct<start:int,stop:int,rank:int,label:string,sure:double>>")).alias("detections"),
    )
