"""Find documents that are, or carry, a known licence text.

Texts are brought to a canonical form, so that case, punctuation, line breaks,
copyright lines and equivalent spellings make no difference, and the digest of the
whole canonical text is looked up among those of the known licences.  Only texts
that open with a word that a known one opens with are brought to that form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import documents
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import write_and_read

# Spellings that count as the same word in a licence, as endings and what they become.
SPELLINGS = {
    r"licenc(e|ed|es|ing)\b": "licens$1",
    r"is(e|ed|es|ing|ation)\b": "iz$1",
    r"our(ed|s|able)?\b": "or$1",
    r"dgement\b": "dgment",
}

# Words after "copyright" that belong to the prose of a licence, where a line may break before "copyright".
_PROSE = "notices?|holders?|owners?|licen[cs]e[sd]?|laws?|statements?|permissions?|interests?|treaty|disclaimers?|and|or|in|on|of|is|as|to|for|resulting|protection|status|material|conditions?|the (?:software|program|library)"
_MARKS = r"[^\p{L}\p{N}\n]*"
_CUT = r"[\[<{][^\[\]<>{}\n]*\n[^\[\]<>{}\n]*[\]>}]"
# Lines that state a copyright: the word or sign with a year, a placeholder or a name, or the reservation of all rights.
# A placeholder in brackets that a line break cuts in two takes the rest of the next line with it.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:©"
    rf"|\([cC]\){_MARKS}(?:\d{{4}}|(?i:copyright)\b)"
    rf"|\(?(?i:copyright)\b(?:{_MARKS}(?:\d{{4}}|©|\([cC]\)|(?=[<\[{{]))|[ \t:]+(?!(?i:{_PROSE})\b)\p{{Lu}})"
    rf"|(?i:all rights reserved){_MARKS}$)[^\n]*?(?:{_CUT}[^\n]*)?$"
)


# Addresses of the Free Software Foundation, which differ between printings of one licence, as canonical words.
ADDRESS = (
    r"(?:^| )(?:(?:51 franklin st(?:reet)?|59 temple place|675 mass(?:achusetts)? ave(?:nue)?|31 milk st(?:reet)?)(?: \w+){1,8}? usa"
    r"|https? (?:www )?(?:fsf|gnu) org(?: (?:licen[cs]es|philosophy|copyleft|[al]?gpl|why not lgpl|html)\b)*)(?= |$)"
)


def _without_copyright(text: Column) -> Column:
    return F.regexp_replace(text, COPYRIGHT_LINE, " ")


def _spelled(text: Column) -> Column:
    for ending, spelling in SPELLINGS.items():
        text = F.regexp_replace(text, ending, spelling)
    return text


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines, punctuation and the publisher's address, in one spelling."""
    words = F.trim(F.regexp_replace(F.lower(_without_copyright(text)), r"[^\p{L}\p{N}]+", " "))
    return _spelled(F.trim(F.regexp_replace(words, ADDRESS, "")))


def opening(text: Column) -> Column:
    """The first word of the canonical text, without a look at the rest."""
    return _spelled(F.regexp_extract(F.lower(F.regexp_extract(_without_copyright(text), r"[\p{L}\p{N}]+", 0)), r"[\p{L}\p{N}]*", 0))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def _names() -> dict[str, list[str]]:
    lines = files("ledgerlens.llm").joinpath("license_names.txt").read_text("utf-8").splitlines()
    return {key: names.split(" | ") for key, names in (line.split(": ", 1) for line in lines if not line.startswith("#"))}


def _layouts(license: str, text: str, names: list[str]) -> Iterator[str]:
    """A short licence text as it is published: with or without a title and numbers, and in its older wording."""
    for words in {text, text.replace("and/or", "and")}:
        for body in {words, re.sub(r"(?m)^\d\. ", "", words)}:
            for name in names:
                yield from (f"{title}\n\n{body}" for title in (name, f"The {name}", f"{name} ({license})", f"The {name} ({license})"))
            yield body


def _notices(license: str, names: list[str]) -> Iterator[str]:
    """The usual sentences that put a work under a licence."""
    yield f"SPDX-License-Identifier: {license}"
    works = [f"This {work} is " for work in ("work", "project", "software", "program", "library", "file", "code", "document")]
    for name in names:
        for start in ["", *works]:
            for verb in ("licensed", "released", "distributed", "available"):
                yield from (f"{start}{verb} under {the}{name}" for the in ("", "the ", "the terms of the "))
        family, _, version = name.partition(", version ")
        if version and license.startswith(("GPL", "LGPL", "AGPL")):
            for work in ("program", "library", "file", "software"):
                grant = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {family} as published by the Free Software Foundation"
                for condition in (f"either version {version} of the License, or (at your option) any later version.", f"version {version} of the License.", f"version {version}."):
                    yield f"{grant}; {condition}"


def known_licenses(spark: SparkSession) -> DataFrame:
    """The packaged licence texts in their usual layouts, and notices: license, text.

    A licence counts by family and version, whether or not a notice allows later versions.
    """
    folder, names = files("ledgerlens.llm"), _names()
    rows = [(license, text) for license in names for text in _notices(license, names[license])]
    for file in folder.joinpath("license_texts").iterdir():
        text, end, appendix = file.read_text("utf-8").partition("END OF TERMS AND CONDITIONS")
        rows += [(file.name.removesuffix(".txt"), x) for x in {text, text + end, text + end + appendix}]
    for entry in folder.joinpath("known_licenses.txt").read_text("utf-8").split("\n== ")[1:]:
        license, text = entry.split("\n", 1)
        rows += [(license, x) for x in (_layouts(license, text, names[license]) if "\n" in text.strip() else [text])]
    return spark.createDataFrame(rows, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with ``license``, that which the whole text is, and ``notices``, those that a line of it is.

    A notice may also fill a paragraph of several lines, unless the whole text is a licence.

    ``known`` has columns license and text; of several licences with one canonical
    text the first by name counts.  A text without letters or digits, or NULL, is no
    licence; ``notices`` is sorted, without repeats, and empty if there are none.
    Each different text is looked up once, so repeated rows and NULL ids do no harm.
    """
    spark = docs.sparkSession
    openings = [r[0] for r in known.select(opening(F.col("text"))).distinct().collect()]
    digests = known.select(digest(F.col("text")).alias("digest"), "license").filter(F.col("digest") != F.sha2(F.lit(""), 256))
    digests = broadcast_if_small(digests.groupBy("digest").agg(F.min("license").alias("license")))
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("license", "notices"))).alias("row")
    rows = docs.select(kept, "text", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("text_size"))
    part = lambda kind: lambda text: F.struct(F.lit(kind).alias("kind"), text.alias("part"))
    lines = F.transform(F.split("text", "\n"), part("line"))
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), lambda p: p.contains("\n"))
    parts = F.concat(F.array(part("whole")(F.col("text"))), lines, F.transform(paragraphs, part("paragraph")))
    parts = rows.filter("text IS NOT NULL").select("text_hash", "text_size", F.inline(parts))
    found = parts.withColumn("digest", F.when(opening(F.col("part")).isin(openings), digest(F.col("part")))).join(digests, "digest")
    of = lambda kind: F.when(F.col("kind") == kind, F.col("license"))
    whole = F.min(of("whole"))
    several = F.when(whole.isNull(), F.collect_set(of("paragraph"))).otherwise(F.array().cast("array<string>"))
    notices = F.array_sort(F.array_union(F.collect_set(of("line")), several)).alias("notices")
    whole = whole.alias("license")
    found = write_and_read(spark, found.groupBy("text_hash", "text_size").agg(whole, notices), "licenses")
    joined = rows.join(broadcast_if_small(found), ["text_hash", "text_size"], "left")
    return joined.select("row.*", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licence that its whole text is, if any, and the licences that its lines name."""
    return find_licenses(documents(spark, tables_dir).select("doc_id", "text"), known_licenses(spark)).drop("text")
