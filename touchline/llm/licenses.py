"""Licence scans by canonical digest.

A text's canonical form has lower case, single spaces for punctuation, no
copyright lines, and one spelling for words that licences spell in several
ways.  Two texts are the same licence when the digests of their canonical
forms are equal.  A document is looked up as a whole, and so are its
paragraphs and lines, where notices stand.

Null and empty texts, and texts of copyright lines only, have no digest and
match nothing.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from touchline.llm.rows import ROW, number_rows

# Words that licence texts spell in more than one way, and the spelling kept.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "sub licence": "sublicense", "non infringement": "noninfringement", "non commercial": "noncommercial",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment", "organisation": "organization", "authorised": "authorized",
    "favour": "favor", "fulfil": "fulfill", "judgement": "judgment", "per cent": "percent", "whilst": "while",
    "https": "http", "v2": "version 2", "v3": "version 3",
}
# Lines that name an owner: a copyright sign, year or placeholder follows.  Terms and blanks that a line break puts first
# stay.  The reservation of rights goes wherever it stands.
COPYRIGHT_LINE = r"(?m)^(?!.*__)[^\w\n]*((copyright|\(c\)|©)[ \t:]*(\(c\)|©|\d{4}\b|[<\[{]|by\b)|\(c\)[ \t]*\d{4}\b|©).*$|\ball\s+rights\s+reserved\b"


def layouts(text: str) -> set[str]:
    """The text as it is and with one line per paragraph, each also without what follows its terms.

    Copyright lines are told by how they begin, so other line breaks can change what is left of a text.
    """
    terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]
    out = {text, terms}
    for form in (text, terms):
        # Lines with a copyright sign stay lines of their own.
        parts = re.split(r"(?mi)^([ \t]*copyright \(.*\n)", form)
        out.add("".join(re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", part) for part in parts))
    return out


def known_licenses(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Licence texts to look for (license, text), from a JSON object of names and texts."""
    file = Path(path) if path else Path(__file__).with_name("licenses.json")
    texts = json.loads(file.read_text(encoding="utf-8"))
    return spark.createDataFrame([(name, text) for name, forms in texts.items()
                                  for form in forms for text in sorted(layouts(form))],
                                 "license string, text string")


def canonical_lines(text: Column) -> Column:
    """Lower case, punctuation as spaces, one spelling, no copyright lines; line breaks stay."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    spelled = F.concat(F.lit(" "), F.regexp_replace(plain, "\n", " \n "), F.lit(" "))
    # A spelling of two words is told across a line break once its first word stands on the next line.
    openers = "|".join(sorted({other.split()[0] for other in SPELLINGS if " " in other}))
    spelled = F.regexp_replace(spelled, rf" ({openers}) +\n +", " \n $1 ")
    for other, kept in SPELLINGS.items():
        spelled = F.replace(spelled, F.lit(f" {other} "), F.lit(f" {kept} "))
    return spelled


def joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\n ]{2,}", " "))


def digest(text: Column) -> Column:
    """SHA-256 of canonical text; null when nothing is left of it."""
    return F.when(text != "", F.sha2(text, 256))


def terms(lines: Column) -> Column:
    """The part of a canonical text that ends with its terms; what follows tells how to apply them."""
    return F.regexp_extract(lines, r"(?s)^.*?\bend\s+of\s+terms\s+and\s+conditions\b", 0)


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row: digest of its whole text, the licence that it is as a whole, and all licences found in it."""
    catalog = known.select(digest(joined(canonical_lines(F.col("text")))).alias("part"), "license").distinct()
    lines = number_rows(docs.select("doc_id", "text")).select(ROW, F.col("doc_id").cast("long"), canonical_lines(F.col("text")).alias("lines"))
    # The text's digest is taken before the explosion, which would take it once per part.
    whole = lines.withColumns({"text_sha256": digest(joined(F.col("lines"))), "terms_sha256": digest(joined(terms(F.col("lines"))))})
    parts = whole.select(ROW, "doc_id", "text_sha256", "terms_sha256", F.explode_outer(
        F.concat(F.array("lines", terms(F.col("lines"))), F.split("lines", "\n +\n"), F.split("lines", "\n"))).alias("part"))
    # The catalogue is a fixed file, and only its digests are sent.
    found = parts.withColumn("part", digest(joined(F.col("part")))).join(F.broadcast(catalog), "part", "left")
    same = F.max(F.when(F.col("part").isin(F.col("text_sha256"), F.col("terms_sha256")), F.col("license")))
    return found.groupBy(ROW, "doc_id", "text_sha256").agg(
        same.alias("license"), F.array_sort(F.collect_set("license")).alias("notices")).drop(ROW)
