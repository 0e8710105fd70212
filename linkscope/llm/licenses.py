"""Known licences, found by a digest of their canonical wording.

Texts that differ only in case, punctuation, white space, copyright lines or
equivalent spellings have the same canonical form, and so the same digest.

The folder ``license_texts`` holds the known texts. A file is named for its
licence; what follows a ``~`` tells apart several texts or notices of one.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word: the first becomes the second.
EQUIVALENT = [
    ("licence", "license"), ("sub-license", "sublicense"), ("sub license", "sublicense"), ("non-commercial", "noncommercial"),
    ("copyright owner", "copyright holder"), ("favour", "favor"), ("honour", "honor"), ("organisation", "organization"),
    ("fulfil ", "fulfill "), ("whilst", "while"), ("wilful", "willful"), ("programme", "program"), ("https://", "http://"), ("&", " and "),
]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. """
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence texts and the notices that stand for a licence, by identifier.
KNOWN = [
    ("MIT", _MIT), ("MIT", "MIT License\n" + _MIT), ("MIT", "The MIT License (MIT)\n" + _MIT), ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC + _ISC_END), ("ISC", "ISC License\n" + _ISC + _ISC_END),
    ("0BSD", _ISC.split(", provided")[0] + ". " + _ISC_END),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("LicenseRef-All-rights-reserved", "All rights reserved."),
]

TEXTS = Path(__file__).with_name("license_texts")

#: Headings that people put above texts which have none.
HEADINGS = {"BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "Zlib": "zlib License"}

#: Ends the terms; what follows tells how to apply them, and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of all known texts and notices, each with and without a heading,
    a line that reserves all rights, and an appendix on how to apply the licence."""
    rows = list(KNOWN)
    for file in sorted(TEXTS.glob("*.txt")):
        name, text = file.stem.split("~")[0], file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        for form in {text, terms + end, terms}:
            for heading in {"", HEADINGS.get(name, "")}:
                rows += [(name, f"{heading}\n{form}"), (name, f"{heading}\nAll rights reserved.\n{form}")]
    return spark.createDataFrame(rows, "license string, text string")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright lines, list numbers and empty lines."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[ \t]*(?:copyright\b(?! notice| holder)|\(c\)|©)[^\n]*$", "")
    text = F.regexp_replace(text, r"(?m)^[ \t]*\(?[0-9]{1,2}[.)][ \t]+", "")
    text = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT, text)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def text_digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def known_digests(known: DataFrame) -> DataFrame:
    """(digest, license) of the licence texts in ``known`` (license, text), each
    digest once; where two licences share a text, the first by name has it."""
    lines = canonical_lines(F.col("text"))
    rows = known.where("license is not null").select("license", lines.alias("lines")).where("size(lines) > 0")
    return rows.groupBy(text_digest(F.col("lines")).alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which licence each document is, and which its lines state.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row per
    doc_id: doc_id, digest of the entire text, license (null unless the entire
    text is a known one), and notices, the licences of single lines, sorted.
    Rows with the same doc_id are read as one document that has a digest of any
    of them; a text that is null or has no words has no digest.
    """
    lines = F.col("lines")
    rows = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.when(F.size(lines) > 0, text_digest(lines))
    looked_up = rows.select("doc_id", F.inline_outer(F.array_union(
        F.array(F.struct(whole.alias("digest"), F.lit(True).alias("entire"))),
        F.transform(F.array_distinct(lines), lambda line: F.struct(F.sha2(line, 256).alias("digest"), F.lit(False).alias("entire"))))))
    found = looked_up.join(known_digests(known), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("entire"), F.col("digest"))).alias("digest"),
        F.min(F.when(F.col("entire"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("entire"), F.col("license")))).alias("notices"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that ``documents`` consist of or state."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"), known_licenses(spark))
