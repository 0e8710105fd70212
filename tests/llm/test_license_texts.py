"""Every known licence text is found again after harmless changes, which are made up here."""

import re

from linkscope.llm.licenses import TEXTS, known_licenses, scan_licenses

SCHEMA = "doc_id long, text string"


def _changed(text):
    """Other case, quotes, line breaks, list marks and spelling, and an owner's line on top."""
    text = re.sub(r"(?m)^[ \t]*[0-9]{1,2}\.[ \t]+", " * ", text.replace("license", "licence").replace("\"", "''"))
    return "Copyright (c) 2001 Some Body\n\n" + text.upper().replace("\n", " \r\n\t")


def test_each_text_is_found(spark):
    files = sorted(TEXTS.glob("*.txt"))
    rows = [(i, _changed(f.read_text("utf-8"))) for i, f in enumerate(files)]
    got = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, SCHEMA), known_licenses(spark)).collect()}
    assert {f.stem: got[i] for i, f in enumerate(files)} == {f.stem: f.stem.split("~")[0] for f in files}
    assert len(files) > 25


def test_parts_and_additions(spark):
    """Terms without their appendix are the licence; half of them, or a further clause, are not."""
    apache, bsd = ((TEXTS / f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "BSD-3-Clause"))
    terms = apache[:apache.index("APPENDIX")]
    texts = [terms, "BSD 3-Clause License\n\nCopyright 2020, A. Body\nAll rights reserved.\n" + bsd, terms[:5000], bsd + "4. Not for sale.", "", None]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA), known_licenses(spark)).collect()
    assert {r.doc_id: r.license for r in rows} == {0: "Apache-2.0", 1: "BSD-3-Clause", 2: None, 3: None, 4: None, 5: None}
    assert scan_licenses(spark.createDataFrame([], SCHEMA), known_licenses(spark)).collect() == []
