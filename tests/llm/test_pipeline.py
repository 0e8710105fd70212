"""The corpus pipeline as a whole. All texts, numbers and labels are made up."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

ITEM = "which of the nine old river ports lies nearest to the great salt lake in the north"


def _text(i):
    rng = np.random.default_rng(i)
    return " ".join(f"w{int(k)}" for k in rng.integers(0, 5000, 60)) + "."


def test_each_stage_does_its_part(spark, scratch):
    texts = {i: _text(i) for i in range(120)}
    bad = [i for i in texts if i % 4 == 3]
    texts |= {i: f"{texts[i]} horrid filth" for i in bad}
    texts |= {200: texts[0], 201: texts[1] + " more", 202: f"{_text(202)} {ITEM} {_text(203)}", 203: f"{_text(204)} card 4111 1111 1111 1111", 204: None, 205: ""}
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({"quality": F.lit("own"), "keep": F.lit(7)})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i not in bad), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        assert kept.where("quality = 'own' and keep = 7").count() == kept.count()
        left.append({r.doc_id for r in kept.collect()})
    good, single, clean, private = left
    assert good & set(range(120)) == set(range(120)) - set(bad) and {200, 201, 202, 203} <= good
    assert good - single == {200, 201} or good - single == {200, 201, 205}  # a null text and an empty one may be one
    assert single - clean == {202} and private == clean

    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == private
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = np.frombuffer(b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 2), key=lambda r: r.start)), "<u4")
    assert ids.tolist() == tokenizer.encode(texts[2], add_special_tokens=False).ids + [1]
    hidden = tokenizer.decode(np.frombuffer(b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 203), key=lambda r: r.start)), "<u4").tolist())
    assert "card" in hidden and "4111111111111111" not in hidden.replace(" ", "")
