"""Corpus operators against plain versions of themselves, on small odd tables.

All texts, names and numbers here are made up for the tests.
"""

import hashlib
import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkscope.llm import containment, fingerprints, languages, licenses, ngram_join, packing, pseudonyms, quality, repeated_spans, urls
from linkscope.llm.components import connected_components

COMMON = "the red fox ran over nine low hills and slept under an old tree near the quiet river bank until dawn came. "
STORY = " ".join(f"word{i}" for i in range(60)) + "."
TEXTS = [
    (1, STORY, "en", "a"), (2, STORY.replace("word59", "other"), "en", "a"), (3, STORY.upper(), None, "b"),
    (4, COMMON + "First ending here. And more of it.", "en", None), (5, COMMON + "A second one follows. With its own words.", "en", "b"),
    (6, None, "de", "b"), (7, "", None, None), (8, " \n\t", "de", "c"), (9, "der Hund und die Katze schlafen über den Häusern", "de", "c"),
    (10, "ab", "en", "c"), (11, "x" * 50_000, "en", "c"), (12, "naïve 🦊   text", "fr", "c"), (12, "naïve 🦊   text", "fr", "c"), (None, STORY, "en", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names the operators use themselves."""
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, lang string, source string")
    return rows.withColumns({"n": F.lit("x"), "id": F.lit(1), "group": F.lit(2), "length": F.lit(0)}).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_similar_documents(docs):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, 3, 90).collect())
    n = {i: len(shingles(t, 3)) for i, t, *_ in TEXTS}
    first = {2: 1, 3: 1}
    assert got == sorted((i or 0, n[i], first.get(i, i)) for i, *_ in TEXTS)


def test_similar_documents_of_an_empty_table(docs):
    assert ngram_join.similar_documents(docs.where("false")).collect() == []


def test_chains_of_near_copies(spark, monkeypatch):
    """Whatever the order of the shingles, each text links to the next one's copy."""
    monkeypatch.setattr(ngram_join, "shingle_frequencies", lambda texts, words: np.zeros(ngram_join.ORDER_BUCKETS, np.uint64))
    texts = {}
    for chain in range(60):
        words = [f"c{chain}w{i}" for i in range(70)]
        for step, place in enumerate((None, 20, 45)):
            if place:
                words[place] = "changed"
            texts[3 * chain + step] = " ".join(words)
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    alike = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])}
    assert alike == {(i, i + 1) for i in texts if i % 3 < 2}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.similar_documents(rows, 3, 90).collect()} == {i: i - i % 3 for i in texts}


def test_texts_that_share_one_run_are_not_compared(spark, monkeypatch):
    """Also if that run comes first in the order of all of them."""
    pairs, verified = [], ngram_join._verified
    monkeypatch.setattr(ngram_join, "shingle_frequencies", lambda texts, words: np.zeros(ngram_join.ORDER_BUCKETS, np.uint64))
    monkeypatch.setattr(ngram_join, "_verified", lambda found, *rest: pairs.append(found.count()) or verified(found, *rest))
    first = min((f"one{i} shared run" for i in range(5000)), key=lambda run: next(ngram_join.shingle_sets(pa.array([run]), 3))[0])
    rows = spark.createDataFrame([(i, " ".join([*(f"t{i}w{j}" for j in range(40)), first])) for i in range(12)], "doc_id long, text string")
    assert all(r.doc_id == r.component_id for r in ngram_join.similar_documents(rows, 3, 90).collect())
    assert pairs == [0, 0]


@pytest.mark.parametrize("percent", [50, 90])
def test_similar_documents_of_all_sizes(spark, percent):
    """Against a comparison of all pairs, with copies that lack some words or have others."""
    rng = np.random.default_rng(percent)
    texts = {}
    for i in range(240):
        words = texts[int(rng.integers(i))].split() if i % 4 else [f"w{w}" for w in rng.integers(0, 400, rng.choice([1, 2, 3, 12, 40, 250]))]
        for _ in range(int(rng.integers(0, 2 + len(words) // 15)) if i % 4 else 0):
            words[int(rng.integers(len(words)))] = f"w{rng.integers(0, 400)}"
        texts[i] = " ".join(words[:max(1, len(words) - int(rng.integers(0, 3)))])
    sets, smallest = {i: shingles(t, 1) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = {i: low if c == high else c for i, c in smallest.items()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.similar_documents(rows, 1, percent).collect()} == smallest


def test_one_of_similar_documents_stays(spark, docs):
    """Also rows without a doc_id, and one of those equal in doc_id and text."""
    more = docs.union(docs.where("doc_id is null")).union(docs.where("doc_id is null").withColumn("text", F.lit("no number")))
    kept = corpus_pipeline.keep_one_of_similar(spark, more, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted({(i or 0, t or "") for i, t, *_ in TEXTS if i not in (2, 3)} | {(0, "no number")})


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    assert dict(connected_components(edges).collect()) == {i: 0 for i in range(1, 41)} | {100: 90}


def test_contained_items(spark, docs):
    item = " ".join(f"word{i}" for i in range(20, 40))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "ab"), (5, "word1 word3 word5 word7 word9 word11")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in containment.contained_items(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (None, 1), (10, 4)}
    clean = containment.without_items(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS) - 5
    assert containment.contained_items(docs, items.where("false")).count() == 0


def test_packing_round_trip(docs, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = packing.pack_documents(docs.where("doc_id != 12"), tokenizer_file, 64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text, *_ in TEXTS:
        if doc_id not in (None, 12):
            pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
            assert all(r.length <= 64 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length for r in pieces)
            ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@cache
def _encoders(tokenizer_file):
    return packing.WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8")), Tokenizer.from_file(tokenizer_file)


def _same_ids(tokenizer_file, texts):
    """Whether the word encoder gives the ids of the tokenizer itself for each text."""
    encoder, tokenizer = _encoders(tokenizer_file)
    ids, begins = encoder.encode(pa.array(texts, pa.string()))
    found = [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
    return found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_are_encoded_as_in_whole_texts(tokenizer_file):
    assert _same_ids(tokenizer_file, [
        "İstanbul ΣΑΣ. it's 'sun '' don't...!a.b c1,2 ½ .\tq\x0b\x85é ́x", "中文字。 กำ 한글\r\n'", "a" * 3000 + ".", None, "",
        "SAHİBİ. SAHİBİ Éa. éa. ÑANDÚ, I\u0307. \u0130.", "a <|endoftext|>. b<|startoftext|>c <|endoftext|", "<|startoftext|>",
    ])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aAé.,'!s İΣ\n\u0301"))), max_size=4))
def test_any_text_gets_the_ids_of_the_tokenizer(tokenizer_file, texts):
    assert _same_ids(tokenizer_file, texts)


def test_fingerprints(docs):
    rows = fingerprints.fingerprint_documents(docs).collect()
    assert len(rows) == len(TEXTS)
    ordered = sorted(((-1 if i is None else i, t or "") for i, t, *_ in TEXTS))
    by_id = {r.doc_id: r for r in rows}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        if doc_id not in (12,):
            cut = len(text) // 4
            edited = text[:len(text) - cut] + following[:cut]
            row = by_id[None if doc_id == -1 else doc_id]
            assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert by_id[1].fingerprint == by_id[None].fingerprint and by_id[1].near_next > 0.8 > 0.2 > by_id[5].near_next
    assert fingerprints.fingerprint_documents(docs.where("false")).count() == 0


def test_window_entropies_match_a_direct_count():
    data = np.frombuffer((STORY + COMMON).encode(), np.uint8)
    counts = [np.bincount(data[i:i + fingerprints.WINDOW]) for i in range(len(data) - fingerprints.WINDOW + 1)]
    direct = [(fingerprints._MOST - fingerprints._TERM[c].sum()) * (fingerprints.LEVELS - 1) // fingerprints._MOST for c in counts]
    assert fingerprints.entropy_levels(data).tolist() == direct


def test_repeated_spans(docs):
    rows = {r.doc_id: r for r in repeated_spans.without_repeated_spans(docs).collect()}
    texts = {i: t for i, t, *_ in TEXTS}
    assert rows[None].text == STORY and rows[1].text == "" and rows[3].text == ""
    assert rows[6].text is None and all(rows[i].text == texts[i] and not rows[i].removed_spans for i in (4, 5, 7, 8, 9, 10, 11, 12))


def test_repeated_spans_reach_both_ends(spark):
    """Copies lose their short first and last sentences too, alone and inside other texts."""
    def sentence(name, n):
        return " ".join(f"{name}{i}" for i in range(n)) + ". "

    passage = sentence("a", 3) + sentence("b", 25) + sentence("c", 12) + sentence("d", 15) + sentence("e", 2)
    rows = [(1, passage), (2, passage), (3, sentence("f", 9) + passage + sentence("g", 8)), (4, "ha. " * 90)]
    got = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: passage, 2: "", 3: sentence("f", 9) + sentence("g", 8), 4: "ha. " * 20}


def test_repeated_spans_without_ascii_stops(spark):
    """Passages are found at any offset in long sentences, and in scripts without spaces."""
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    def signs(first, n):
        return "".join(chr(0x4E00 + first + 7 * i) for i in range(n))

    passage, chinese = words("p", 60), signs(0, 18) + "。" + signs(1, 12) + "！" + signs(2, 20) + "。"
    rows = [(1, f"{words('a', 7)} {passage} {words('b', 40)}"), (2, f"{words('c', 50)} {passage} {words('d', 9)}"),
            (3, signs(3, 25) + "。" + chinese + signs(4, 9)), (4, signs(5, 11) + "？" + chinese + "ABC" + signs(6, 14))]
    got = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1] and got[3] == rows[2][1]
    left = got[2].split()
    assert [w for w in left if w[0] != "p"] == words("c", 50).split() + words("d", 9).split() and sum(w[0] == "p" for w in left) < 30
    assert got[4] == signs(5, 11) + "？ABC" + signs(6, 14)


def test_languages(spark, docs):
    known = spark.createDataFrame([("the house and the garden with the dog " * 9, "en"), ("der Garten und das Haus mit dem Hund über " * 9, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    langs, table = languages.learn_languages(known)
    assert langs == ["de", "en"]
    mixed = "the house and the garden with the dog " * 4 + "der Garten und das Haus mit dem Hund " * 4
    found = {r.doc_id: r for r in languages.identify_languages(docs.union(docs.limit(1).withColumns({"doc_id": F.lit(99), "text": F.lit(mixed)})), langs, table).collect()}
    assert found[9].lang_pred == "de" and found[4].lang_pred == "en" and set(found[99].mixture) == {"de", "en"}
    assert {(found[i].lang_pred, found[i].score) for i in (6, 7, 8)} == {("und", 0.0)}
    assert {r.lang_pred for r in languages.identify_languages(docs, [], np.zeros((0, languages.BUCKETS))).collect()} == {"und"}


def test_licenses(spark, docs):
    text = licenses.KNOWN[0][1]
    changed = "Copyright 1999 Some Body\n\n" + text.lower().replace(",", " ;").replace("sublicense", "sub-licence")
    rows = spark.createDataFrame([(1, changed), (2, "A story.\nreleased under the MIT licence"), (3, text + " Or not."), (4, None)], "doc_id long, text string")
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(rows, spark.createDataFrame(licenses.KNOWN, "license string, text string")).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"]) and got[3] == (None, []) and got[4] == (None, [])


def test_pseudonyms(spark, docs):
    texts = {"card 4111 1111 1111 1111.": r"card \d{4} \d{4} \d{4} \d{4}\.", "ip 10.20.30.40": r"ip \d+\.\d+\.\d+\.\d+", "on 2001-05-06": r"on \d{4}-\d\d-\d\d", "mail jo.b7@post.example": r"mail \w\w\.\w\w@post\.example", "+1 (555) 123-4567": r"\+1 \(\d{3}\) \d{3}-\d{4}"}
    same = ["card 4111 1111 1111 1112", "ip 10.20.30.400", "on 2001-02-30", "version 2.0.", "", None]
    rows = spark.createDataFrame([(t,) for t in [*texts, *same]], "text string")
    out = [r.text for r in pseudonyms.pseudonymize(rows, "key").collect()]
    for (old, shape), new in zip(texts.items(), out):
        assert re.fullmatch(shape, new) and new != old
    assert out[len(texts):] == same
    digits = re.sub(r"\D", "", out[0])
    assert sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0
    numbers = spark.range(1000, 2000).selectExpr("concat('(12) 345-', id) text")
    assert pseudonyms.pseudonymize(numbers, "key").distinct().count() == 1000
    assert pseudonyms.pseudonymize(docs, "key").columns == docs.columns


def test_card_numbers_beside_other_numbers(spark):
    """The card number is a well-known test number; the numbers beside it are made up."""
    card = "4111 1111 1111 1111"
    texts = [f"{card} 12/25", "4111111111111111 123", "7 4111111111111111", f"{card} 2001-02-30", f"12 25 {card}", f"{card} {card}", "4111 1111 1111 1112 123"]
    rows = spark.createDataFrame([(t,) for t in [card, *texts]], "text string")
    new, *out = [r.text for r in pseudonyms.pseudonymize(rows, "key").collect()]
    plain = new.replace(" ", "")
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new) and new != card
    assert out == [f"{new} 12/25", f"{plain} 123", f"7 {plain}", f"{new} 2001-02-30", f"12 25 {new}", f"{new} {new}", texts[-1]]


def test_telephone_numbers_and_dates_of_several_countries(spark):
    """All numbers are made up."""
    texts = ["+14155550123", "+44 20 7946 0958", "+49 30 12345678", "01 23 45 67 89", "030 12345678", "(0171) 1234567", "020 7946 0958", "612 345 678", "91 234 56 78", "31.12.1999", "1.2.2003", "12/31/1999", "31/12/1999", "05/06/2001"]
    same = ["31.04.1999", "31/31/1999", "1.2.3", "2/3", "1 234 567"]
    rows = spark.createDataFrame([(f"see {t}, please",) for t in [*texts, *same]], "text string")
    out = [r.text[4:-8] for r in pseudonyms.pseudonymize(rows, "key").collect()]
    for old, new in zip(texts, out):
        assert new != old and re.sub(r"\d+", "", new) == re.sub(r"\d+", "", old)
    assert out[len(texts):] == same
    days = spark.sql("select explode(sequence(date'1985-01-01', date'2012-12-31')) d")
    for shapes in (["dd.MM.yyyy"], ["dd/MM/yyyy", "MM/dd/yyyy"]):
        dates = days.select(F.explode(F.array(*(F.date_format("d", shape) for shape in shapes))).alias("text")).distinct()
        new = pseudonyms.pseudonymize(dates, "key").distinct()
        valid = F.coalesce(*(F.try_to_date("text", shape) for shape in shapes)).isNotNull()
        assert new.where(valid).count() == dates.count()


def test_values_have_one_pseudonym_in_every_notation(spark):
    """All numbers are made up, or published examples."""
    groups = [
        ["+1 415 555 0123", "+14155550123", "+1 (415) 555-0123", "(415) 555-0123"], ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "020 7946 0958"],
        ["1999-12-31", "31/12/1999", "12/31/1999", "31.12.1999"], ["2001-06-05", "05/06/2001", "5.6.2001"], ["2001-05-06", "05/06/2001", "6.5.2001"], ["2004-07-07", "7/7/2004"],
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"], ["GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819"], ["123-45-6789"],
    ]
    same = ["DE88370400440532013000", "666-45-6789", "2001-13-05"]
    texts = [t for g in groups for t in g] + same
    # Some have another number beside them.
    after = [" 12, please" if t[:2] in ("+1", "DE", "GB") else ", please" for t in texts]
    rows = spark.createDataFrame([(f"see {t}{end}",) for t, end in zip(texts, after)], "text string").coalesce(1)
    out = dict(zip(texts, (r.text[4:-len(after[i])] for i, r in enumerate(pseudonyms.pseudonymize(rows, "key").collect()))))
    assert all(new != old and re.sub(r"\d+", "", new) == re.sub(r"\d+", "", old) for old, new in out.items() if old not in same)
    assert [out[t] for t in same] == same

    def value(t):
        """The number or date that a notation stands for."""
        parts = [int(p) for p in re.split("[./-]", t)] if re.fullmatch(r"[\d./-]{8,10}", t) else []
        if parts:
            return parts if "-" in t else parts[::-1] if "." in t else sorted(parts)
        return re.sub(r"^(0|\+44(?:\(0\))?|\+1)", "", re.sub(r"[ -]|\((?!0\))|(?<!\(0)\)", "", t))

    for group in groups:
        first = value(out[group[0]])
        for t in group[1:]:
            new = value(out[t])
            assert new == (sorted(first) if "/" in t else first), (t, out[t], out[group[0]])
    for t in ("DE89370400440532013000", "GB29NWBK60161331926819"):
        assert int("".join(str(int(c, 36)) for c in out[t][4:] + out[t][:4])) % 97 == 1


def test_dates_and_social_security_numbers_stay_apart(spark):
    days = spark.sql("select explode(transform(sequence(date'1901-01-01', date'1928-12-31'), d -> string(d))) text")
    new = pseudonyms.pseudonymize(days, "key")
    assert new.where("try_to_date(text) between '1901-01-01' and '1928-12-31'").distinct().count() == days.count() == 10_227
    numbers = spark.range(1, 900).where("id != 666").selectExpr("format_string('%03d-12-3456', id) text")
    assert pseudonyms.pseudonymize(numbers, "key").where(F.col("text").rlike(f"^{pseudonyms._SOCIAL}$")).distinct().count() == 898


def test_plans_do_not_show_the_key(spark, docs, capsys):
    out = pseudonyms.pseudonymize(docs, "a-made-up-secret")
    out.collect()
    out.explain("extended")
    assert "a-made-up-secret" not in capsys.readouterr().out


def test_quality(spark, docs):
    assert {r.keep for r in quality.judge_documents(docs, quality.fit_text_model(docs, spark.createDataFrame([], "doc_id long, good int"))).collect()} == {True}
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("some plain words "), F.when(F.col("id") % 2 == 1, "dreadful ").otherwise(""), F.lit("and "), F.col("id").cast("string")).alias("text"), F.lit(None).cast("string").alias("source"), F.lit("en").alias("lang"))
    model = quality.fit_text_model(rows, rows.where("doc_id < 200").select("doc_id", (1 - F.col("doc_id") % 2).alias("good")))
    judged = quality.judge_documents(rows, model)
    assert judged.where("keep != (doc_id % 2 = 0)").count() == 0 and judged.count() == 400


def test_urls(spark):
    cases = {
        "https://Shop.Example.com/en/1?x": ("shop.example.com", "/en/1", "example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.com/x#y": ("a.com", "/x", "com/", "allow"), "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.com?x=/": ("a.com", "", None, None), "mailto:x": ("", "", None, None), "://": ("", "", None, None), None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    for r, want in zip(sorted(urls.judge_urls(rows, urls.SITE_RULES).collect()), cases.values()):
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ([want[3]] if want[3] else ["allow", "block"])
