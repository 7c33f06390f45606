"""Operators on single texts: exact rules, round trips and held-out accuracy, on invented rows."""

from __future__ import annotations

import os
import random
import re
from unittest.mock import ANY

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidlens.llm import bpe, queries
from bidlens.llm.decontaminate import drop_contaminated, find_items
from bidlens.llm.kd_shards import kd_shards, with_slots
from bidlens.llm.language_id import drop_undetermined, fit_samples, identify
from bidlens.llm.line_dedup import drop_shared_lines
from bidlens.llm.main_text import extract
from bidlens.llm.personal_data import find_personal_data
from bidlens.llm.quality_votes import judge_quality, measure


def test_tokens_equal_the_library():
    path = queries.default_vocabulary()
    own, library = bpe.BytePairEncoder(bpe.read_definition(path)), Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ["", " ", "<|endoftext|>a <|endoftext|>", "  a  b \n c\t\td ", "aaaaaaaaaaaaaaaaaaaaaa", "I'll we've 123 ... ''' 's", "日本語 é 🎉",
             "a　b \x1c c\x85", "hello" * 3000, *("".join(rng.choice("abcdefgh ,.'\n1é") for _ in range(200)) for _ in range(300))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_main_text_leaves_out_other_parts():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a href=1>menu</a></nav>
      <div class="cookie-notice">cookies</div><div id=wrap><article><h1>Head</h1><p>One &amp; <b>tw</b>o
      three four five six seven.<p>Last   words&#33;<script>x("<p>")</script><form>mail</form></article>
      <div class="comments"><p>reader says a lot of things here, long and long and long</p></div></div><footer>&copy;</footer>"""
    assert extract(page) == "Head One & two three four five six seven. Last words!"
    assert extract(None) == extract("") == extract("<p>") == ""
    assert extract("plain words") == "plain words"
    assert extract("<div>" * 5000 + "deep") == "deep"


def test_main_text_in_a_wrapper_without_links():
    prose = "Some words of a long story, told in one sentence after the other. " * 5
    links = "".join(f"<li><a href={k}>Other story {k}</a></li>" for k in range(12))
    section = f"<div><p>{prose}</p><p>{prose}</p><p>{prose}</p></div>"
    page = f"<body><div><ul>{links}</ul><div><h1>Head</h1>{section}{section}</div><ul>{links}</ul></div></body>"
    assert extract(page) == " ".join(["Head", *(prose * 6).split()])


@pytest.mark.parametrize("start", ["<html><head><title>t</title><body>", "<head><meta charset=utf-8><title>t</title>",
                                   "<body><div class='site-content has-sidebar'>", "<body><div class='entry-content comments-open'>"])
def test_main_text_of_whole_articles(start):
    assert extract(f"{start}<div><p>One two three four.</p><p>Five six seven.</p></div>") == "One two three four. Five six seven."


def test_main_text_keeps_short_sections_and_hidden_letters():
    story = "".join(f"<p>Sentence {k} of a story that takes its time to tell what happened.</p>" for k in range(6))
    told = extract(f"<body>{story}")
    assert extract(f"<body><div><div>{story}</div><div><p>Short end.</p></div></div>") == told + " Short end."
    assert extract(f"<body><div><div>{story}</div><p>See <a href=1>the source</a>.</p></div>") == told + " See the source."
    assert extract("<p><span aria-hidden='true'>O</span>nce</p>") == "Once"
    links = "".join(f"<div><a href={k}>Other story {k}</a></div>" for k in range(9))
    assert extract(f"<body><div><div>{links}</div><div>{story}</div></div>") == told


def test_main_text_of_malformed_and_deep_pages():
    assert extract("<p>one <![foo[bar]]> two <![CDATA[x]]> three <!x> four <![ five") .startswith("one two three four")
    assert extract("<div>" * 100_000 + "deep") == "deep"
    assert extract("<b><i>" * 50_000 + "deep</p></td>") == "deep"


def test_languages_need_letters(spark):
    samples = fit_samples(spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr")], "doc_id int, text string, lang string"))
    texts = spark.createDataFrame([(1, "\u00bd 5\u00b2"), (2, "\u2460"), (3, "12 _ !"), (4, "le chat")], "doc_id int, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify(texts, samples).collect()} == {1: "und", 2: "und", 3: "und", 4: ANY}
    assert identify(texts, samples).where("doc_id = 4 AND lang_pred IN ('en', 'fr')").count() == 1


def test_context_of_phone_numbers(spark):
    # numbers made up for this test
    texts = ["Phone: 555-123-4567, 555-987-6543", "call +44 20 7946 0958", "call 4111 1111 1111 1111 now", "order 555-123-4567"]
    found = find_personal_data(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", *[c.alias(k) for k, c in found.items()]).collect()
    local = {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["local_phone"]] for r in rows}
    assert local == {texts[0]: ["555-123-4567", "555-987-6543"], texts[1]: [], texts[2]: [], texts[3]: []}


def test_shards_keep_all_columns(spark):
    rows = spark.createDataFrame([(k, k * 2, f"t{k}", 0.5) for k in range(40)], "id int, weight int, tie string, dims double")
    placed = kd_shards(rows, [F.col("id")], F.lit(1), F.lit(0), F.col("id"), shards=4)
    assert placed.columns == ["id", "weight", "tie", "dims", "shard"]
    assert sorted(map(tuple, placed.drop("shard").collect())) == sorted(map(tuple, rows.collect()))


def test_shared_lines(spark):
    rows = [(i, f"own {i}\n  Shared LINE\t\n\nÉ", "x") for i in range(10)] + [(10, None, "x"), (11, "", "x"), (12, "shared line\nshared line", "x")]
    got = {r["doc_id"]: r for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string"), 10).collect()}
    assert got[3]["text"] == "own 3\n" and (got[3]["n_lines"], got[3]["n_dropped"]) == (4, 2)
    assert got[12]["text"] == "" and got[12]["n_dropped"] == 2
    assert got[10]["text"] == got[11]["text"] == "" and got[10]["n_lines"] == 1


def test_shards_are_even_and_slots_gapless(spark):
    # one text makes up a third of all rows
    df = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 3 == 0, 7.0).otherwise(F.rand(1) * 100).alias("a"), F.lit(None).cast("double").alias("b"),
                                  F.when(F.col("id") % 3 == 0, 10).otherwise(F.col("id") % 17).alias("w"))
    placed = with_slots(kd_shards(df, [F.col("a"), F.col("b")], F.col("w"), F.crc32(F.encode(F.col("a").cast("string"), "UTF-8")), F.col("id"), shards=7), "id")
    shards = placed.groupBy("shard").agg(F.sum("w").alias("w"), F.count("*").alias("n"), F.countDistinct("slot").alias("s"), F.max("slot").alias("m")).collect()
    assert len(shards) == 7 and sum(r["n"] for r in shards) == 3000
    assert max(r["w"] for r in shards) - min(r["w"] for r in shards) <= 3 * 17
    assert all(r["n"] == r["s"] == r["m"] + 1 for r in shards)
    assert kd_shards(df.limit(0), [F.col("a")], F.col("w"), F.lit(0), F.col("id"), shards=3).count() == 0


def test_benchmark_items_are_found(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("abcdef") for _ in range(6)) for _ in range(n))
    items = [(i, prose(rng.randint(14, 60))) for i in range(50)] + [(50, "ab cd"), (51, None), (52, "")]
    docs = [(i, prose(100) + " " + (items[i][1] if i < 50 else "") + "\n" + prose(20), "x") for i in range(80)] + [(80, None, "x"), (81, prose(20_000) + " ab cd", "x")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string, similarity string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_items(docs, items).collect()} == {(i, i) for i in range(50)} | {(81, 50)}
    assert drop_contaminated(docs, items).count() == 31


def test_item_cut_at_either_end_is_found(spark):
    words = [f"word{k}" for k in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words[:55])), (2, " ".join(words[5:])), (3, " ".join(words[:30]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: (round(r["similarity"], 2), r["first_word"], r["n_words"]) for r in find_items(docs, items).collect()}
    assert found == {1: (0.91, 0, 55), 2: (0.91, 0, 55)}
    assert [r["doc_id"] for r in drop_contaminated(docs, items).collect()] == [3]


def test_item_weights_ignore_repeats_and_blocks(spark, monkeypatch):
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    question = words("question", 20)
    texts = [words("word", 60), words("word", 60), *(question + words(f"answer{i}x", 25) for i in range(12))]
    changed = lambda w, *at: " ".join("changed" if k in at else x for k, x in enumerate(w))
    docs = [(0, changed(texts[0], 30)), *((i, changed(texts[i], 10, 44 - i % 3)) for i in range(2, 14))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id long, text string")
    find = lambda: {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in find_items(docs, items).collect()}
    found = find()
    assert found[0, 0] == found[0, 1] == round(51 / 61, 9)
    monkeypatch.setattr("bidlens.llm.decontaminate.ITEMS_PER_BLOCK", 5)
    assert find() == found
    assert drop_contaminated(docs, items).count() == 13 - len({d for d, _ in found})


def test_personal_data(spark):
    # invented addresses and numbers
    text = "é a.b@c.de_d@e.f 1.2.3.4 300.1.1.1 card 4041 8949 7460 8795, +1 (988) 555-2485 GB82 WEST 1234 5698 7654 32 call 555-123-4567"
    long = "a" * 100_000 + "@b" + ".c" * 20_000 + " " + "1" * 100_000
    df = spark.createDataFrame([(1, text), (2, None), (3, long)], "id int, text string")
    got = {r["id"]: r for r in df.select("id", *[c.alias(k) for k, c in find_personal_data(F.col("text")).items()]).collect()}
    spans = {k: [text[s["start"]:s["end"]] for s in got[1][k]] for k in ("email", "ip", "phone", "iban", "local_phone")}
    assert spans == {"email": ["a.b@c.de", "_d@e.f"], "ip": ["1.2.3.4"], "phone": ["+1 (988) 555-2485"],
                     "iban": ["GB82 WEST 1234 5698 7654 32"], "local_phone": ["555-123-4567"]}
    assert not any(got[2][k] for k in spans) and len(got[3]["email"]) == 1


def test_iban_before_other_capitals(spark):
    # well-known sample numbers, no real accounts
    text = "DE89 3704 0044 0532 0130 00 BIC COBADEFF, GB82WEST12345698765432 2024 and NO93 8601 1117 947 OSLO"
    found = spark.createDataFrame([(text,)], "text string").select(find_personal_data(F.col("text"))["iban"].alias("iban")).first()["iban"]
    assert [text[s["start"]:s["end"]] for s in found] == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]


def test_capitals_whose_small_letters_are_longer():
    assert measure("İSTANBUL AND ankara")[6] == 11


def test_quality_measures_and_verdict(spark):
    text = "a b c d e f g a b c d e\na b\n\na b\n #x|"
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
    covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
    assert measure(text)[:5] == (len(w), sum(map(len, w)), 2, 1, len(covered))
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)) + "."
    rows = [(i, prose(), "good") for i in range(60)] + [(100 + i, prose().upper().replace(" ", "!! "), "bad") for i in range(20)]
    rows += [(200 + i, prose().replace(" ", "$$$ "), "bad") for i in range(20)] + [(300, None, "bad"), (301, "a " * 50_000, "bad")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    assert {(r["kind"], r["kept"]) for r in judge_quality(df).join(df, "doc_id").collect()} == {("good", True), ("bad", False)}
    assert judge_quality(df.limit(0)).count() == 0


def test_language_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.document_languages(spark, folder).where("held_out").join(queries.read_table(spark, folder, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "123", "en"), (3, "words", None)]])
def test_language_without_samples(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = fit_samples(df)
    assert {r["lang_pred"] for r in identify(df, samples).collect()} <= {"und"}
    assert drop_undetermined(df, samples).count() == 0
