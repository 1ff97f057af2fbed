"""Cases that the text operators must tell apart, odd and empty tables, and counts
against their formulas. All texts, turns and questions are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from starloom.llm import contamination, language_id, language_model, preferences, quality, records, url_filter
from starloom.llm.text import tokenizer_file
from starloom.sources.storage import new_work_dir

ODD = [None, "", " \n\t ", "one", "one", "Ünï çödé ß\x1c x", "a  b\n\n c ", "word " * 3000, "É" * 5000, "12 34"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, ("en", "fr", None)[i % 3]) for i, text in enumerate(ODD)] + [(None, "one", "en"), (3, "two", "fr")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))


def _questions(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_rows_of_numbers_are_no_copies_but_changed_questions_are(spark):
    evens = "Which of these is no even number: " + " ".join(str(n) for n in range(2, 30, 2))
    trains = "A train leaves at 9 and drives 120 km to the coast, how long does it take if it drives 60 km an hour"
    rain = "Rain in mm: " + " ".join(str(n * 7 % 31) for n in range(14))
    names = "Present were Ann Bob Cid Dan Eva Fay Gus Hal Ida Jon Kim Leo Mia Ned"
    docs = spark.createDataFrame([(1, rain), (2, f"Before. {evens} after"), (3, names),
                                  (4, trains.replace("9", "8").replace("120", "300").replace("60", "75"))], "doc_id long, text string")
    called = "Call Una Vic Wes Xia Yan Zoe Abe Bea Cal Dee Eli Flo Gil Hew"
    found = contamination.find_questions(docs, _questions(spark, [evens, trains, called])).collect()
    assert {(r.id, r.item_id, r.changed) for r in found} == {(2, 0, False), (4, 1, True)}


def test_copies_with_other_numbers_equal_brute_force(spark):
    """Lower-case questions with numbers, inside longer texts. A text holds a question if
    some stretch of it differs in numbers alone, each replaced by one other throughout."""
    rnd = random.Random(2)
    vocabulary = ["".join(rnd.choices("bcdfg", k=2)) + rnd.choice("aeiou") * 2 for _ in range(60)]

    def prose(n, numbers):
        return [str(rnd.randint(100, 120)) if rnd.random() < numbers else rnd.choice(vocabulary) for _ in range(n)]

    def tells_enough(question):
        windows = [question[i:i + contamination.WINDOW] for i in range(17 - contamination.WINDOW)]
        return all(sum(not w.isdigit() for w in window) >= contamination.WINDOW_PLAIN for window in windows)

    questions = [question for question in (prose(16, .3) for _ in range(14)) if tells_enough(question)]
    texts = []
    for i in range(80):
        question = rnd.choice(questions)
        swap = {w: str(rnd.randint(200, 999)) for w in question if w.isdigit()}
        copy = [swap.get(w, w) if i % 3 else w for w in question]
        if i % 4 == 0:  # too much changed
            copy = [w if at % 5 else rnd.choice(vocabulary) + "x" for at, w in enumerate(copy)]
        texts.append(prose(rnd.randint(0, 30), .2) + copy + prose(rnd.randint(0, 30), .2))

    def holds(text, question):
        for start in range(len(text) - len(question) + 1):
            pairs = set(zip(question, text[start:start + len(question)]))
            changed = {(q, t) for q, t in pairs if q.isdigit() and t.isdigit()}
            if all(q == t for q, t in pairs - changed) and len(changed) == len({q for q, _ in changed}):
                return True
        return False

    want = {(i, j) for i, text in enumerate(texts) for j, question in enumerate(questions) if holds(text, question)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = contamination.find_questions(docs, _questions(spark, map(" ".join, questions)), min_words=16)
    assert {(r.id, r.item_id) for r in found.collect()} == want and len(want) > 40


def test_a_language_knows_all_letters_of_its_reference(spark):
    rnd = random.Random(1)
    korean, chinese = ([chr(start + 7 * i) for i in range(400)] for start in (0xAC00, 0x4E00))

    def text(letters, n):
        return "".join(" " if i % 5 == 4 else rnd.choice(letters) for i in range(n))

    docs = spark.createDataFrame([(lang, text(letters, 3000)) for lang, letters in (("ko", korean), ("zh", chinese)) for _ in range(8)],
                                 "lang string, text string")
    parser = language_id.CrossParser(language_id.sample_references(docs))
    assert parser.identify([text(korean[-200:], 60), text(chinese[-200:], 60), "??"])[0] == ["ko", "zh", "und"]


def test_references_take_equal_pieces_from_all_sampled_texts(spark):
    signs = [chr(0x4E00 + i) for i in range(30)]
    docs = spark.createDataFrame([("a", sign * 50_000) for sign in signs] + [("b", "short")], "lang string, text string")
    (_, a), (_, b) = language_id.sample_references(docs)
    counts = Counter(a.replace("\n", ""))
    assert b == "short" and len(counts) > 12 and min(counts.values()) > 0.9 * language_id.SAMPLE_CHARACTERS / len(counts)


def test_stop_words_are_taken_by_language(spark):
    polish = " ".join(["jest to zdanie, które nie ma wielu słów i się nie powtarza"] + [f"wyraz{chr(97 + i % 26)}{i}" for i in range(60)])
    docs = spark.createDataFrame([(1, polish)], "doc_id long, text string")
    assert quality.keep_good(docs).count() == 0
    assert quality.keep_good(docs, stop_words=quality.STOP_WORDS | {"pl": ("jest", "nie", "i", "to", "się")}).count() == 1


def test_turns_are_gathered_in_order_with_nulls_and_repeats(spark):
    turns = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, None, None), (None, 1, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.key: [tuple(t) for t in r.turns] for r in preferences.gather_turns(table, "conv_id").collect()}
    assert found == {1: [("", ""), ("user", "a"), ("assistant", "b")], None: [("user", "x")]}
    assert preferences.format_preferences(preferences.gather_turns(table.limit(0), "conv_id").select(
        F.col("turns").alias("chosen"), F.col("turns").alias("rejected"))).count() == 0


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_base_score_and_counts_follow_their_formula(spark, odd_docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    counts = language_model.count_tokens(odd_docs).checkpoint()
    vocabulary = language_model.build_vocabulary(counts)
    scored = language_model.score(odd_docs.withColumn("own_text", F.col("text")), counts, vocabulary,
                                  language_model.train(odd_docs, vocabulary)).collect()
    tokens = {text: [*(text or "").encode().lower().split(), b""] for text in [*ODD, "two"]}
    seen = Counter(token for row in odd_docs.collect() for token in tokens[row.text])
    assert len(scored) == odd_docs.count() and len(vocabulary.frequent) <= frequent + 1
    for row in scored:
        own = tokens[row.row.own_text]
        whole = math.log10(seen.total() + 0.5 * (len(seen) + 1))
        assert (row.n_tokens, row.n_known) == (len(own), len(own))
        assert row.base_score == pytest.approx(sum(math.log10(seen[t] + 0.5) - whole for t in own))
        assert row.score < 0


def test_stored_ids_are_those_of_the_tokenizers_library(spark, odd_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    folder = new_work_dir(spark, "records")
    rows = records.read_records(records.write_records(odd_docs, folder, path), folder).collect()
    got = Counter(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert got == Counter((*library.encode(r.text or "", add_special_tokens=False).ids, 0) for r in odd_docs.collect())


def test_odd_and_empty_tables_have_results(spark, odd_docs):
    none = odd_docs.limit(0)
    references = language_id.sample_references(odd_docs)
    found = odd_docs.select("text", language_id.identify("text", references).alias("found")).collect()
    assert all((r.found.lang == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.found.score <= 1 for r in found)
    assert language_id.sample_references(none) == ()
    assert {r.found.lang for r in odd_docs.select(language_id.identify("text", ()).alias("found")).collect()} == {"und"}

    counts = language_model.count_tokens(none).checkpoint()
    vocabulary = language_model.build_vocabulary(counts)
    model = language_model.train(none, vocabulary)
    assert language_model.score(odd_docs, counts, vocabulary, model).count() == odd_docs.count()

    folder = new_work_dir(spark, "records")
    assert records.read_records(records.write_records(none, folder, tokenizer_file("byte_bpe_50k.json")), folder).count() == 0
    assert url_filter.filter_urls(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))).count() == 0
