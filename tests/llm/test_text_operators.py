"""Text operators against brute force, exact round trips and held-out accuracy.

The texts are made up for the tests.
"""

import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (bpe, components, contamination, language_id, language_model, preferences, quality, records,
                          repeats, simhash, url_filter)
from starloom.llm import text as text_module
from starloom.llm.text import tokenizer_file
from starloom.sources.storage import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Ünï çödé ß\x1c x", "a  b\n\n c ", "word " * 3000, "É" * 5000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, empty, long and repeated texts, NULL and repeated ids, and a
    column named like one of the operators' own."""
    rows = [(i, text, None, None, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "one", "en", "s", 3), (3, "one", None, None, None), (3, "another text", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("bits", F.lit("own"))


def _brute_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in [*ODD_TEXTS, "The quick brown fox jumps over the lazy dog"]:
        assert simhash.simhash(text and text.encode()) % 2**64 == _brute_simhash(text)


@pytest.mark.parametrize("crowded", [2, 64])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, crowded, distance):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rnd, bits = random.Random(distance), set()
    for centre in (rnd.getrandbits(64) for _ in range(12)):
        for _ in range(12):
            bits.add(centre := centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, distance + 1))))
    bits = sorted(bits)
    group = {b: b for b in bits}

    def root(b):
        return b if group[b] == b else root(group[b])

    for a in bits:
        for b in bits:
            if (a ^ b).bit_count() <= distance:
                group[max(root(a), root(b))] = min(root(a), root(b))
    rows = [(i, b - 2**64 if b >> 63 else b) for i, b in enumerate(bits)]
    found = simhash.group_fingerprints(spark.createDataFrame(rows, "id long, bits long"), distance).collect()
    assert {r.bits % 2**64: r.group_id for r in found} == {b: bits.index(root(b)) for b in bits}


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(chain).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 41)}


def _brute_repeat_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)})


def test_quality_measures_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(["a", "b#", "c", "É|"]) for _ in range(rnd.randint(0, 40))) for _ in range(40)]
    texts += [None, "", "x\ny\nx\n\n \n x", "a b c a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.measure(docs).collect():
        text = texts[row.row.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        m = row.measures
        assert (m.n_words, m.word_chars) == (len(words), sum(map(len, words)))
        assert m.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_repeat_words == _brute_repeat_words(words)


def _prose(rnd, n):
    return " ".join(f"{rnd.choice('bcdfgl')}{rnd.choice('aeiou')}{rnd.choice('mnprst')}{rnd.choice('aeiou')}"
                    + ("." if i % 9 == 8 else "") for i in range(n))


def test_repeated_passages_go_and_clean_texts_stay(spark):
    rnd = random.Random(5)
    shared = "Shared " + _prose(rnd, 60) + "."
    texts = {1: _prose(rnd, 80), 2: f"{_prose(rnd, 20)} {shared} {_prose(rnd, 20)}", 3: f"{_prose(rnd, 30)} {shared} {_prose(rnd, 9)}",
             4: None, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("spans", F.lit(1))
    found = {r.row.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert all(found[i].text == texts[i] and found[i].spans is None for i in (1, 2, 4, 5))
    removed = "".join(texts[3][s.start:s.end] for s in found[3].spans)
    assert shared.startswith(removed[:40]) and len(removed) > 0.9 * len(shared)
    assert len(found[3].text) + len(removed) == len(texts[3])


def test_repeated_lines_and_runs_equal_brute_force(spark):
    """Texts of whole lines, in which a line is repeated if an earlier document or
    line has it. Made-up lines of 1 to 20 words, so some are too short to go."""
    rnd = random.Random(3)
    pool = [" ".join(_prose(rnd, n).replace(".", "").lower().split()) for n in (1, 2, 3, 5, 7, 9, 12, 16, 20) * 2]
    docs = {i: "\n".join(rnd.choice(pool) if rnd.random() < .3 else f"unique {i} line {j}" for j in range(12)) for i in range(25)}
    docs[25] = docs[3]
    seen, want = set(), {}
    for i, text in docs.items():
        lines, repeated = text.split("\n"), []
        for line in lines:
            repeated.append(line in seen)
            seen.add(line)
        kept, at = [], 0
        while at < len(lines):
            end = at
            while end < len(lines) and repeated[end]:
                end += 1
            if sum(len(line.split()) for line in lines[at:end]) < repeats.LINE_WORDS:
                end = max(end, at + 1)
                kept += lines[at:end]
            at = end
        want[i] = kept
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.row.doc_id: [line for line in r.text.split("\n") if line] for r in repeats.remove_repeats(rows).collect()}
    assert got == want and want[25] == []


@pytest.mark.parametrize("kind", ["lower case", "capitals", "chinese"])
def test_passages_without_clause_borders_go_whatever_surrounds_them(spark, kind):
    rnd = random.Random(8)

    def words(n):
        if kind == "chinese":
            return "".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(n))
        text = _prose(rnd, n).replace(".", "")
        return text.upper() if kind == "capitals" else text

    gap = "" if kind == "chinese" else " "
    for size in (50, 70):
        shared = words(size)
        texts = {i: gap.join([words(10 * i + 3), shared, words(17)]) for i in (1, 2)}
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        found = {r.row.doc_id: r for r in repeats.remove_repeats(docs).collect()}
        assert found[1].text == texts[1]
        removed = "".join(texts[2][s.start:s.end] for s in found[2].spans)
        assert removed in shared and sum(s.words for s in found[2].spans) >= size - 2 * repeats.SPAN


def test_questions_are_found_with_other_numbers_and_names(spark):
    question = "if Tom has 12 red apples and gives 5 km of rope to Ann then how many apples does Tom have left today"
    changed = question.replace("Tom", "Bob").replace("12", "30")
    edited = question.replace("Tom", "Bob", 1)  # one Tom became another name, one did not
    texts = [f"well {question} indeed", f"well {changed} indeed", f"well {edited} indeed", "nothing to see here " * 9, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.id, r.item_id): r.changed for r in contamination.find_questions(docs, items).collect()}
    assert found == {(0, 7): False, (1, 7): True, (2, 7): True}
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {3, 4, 5}


def test_mixed_up_values_count_only_beside_enough_unchanged_words(spark):
    question = "so Tom and Ann and Tom and Eva and Tom and Ian saw 12 or 15 or 12 birds"
    mixed = "so Bob and Ann and Leo and Eva and Kim and Ian saw 13 or 15 or 14 birds"
    docs = spark.createDataFrame([(1, mixed), (2, question.replace("12", "13", 1))], "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = {r.id: r.matched_words for r in contamination.find_questions(docs, items, min_words=15).collect()}
    assert found == {2: 19}


def test_exact_copies_of_short_questions_are_found_in_any_capitals(spark):
    questions = {1: "What is a red shift?", 2: "Where did Ann meet Tom before the war ended?", 3: "Yes", 4: " ", 5: "a b c d e f g h"}
    texts = {1: f"so {questions[1]} Nobody knows", 2: questions[1].lower(), 3: "what is a blue shift", 4: f"then {questions[2]} There",
             5: f"then {questions[2].lower()} there", 6: questions[2].replace("meet", "leave"), 7: "yes, yes", 8: "x a b c d e f g h x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    found = sorted(tuple(r) for r in contamination.find_questions(docs, items).select(
        "id", "item_id", "matched_words", "changed").collect())
    assert found == [(1, 1, 5, False), (2, 1, 5, False), (4, 2, 9, False), (5, 2, 9, False), (7, 3, 1, False), (8, 5, 8, False)]


def test_bpe_equals_tiktoken_and_decodes(spark, odd_docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    own = bpe.load(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=own.ranks, special_tokens={})
    rnd = random.Random(6)
    parts = [" ", "  ", "\n", "a", "the", "é", "\x1c", " ", "'s", "12", "!", "日本", "😀", "ing", "aaaaaaa", "½"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25)))
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == expected.encode_ordinary(text)
    rows = odd_docs.select("text", bpe.encode("text", path).alias("ids")).select(
        "text", "ids", bpe.decode("ids", path).alias("back")).collect()
    for row in rows:
        assert row.ids == expected.encode_ordinary(row.text or "") and bytes(row.back) == (row.text or "").encode()


def test_bpe_remembers_short_chunks_only_and_replaces_a_column_named_ids(spark, odd_docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    own, rnd = bpe.load(path), random.Random(5)
    for size in (2000, 20000):  # texts with hardly a space
        own.encode(" ".join("".join(rnd.choices("abcdefgh", k=size)) for _ in range(20)))
    remembered = [*own.encode._known, *own._pieces]
    assert max(map(len, remembered), default=0) <= text_module.SHORT
    rows = bpe.encode_and_decode(odd_docs.withColumn("ids", F.lit("own")), ["doc_id", "ids"], path).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((r.text or "").encode() for r in odd_docs.collect())
    assert all(own.decode(r.ids) == bytes(r.decoded) for r in rows)


def test_records_round_trip_and_notice_damage(spark, odd_docs, tmp_path):
    folder = new_work_dir(spark, "records")
    index = records.write_records(odd_docs, folder, tokenizer_file("byte_bpe_50k.json"))
    rows = records.read_records(index, folder).orderBy("start").collect()
    assert [r.id for r in rows] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: (i is not None, i or 0))
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4")
        assert (row.start, row.n_tokens, ids[-1]) == (start, len(ids), records.END_ID)
        start += len(ids)
    damaged = tmp_path / "one.records"
    record = bytearray(records.frame(np.array([1, 70000, 3])))
    record[14] ^= 1
    damaged.write_bytes(record)
    with damaged.open("rb") as file, pytest.raises(ValueError, match="damaged"):
        records.read_record(file)


def test_language_of_held_out_texts(spark, sf001):
    docs = language_id.identify_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = docs.where("held_out AND n_chars > 100").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_phrases_equal_a_plain_parse():
    references = (("a", "banana bandana"), ("b", "cabbage and bread"))
    parser = language_id.CrossParser(references)
    for text in ("banana", "bread and banana", "xyz", "ban ban bread"):
        for column, (_, reference) in enumerate(references):
            phrases, phrase = 1, ""
            for sign in text:
                phrases, phrase = (phrases, phrase + sign) if phrase + sign in reference else (
                    phrases + 1, sign if sign in reference else "")
            assert parser.phrases([text])[0, column] == phrases
    assert parser.identify([None, "12", "bandana"])[0] == ["und", "und", "a"]


def test_url_rules_and_models(spark):
    urls = ["https://A.example.org/en/1x", "http://x.org/es/1?q", "http://x.org", "http://m.shop.com/fr/2#a", None, "", "no scheme",
            "http://shop.com/de/", "http://notorg/a", "http://example.org/es/4"] + [f"http://s{i}.com/{l}/{i}" for i in range(30) for l in ("fr", "de")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("score", F.lit("own"))
    found = {r.row.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(found) == len(urls)
    assert [found[i].rule for i in range(10)] == ["example.org/en/1", "org/", None, "com/fr/", None, None, None, "com/de/", None,
                                                  "example.org/es/"]
    assert (found[0].host, found[0].path) == ("a.example.org", "/en/1x")
    assert {r.verdict for r in found.values()} == {"allow", "block"}


def test_model_is_normalised_and_beats_word_frequency(spark, sf001):
    rows = language_model.LogBilinear.start(np.arange(language_model.CLASSES)).rows
    first, second, sums = language_model.LogBilinear(rows).log_probabilities()
    assert np.allclose((10 ** (first[3] + second[5] - sums[3, 5])).sum(), 1)
    scored = language_model.score_documents(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[1] < scored[0] < 0


def test_preferences_share_one_prompt(spark):
    hello, good, bad = ("user", "hi <|im_end|>"), ("assistant", "hello"), ("assistant", "no")
    pairs = spark.createDataFrame([(1, [hello, good], [hello, bad]), (2, [hello], [hello]), (3, None, [good]), (4, [], [])],
                                  "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    found = {r.row.id: r for r in preferences.format_preferences(pairs).collect()}
    one = found[1]
    assert one.prompt == "<|im_start|>user\nhi < |im_end|><|im_end|>\n" and one.prompt_turns == 1
    assert [one.chosen_completion[s.start:s.end] for s in one.chosen_spans] == ["hello<|im_end|>"]
    assert [one.rejected_completion[s.start:s.end] for s in one.rejected_spans] == ["no<|im_end|>"]
    assert found[2].chosen_completion == found[2].rejected_completion == "" and found[3].prompt == ""


@pytest.mark.parametrize("name,step", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, odd_docs, sf001, name, step):
    rows = step(spark, odd_docs, sf001).collect()
    assert step(spark, odd_docs.limit(0), sf001).count() == 0
    if name == "near copies":
        assert sum(r.text == "one" for r in rows) == 1
    if name in ("repeated passages", "benchmark questions", "tokens"):
        assert len(rows) == odd_docs.count()
