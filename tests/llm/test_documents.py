"""Operators on documents against plain Python versions, over small made-up rows with odd ones among them."""

import collections
import math
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from hirelens.llm.components import connected_components
from hirelens.llm.decontamination import benchmark_leaks
from hirelens.llm.exchange import gaps, packed, unpacked
from hirelens.llm.language_model import score_texts
from hirelens.llm.languages import identify, learn_languages
from hirelens.llm.license_texts import LICENSES
from hirelens.llm.licenses import scan_licenses
from hirelens.llm.near_duplicates import near_duplicate_groups
from hirelens.llm.packing import TOKENIZER_FILE, pack_documents
from hirelens.llm.token_counts import VOCABULARY_FILE, PieceCounter, count_tokens, read_vocabulary
from hirelens.llm.toxicity import LevenshteinAutomaton, Lexicon, abuse, learn_toxicity, score_toxicity, split_stems
from hirelens.session import shared_dir

SCHEMA = "doc_id long, text string, fingerprint int, clusters string, word string"


def made_up_text(seed, words=60, stems="ba do ki lu me no ra si to vu"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(stems.split(), k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rows = {i: made_up_text(i) for i in range(12)}
    rows |= {20: None, 21: "", 22: " \t\n ", 23: "one", 24: "one", 25: "ONE Two", 26: made_up_text(99, 20_000),
             27: rows[3], 28: rows[3].upper(), 29: rows[5] + " end", 30: rows[5].replace(" ", "\n", 3) + " end of it",
             31: "\x00   \U0001f642 <|endoftext|> Don't 12.5%"}
    return rows


def frame(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in rows.items()], SCHEMA)


def words_of(text):
    return (text or "").encode().lower().split()


def test_components_find_smallest_ids_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, x) for x in range(101, 140)] + [(5, 5), (7, None), (140, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "src long, dst long")).collect())
    assert found == {i: 10 for i in range(10, 31)} | {x: 100 for x in range(100, 140)} | {7: 7, 140: 7}


def test_near_duplicate_groups_match_brute_force(spark, texts):
    sets = {}
    for i, t in texts.items():
        w = words_of(t)
        sets[i] = {tuple(w[j:j + 4]) for j in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}
    least = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: r for r in near_duplicate_groups(frame(spark, texts), words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == least
    assert all(r.n_shingles == len(sets[i]) and r.kept == (least[i] == i) for i, r in got.items())
    assert near_duplicate_groups(frame(spark, texts).limit(0)).count() == 0


def test_packing_keeps_every_id_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(frame(spark, texts), path).collect()
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            data = b"".join(x.to_bytes(4, "little") for x in ids[r.start:r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(data)
    for sequence in {r.sequence_id for r in rows}:
        place = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place <= 2048
    assert pack_documents(frame(spark, texts).limit(0), path).count() == 0


def test_token_counts_match_the_library(spark, texts):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    count = lambda w: len(library.encode("▁" + w, add_special_tokens=False).ids)
    got = dict(count_tokens(frame(spark, texts), vocabulary).collect())
    assert got == {i: sum(count(w.decode()) for w in (t or "").encode().split()) for i, t in texts.items()}
    counter, rng = PieceCounter(vocabulary), random.Random(2)
    for _ in range(2000):
        word = "".join(rng.choices("abthe\U00013000\U00013001é▁", k=rng.randint(1, 10)))
        assert counter.count(word) == count(word)


def test_languages_are_told_apart_and_odd_texts_rejected(spark):
    stems = {"aa": "ba do ki lu me", "bb": "xor yiz qua wef zun"}
    rows = [(i, made_up_text(i, 40, stems[lang]), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "ba do", None)], "doc_id long, text string, lang string")
    odd = [(1, made_up_text(500, 30, stems["aa"])), (2, made_up_text(501, 30, stems["bb"])), (3, None), (4, ""), (5, "12 %!"),
           (6, "ЖШЩ ЪЫЭ ЮЯЖ")]
    model = learn_languages(labelled)
    got = {r.doc_id: r for r in identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert [got[i].lang_fits for i in range(1, 7)] == [True, True, False, False, False, False]
    assert all(0 <= r.lang_score <= 1 for r in got.values())
    empty = learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in identify(labelled, empty).collect()} == {"und"}


def test_automaton_accepts_strings_within_one_edit():
    def accepts(word, other):
        automaton = LevenshteinAutomaton(word)
        states = automaton.start()
        for letter in other:
            states = automaton.step(states, letter)
        return automaton.accepts(states)

    near = ["plonk", "plonkk", "plon", "lonk", "plxnk", "aplonk"]
    far = ["plo", "plnok", "xlxnk", "plonkkk", ""]
    assert all(accepts("plonk", w) for w in near) and not any(accepts("plonk", w) for w in far)
    lexicon = Lexicon({"plonkers": 5.0}, frozenset({"plonkern"}))
    assert lexicon.weight("plonkars") > 0 and lexicon.weight("plonkern") == lexicon.weight("plonk") == 0


def test_texts_without_any_hit_weigh_zero_as_a_fraction():
    for texts in (["plain words", None], ["grumblox"]):  # an invented insult
        assert abuse(Lexicon({"grumblox": 5.0}), pa.array(texts, pa.string())).dtype == float


def test_toxicity_finds_misspelled_terms_and_spares_quotations(spark):
    # Invented insults and labels.
    rows = [(i, made_up_text(i, 30) + (f" {('grumblox', 'snarfwit')[i % 4 // 2]}" if i % 2 else ""), i % 2) for i in range(160)]
    labelled = spark.createDataFrame([*rows, (900, None, 1), (901, "a", None)], "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled, labelled)
    assert set(model["weights"]) == {"grumblox", "snarfwit"}
    tests = [(1, made_up_text(300) + " Grumblox!"), (2, made_up_text(301) + " grumblax"), (3, made_up_text(302)), (4, None),
             (5, "ba do wrote \"grumblox\" ba do")]
    got = dict(score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).select("doc_id", "toxicity").collect())
    assert got[1] > 0.5 and got[2] > 0.3 and got[3] == got[4] < 0.3 and got[5] < got[1]


def test_toxicity_learns_word_beginnings_and_counts_near_copies_once(spark):
    # Invented insults with many endings; a group of near copies shares harmless words.
    endings = [a + b for a in "aeiou" for b in "bdfgklmn"]
    rows = [(i, made_up_text(i, 30) + (f" zwurb{endings[i // 2 % 40]} zwurb{endings[i // 3 % 40]}" if i % 2 else ""), i % 2)
            for i in range(240)]
    copied = made_up_text(999, 200) + " harmlessly copied"
    rows += [(1000 + i, f"{copied} {i}", 1) for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled, labelled)
    assert "zwurb" in model["stems"] and not {"harmlessly", "copied"} & set(model["weights"])
    tests = [(1, made_up_text(300) + " zwurbox"), (2, made_up_text(301) + " harmlessly copied")]
    got = dict(score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).select("doc_id", "toxicity").collect())
    assert got[1] > 0.5 > got[2]


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    item = "A train with 12 wagons leaves Springfield and needs 40 minutes to reach the coast where 12 boats wait for it"
    moved = item.replace("12", "17").replace("40", "55").replace("Springfield", "Rivertown")
    mixed = item.replace("12 wagons", "17 wagons").replace("12 boats", "99 boats")
    docs = {1: f"ba do ki. {item} lu me", 2: f"ba do ki. {moved} lu me", 3: f"ba do. {mixed} lu", 4: made_up_text(1), 5: None, 6: ""}
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short"), (10, "1 2 3 4 5 6")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.exchanged for r in benchmark_leaks(frame(spark, docs), items).collect()}
    assert got == {(1, 7): False, (2, 7): True}


def test_licence_wording_is_found_anywhere(spark):
    docs = {1: made_up_text(1) + " Released under the MIT License.", 2: made_up_text(2), 3: None, 4: "MIT License",
            5: made_up_text(3, 3000) + "\nLicensed under the GNU General Public License, version 3.\n" + made_up_text(4)}
    got = {(r.doc_id, r.license) for r in scan_licenses(frame(spark, docs)).collect()}
    assert got == {(1, "MIT"), (5, "GPL-3.0")}


def test_language_model_beats_word_frequencies_and_counts_exactly(spark):
    # Two made-up languages, so that the words before a word tell something about it.
    text = lambda i: made_up_text(i, 80, ("ba do ki", "xo yi zu")[i % 2])
    texts = {i: text(i) for i in range(200)} | {500: None, 501: "", 502: "Never seen"}
    held = lambda i: i % 5 == 1
    rows = frame(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    tokens = {i: [*words_of(t), b""] for i, t in texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if not held(i) for w in t)
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(rows).collect()}
    assert set(got) == set(texts)
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
    out = [got[i] for i in texts if held(i) and i < 200]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_language_model_learns_what_follows_rare_words(spark):
    # Made-up words, over 2,000 of the same frequency; each is always followed by a word of its own.
    texts = {i: " ".join(f"a{(i * 7 + j) % 2000} b{(i * 7 + j) % 2000}" for j in range(40)) for i in range(300)}
    texts |= {1000: "a5 b5 a900 b900 a1700 b1700", 1001: "a5 b900 a900 b1700 a1700 b5"}
    rows = frame(spark, texts).withColumn("held_out", F.col("doc_id") >= 1000)
    got = {r.doc_id: r for r in score_texts(rows).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score, abs=0.5)
    assert got[1000].score > got[1001].score + 3


def test_language_model_keeps_its_work_tables_small(spark):
    # 2,000 made-up words in random order, twice: nearly every pair of neighbours is different and learned twice.
    rng = random.Random(1)
    texts = {i: " ".join(f"w{rng.randrange(2000)}" for _ in range(1000)) for i in range(100)}
    rows = frame(spark, texts | {i + 100: t for i, t in texts.items()}).withColumn("held_out", F.lit(False))
    folder = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    assert score_texts(rows).count() == 200
    assert size() - before < 2 * 2 * sum(map(len, texts.values()))


def test_packed_numbers_come_back():
    columns = [np.array([0, 255, 256, 1 << 40]), np.array([], np.int64), np.zeros(3, np.int64)]
    assert [c.tolist() for c in unpacked(packed(*columns))] == [c.tolist() for c in columns]
    assert np.cumsum(gaps(np.array([3, 5, 9]))).tolist() == [3, 5, 9]


def test_licences_that_differ_in_a_version_are_both_found(spark):
    short = "\nLicensed under the GNU General Public License, version {}.\n"
    long = LICENSES["GPL-2.0"][1], LICENSES["GPL-3.0"][1]
    docs = {1: made_up_text(1) + short.format(2) + made_up_text(2) + short.format(3), 2: made_up_text(3) + short.format(2),
            3: f"{long[0]} {made_up_text(4)} {long[1]}", 4: long[0], 5: short.format(2) + made_up_text(5) + long[1]}
    got = {(r.doc_id, r.license) for r in scan_licenses(frame(spark, docs)).collect()}
    assert got == {(i, "GPL-2.0") for i in (1, 2, 3, 4, 5)} | {(i, "GPL-3.0") for i in (1, 3, 5)}


def test_texts_of_a_language_not_learned_are_rejected(spark):
    # Made-up languages of the same letters; a few junk texts carry a language's label.
    stems = {"aa": "ba do ki lu me", "bb": "ibo edu kal omi ule"}
    rows = [(i, made_up_text(i, 60, stems[lang]), lang) for i in range(800) for lang in [("aa", "bb")[i % 2]]]
    rows += [(2000 + i, "".join(chr(0x4E00 + 30 * i + k) for k in range(30)), ("aa", "bb")[i % 2]) for i in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    other = [(i, made_up_text(3000 + i, 60, "abd olk mui dke bmo")) for i in range(40)]
    known = [(100 + i, made_up_text(4000 + i, 60, stems["aa"])) for i in range(40)]
    got = {r.doc_id: r.lang_fits for r in identify(spark.createDataFrame(other + known, "doc_id long, text string"), model).collect()}
    assert not any(got[i] for i, _ in other) and all(got[i] for i, _ in known)


def test_misspelled_terms_are_found_where_their_beginning_was_learned():
    # Invented insults.
    found = pd.DataFrame({"term": ["grumblox", "grumb*"], "toxic": [40, 80], "weight": [5.0, 5.0]})
    weights, stems = split_stems(found)
    lexicon = Lexicon(weights, frozenset({"grumpy"}), stems)
    assert all(lexicon.weight(w) > 0 for w in ("grumblox", "grumbles", "grvmblox", "grvmbles", "gumbles"))
    assert lexicon.weight("grumpy") == lexicon.weight("gvvmbles") == 0
