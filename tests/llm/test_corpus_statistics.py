"""Phrases, sources and repeated strings of a corpus against plain Python versions, over small made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from hirelens.llm import repeats
from hirelens.llm.phrases import collocations
from hirelens.llm.quotient_filters import merge_filters, merge_in_runs, permute, read_filter, restore, write_filter
from hirelens.llm.repeats import remove_repeats
from hirelens.llm.source_divergence import packed, radix_order, share, source_divergence, unpacked

SCHEMA = "doc_id long, text string, lang string, source string, block long, part string, n int"


def made_up_rows(seed=3, size=160):
    rng = random.Random(seed)
    words = ["ba", "Do", "kilu", "été", "no", "ra", "über", "new", "york", "city", "x" * 20, "a-b", "l'eau"]
    rows = []
    for i in range(size):
        text = ""
        for _ in range(rng.randint(0, 60)):
            text += rng.choice([*words, "new york city", "of the", "in New  York"]) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "!"])
        rows.append((i, text, rng.choice(["en", "en", "fr", None]), rng.choice(["s0", "s0", "s1", "ß", None]), 1, "x", 2))
    return rows + [(900, None, "en", "s1", 1, "x", 2), (901, "", "de", "only", 1, "x", 2), (902, rows[5][1], "en", "s0", 1, "x", 2),
                   (903, "lonely word", None, None, 1, "x", 2), (904, "ba " * 30_000, "en", "s1", 1, "x", 2)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_filters_keep_every_key_and_count():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    assert (restore(permute(keys)) == keys).all()
    for bits in (0, 3, 11):
        part = 5 if bits > 2 else 0
        own = np.unique(keys & np.uint64((1 << (64 - bits)) - 1) | np.uint64(part << (64 - bits)) if bits else keys)
        for size in (0, 1, 2, 17, len(own)):
            counts = rng.integers(1, 600, size)
            got = read_filter(write_filter(own[:size], counts, bits), part, bits)
            assert (got[0] == own[:size]).all() and (got[1] == counts).all()
    merged, counts, place = merge_filters([(own[:10], np.ones(10, int)), (own[5:20], np.full(15, 2))])
    assert (merged == own[:20]).all() and counts.tolist() == [1] * 5 + [3] * 5 + [2] * 10
    assert place.tolist() == [*range(10), *range(5, 20)]


@pytest.mark.parametrize("bits, part", [(0, 0), (3, 5)])
def test_filters_merge_in_small_runs(bits, part):
    rng = np.random.default_rng(2)
    filters = [(np.unique(permute(rng.integers(0, 4000, n).astype(np.uint64)) >> np.uint64(bits)) | np.uint64(part << 61),
                rng.integers(1, 600, n)) for n in (0, 1, 900, 3000)]
    filters = [(keys, counts[:len(keys)]) for keys, counts in filters]
    keys, counts, place = merge_filters(filters)
    runs = list(merge_in_runs(filters, part, bits, most=100))
    assert max(sum(map(len, places)) for _, _, places in runs) < 400 < len(keys)
    assert (np.concatenate([r[0] for r in runs]) == keys).all() and (np.concatenate([r[1] for r in runs]) == counts).all()
    starts = np.cumsum([0, *(len(r[0]) for r in runs)])
    own = [np.concatenate([start + r[2][i] for start, r in zip(starts, runs)]) for i in range(len(filters))]
    assert (np.concatenate(own) == place).all()


def plain_phrases(rows, least, most):
    f, n = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        longer = collections.Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        found = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [2000, 7])
def test_phrases_match_plain_counts(spark, rows, most):
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), most=most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_phrases(rows, 30, most)
    assert len(want) > 10
    assert sorted(map(tuple, got.collect())) == want


def test_words_named_like_another_language_are_counted_apart(spark):
    rows = [(i, text, lang, "s", 1, "x", 2) for i, (text, lang) in
            enumerate([("la casa de es " * 40, "es"), ("es war de facto " * 50, "de")])]
    got = collocations(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 30, 2000)


def test_packed_terms_sort_like_their_letters():
    import pyarrow as pa
    terms = ["b", "ab", "a", "été", "abcdefgh", "abcdefg", "ß"]
    rows = packed(pa.array([t.encode() for t in terms]), 1)
    assert [unpacked(rows)[i] for i in radix_order(rows)] == sorted(terms, key=str.encode)
    for count, total in ((0, 1), (5, 7), (10**14, 2 * 10**14 + 1), (3, 10**12)):
        assert share(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total


def plain_divergence(rows, least=3, most=200):
    docs, counts, groups = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        docs[lang].update(set(terms))
        counts.update((lang, source, t) for t in terms)
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = [s for g, s in groups if g == lang]
        total = {s: sum(counts[lang, s, t] for t in kept) for s in own}

        def p(n, all_):
            return 1 + 10**9 * (n + 1) // (all_ + len(kept))
        pair, term = [], []
        for other in own:
            if other != source:
                pairs = [(p(counts[lang, source, t], total[source]), p(counts[lang, other, t], total[other])) for t in kept]
                pair.append((-sum((a - b) ** 2 // b for a, b in pairs), other.encode()))
        for t in kept:
            a, b = p(counts[lang, source, t], total[source]), p(sum(counts[lang, s, t] for s in own), sum(total.values()))
            if counts[lang, source, t] and a > b:
                term.append((-((a - b) ** 2 // b), t.encode()))
        for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:most])):
            out += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [200, 2])
def test_divergence_matches_plain_arithmetic(spark, rows, most):
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), most=most)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, most=most)


def plain_repeats(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("surroundings", [64, 1])
def test_repeats_match_plain_search(spark, monkeypatch, surroundings):
    monkeypatch.setattr(repeats, "SURROUNDINGS", surroundings)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    line, base = text(95), text(700)
    rows = [(i, text(150) + line + text(150)) for i in range(20)] + [(30, base), (31, base), (32, text(80) + base[100:400] + text(60) + base[300:]),
            (33, base[:99]), (34, base[:100]), (35, None), (36, ""), (37, "z" * 5000), (38, "z" * 100), (39, base[:350] + "#" + base[350:]),
            (5000, text(120) * 3), (29, base[650:] + base[:80]), (28, base[200:330])]
    got = remove_repeats(spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, block int, starts string").repartition(5))
    assert sorted(map(tuple, got.collect())) == plain_repeats(rows)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (collocations, source_divergence, remove_repeats):
        assert job(empty).count() == 0
