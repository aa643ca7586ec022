"""Corpus operators against brute force on small, odd tables."""

import hashlib
import json
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from kronika.llm import (
    chat_turns,
    contamination,
    mixture,
    order_minhash,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
    tokens,
    toxicity,
)
from kronika.llm.arrays import text_slices

SCHEMA = "doc_id long, text string, source string, size string, key1 string, row string"


def made_texts() -> list:
    """Made-up texts: prose of few words, copies, near copies, a shared
    passage, odd white space, nothing at all, and one long text."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "ti", "zu") for b in ("r", "ska", "vě", "n", "dol")] + ["the", "of"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(45)
    texts = [prose(n) for n in (1, 2, 3, 12, 34, 35, 36, 80, 200)]
    texts += [f"{prose(20)} {passage} {prose(9)}", f"{prose(3)}\t{passage}\n", passage, passage + " " + passage]
    texts += [texts[8], texts[8], texts[8].replace("the", "of", 1), texts[7].upper(), "ka " * 60, "a  b c   d", "", " \n ", None]
    return [*texts, prose(20_000), "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, text, None if i % 5 == 0 else f"s{i % 3}", "size", "key", "row") for i, text in enumerate(made_texts())]
    rows += [(None, "no id", "s1", None, None, None), rows[8], rows[8]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def same_rows(found, expected):
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


@pytest.mark.parametrize("group", [2, 2048])
def test_repeated_passages(docs, empty, group):
    rows = [(i, (text or "").encode().split()) for i, text in pairs(docs)]
    counts = Counter(tuple(w[k : k + 35]) for _, w in rows for k in range(len(w) - 34))
    expected = []
    for i, w in rows:
        gone = {p for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        expected.append((i, len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()))
    assert any(0 < e[2] < e[1] for e in expected)
    same_rows(repeats.remove_repeats(docs, group=group).collect(), expected)
    assert repeats.remove_repeats(empty).count() == 0


def test_benchmark_matches(spark, docs, empty, monkeypatch):
    texts = made_texts()
    items = [(1, texts[11]), (2, "Ka LO"), (3, texts[2]), (4, None), (5, "..."), (6, texts[11]), (10, " ".join(texts[22].split()[9000:9030]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = []
    for i, text in pairs(docs):
        w, hit, found = split(text), set(), set()
        for item, own in items:
            own = split(own)
            n = min(10, len(own))
            for a in range(len(own) - n + 1) if own else ():
                for k in range(len(w) - n + 1):
                    if w[k : k + n] == own[a : a + n]:
                        hit.update(range(k, k + n))
                        found.add(str(item))
        expected.append((i, len(w), len(hit), sorted(found)))

    def check():
        found = contamination.find_matches(docs, benchmark).withColumn("hit", contamination.covered(contamination.F.col("matches")))
        same_rows([(r.doc_id, r.n_words, r.hit, sorted({m.item for m in r.matches})) for r in found.collect()], expected)

    check()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 10)  # several blocks
    check()
    clean = contamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not e[3] for e in expected)
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert contamination.find_matches(empty, benchmark).count() == 0


def test_benchmark_items_without_id_are_searched(spark, docs):
    passage = made_texts()[11]
    benchmark = spark.createDataFrame([(None, passage), (2, passage)], "item_id long, text string")
    holding = sum(passage in (text or "") for _, text in pairs(docs))
    unnamed = benchmark.where("item_id IS NULL")
    found = [r.matches for r in contamination.find_matches(docs, unnamed).collect() if r.matches]
    assert len(found) >= holding > 0 and {m.item for matches in found for m in matches} == {None}
    assert contamination.drop_contaminated(docs, unnamed).count() == docs.count() - len(found)


def test_fingerprint_bits():
    for text in (b"", b"One two", b"a b c d", b"a b c d e F g h h h h h h"):
        words = text.lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) == bits


@settings(deadline=None, max_examples=30)
@given(st.integers(1, 150), st.integers(0, 9), st.integers(0, 2**32))
def test_bit_sliced_pairs(n, radius, seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2**64, 4, np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (n, 6)).astype(np.uint64)) * (rng.random((n, 6)) < 0.6)
    prints = base[rng.integers(0, 4, n)] ^ np.bitwise_xor.reduce(flips.astype(np.uint64), axis=1)
    found = {(int(a), int(b)) for x, y in simhash.close_pairs(prints, radius) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_near_duplicate_components(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = [r.fingerprint & (2**64 - 1) for r in found]
    group = list(range(len(found)))
    for _ in found:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    for i, r in enumerate(found):
        assert r.component_id == min((s.doc_id for j, s in enumerate(found) if group[j] == group[i] and s.doc_id is not None), default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_mixture(docs, empty):
    mixed = mixture.mix_sources(docs, mixture.weights_in_turn(docs)).collect()
    assert len(mixed) == docs.count() and mixture.mix_sources(empty, mixture.weights_in_turn(empty)).count() == 0
    sizes, targets = Counter(), {}
    for r in mixed:
        assert r.size == len((r.row.text or "").encode().split()) and 0 <= r.repeats <= 2
        sizes[r.row.source] += r.size
        targets[r.row.source] = r.target
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5)))
    expected, rest, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while full := {s for s in open_ if rest * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]}:
        expected |= {s: 2.0 * sizes[s] for s in full}
        rest, open_ = rest - sum(2 * sizes[s] for s in full), open_ - full
    expected |= {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert targets == pytest.approx(expected)
    assert mixture.repeat_documents(docs).count() == sum(r.repeats for r in mixed)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_and_files(spark, docs, empty, name, tmp_path):
    from tokenizers import Tokenizer

    definition = tokens.read_tokenizer(tokens.tokenizer_path(name))
    plain = Tokenizer.from_str(definition)
    rows = sorted(pairs(docs), key=lambda r: (r[0] is not None, r[0] or 0))
    ids = [plain.encode(text or "", add_special_tokens=False).ids for _, text in rows]
    cache = str(tmp_path / "cache")
    for _ in range(2):  # the second run finds all texts in the cache
        counted = token_counts.count_tokens(docs, definition, cache)
        same_rows(counted.select("doc_id", "n_tokens").collect(), [(r[0], len(i)) for r, i in zip(rows, ids)])
        assert spark.read.parquet(cache).count() == len({text or "" for _, text in rows})
    folder = f"file://{tmp_path}/files"
    token_files.write_token_files(docs, folder, definition, 2)
    start, expected = 0, []
    for (i, _), own in zip(rows, ids):
        expected.append((i, start, len(own) + 1, zlib.crc32(np.array([*own, 2], "<u4").tobytes())))
        start += len(own) + 1
    same_rows(token_files.read_token_files(spark, folder).collect(), expected)
    token_files.write_token_files(empty, folder + "-empty", definition, 2)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(st.sampled_from("ab é's  \u0085\n\t.,1<|>Σ́") | st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=5))
def test_pieces_give_the_ids_of_whole_texts(texts):
    import pyarrow as pa

    from kronika.llm.arrays import text_slices

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = tokens.encoder(tokens.read_tokenizer(tokens.tokenizer_path(name)))
        (_, column), = text_slices([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])])
        ids, at = encoder.encode(column)
        whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == whole


def test_unknown_tokenizers_encode_whole_texts():
    spec = json.loads(tokens.read_tokenizer(tokens.tokenizer_path("byte_bpe_50k.json")))
    assert tokens.cuts_at_spaces(json.dumps(spec))
    assert not tokens.cuts_at_spaces(json.dumps(spec | {"pre_tokenizer": None}))


def test_order_minhash(docs, empty):
    found = {r.doc_id: r for r in order_minhash.fingerprint_documents(docs.dropDuplicates(["doc_id"])).collect()}
    rows = sorted(pairs(docs.dropDuplicates(["doc_id"])), key=lambda r: -(r[0] if r[0] is not None else -1))
    by_text = {}
    for (i, text), (_, other) in zip(rows, rows[1:] + rows[:1]):
        text, other = text or "", other or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + other[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert by_text.setdefault(text, found[i].fingerprint) == found[i].fingerprint
    long = [found[i] for i, text in rows if text and len(text) > 1000 and " " in text]
    assert long and all(r.near_edited > 0 for r in long)
    assert order_minhash.fingerprint_documents(empty).count() == 0


def test_quality_and_toxicity_on_unseen_documents(spark, empty):
    # Made-up prose, junk and insults.
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(["moře", "hora", "les", "řeka", "pole", "cesta"]) + rng.choice(["m", "mi", "", "ch"]) for _ in range(n))
    rows = []
    for i in range(600):
        text = prose(rng.randint(20, 60))
        junk, bad = i % 4 == 0, i % 3 == 0
        if junk:
            text = text.upper().replace(" ", "!! ")
        if bad:
            text += "".join(f" {rng.choice(['hlupák', 'hlupáci', 'blbec'])} {prose(2)}" for _ in range(rng.randint(1, 5)))
        rows.append((i, text, int(not junk), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = table.where("doc_id < 400").drop("text")
    unseen = table.where("doc_id >= 400")
    scores = {r.doc_id: r.score for r in quality.score_quality(unseen, quality.fit_neighbours(table, labels)).collect()}
    assert sum((scores[i] >= 0.3) == q for i, _, q, _ in rows[400:]) >= 190
    model = toxicity.fit_severity(table, labels)
    found = {r.doc_id: r for r in toxicity.score_severity(unseen, model).collect()}
    assert sum(found[i].toxic == bool(t) for i, _, _, t in rows[400:]) >= 190
    assert all(0 <= r.severity <= 3 for r in found.values())
    assert toxicity.drop_toxic(unseen, labels).columns == unseen.columns
    assert toxicity.drop_toxic(unseen, labels.limit(0)).count() == 200
    assert {r.score for r in quality.score_quality(unseen, quality.fit_neighbours(table, labels.limit(0))).collect()} == {0.5}
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "x")], "doc_id long, text string")
    assert quality.score_quality(odd, quality.fit_neighbours(table, labels)).count() == toxicity.score_severity(odd, model).count() == 3
    assert quality.score_quality(empty, quality.fit_neighbours(table, labels)).count() == 0


def test_a_text_is_as_severe_as_its_worst_passage():
    def texts(*rows):
        (_, found), = text_slices([pa.RecordBatch.from_arrays([pa.array(rows)], ["text"])])
        return found

    # Made-up words that say little alone and much together.
    hints = ["mola", "pira", "tuso", "neke"]
    features = np.sort(toxicity.word_features(texts(" ".join(hints)))[0][:, 0])
    model = toxicity.SeverityModel(features, np.full(4, 2.0), np.array([4.0, 8.0, 9.0]))
    filler = " a" * 1000 + " "
    together, apart = " ".join(hints), filler.join(hints)
    above = model.exceed(texts(together, apart, filler + together, together + " " + filler, filler + together + " " + filler, "", "a"))
    assert (above[:, 0] > 0.5).tolist() == [True, False, True, True, True, False, False]
    assert np.ptp(above[[0, 2, 3, 4]], axis=0).max() < 1e-12


def test_transcripts_to_turns(spark):
    # Made-up chats.
    def chat(i, marks):
        lines = [f"{marks[0]} question {i} of many words?", f"{marks[1]} answer {i}", "with: a second line", f"{marks[0]} thanks {i}?"]
        return "\n".join(lines), lines, [2, 4, 5, 2]

    made = [(i, *chat(i, [("User:", "Bot:"), ("[q]", "[a]")][i % 2])) for i in range(60)]
    table = spark.createDataFrame(made, "conv_id long, text string, lines array<string>, states array<int>")
    model = chat_turns.fit_speakers(table.where("conv_id < 30"))
    odd = spark.createDataFrame([(None, None), (1, "")], "conv_id long, text string")
    found = chat_turns.parse_transcripts(table.where("conv_id >= 30").select("conv_id", "text").unionByName(odd), model).collect()
    assert Counter(tuple(r.roles) for r in found) == {("user", "assistant", "user"): 30, (): 2}
    first = min((r for r in found if r.n_turns), key=lambda r: r.conv_id)
    assert first.chat == (
        "<|user|>\nquestion 30 of many words?\n<|end|>\n<|assistant|>\nanswer 30\nwith: a second line\n<|end|>\n"
        "<|user|>\nthanks 30?\n<|end|>\n"
    )
    untrained = chat_turns.fit_speakers(table.limit(0))
    assert {tuple(r.roles) for r in chat_turns.parse_transcripts(table, untrained).collect()} == {("user",)}
