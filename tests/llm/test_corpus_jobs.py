"""The jobs over stored tables return what brute force finds, column by column."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kronika.llm import contamination, mixture, order_minhash, quality, repeats, simhash, token_counts, token_files, tokens, toxicity

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Made-up documents with copies, near copies, a shared passage, benchmark text and insults."""
    rng = random.Random(8)
    words = [a + b for a in ("mo", "le", "ří", "po", "ce", "hu") for b in ("ra", "s", "ka", "le", "sta", "dba", "nit")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, item = prose(50), prose(14)
    rows = []
    for i in range(240):
        text = prose(rng.choice([3, 30, 90, 300]))
        if i % 12 == 0:
            text += " " + passage
        if i % 10 == 3:
            text = " ".join(rng.choice(["hlupák", "blbec", "hlupáci"]) + " " + prose(2) for _ in range(12))
        if i % 15 == 4:
            text += " " + item
        if i in (50, 51, 52):
            text = rows[49][1]
        rows.append((i, text, "cs", None if i % 9 == 0 else f"s{i % 3}", len(text)))
    rows += [(300, None, None, "s1", None), (301, "", "cs", None, 0), (302, "x" * 700, "cs", "s0", 700), (303, "語" * 900, "ja", "s0", 900)]
    folder = str(tmp_path_factory.mktemp("tables"))
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, int(i % 4 > 0), int(i % 10 == 3)) for i in range(0, 240)], "doc_id long, quality int, toxic int")
    write("benchmark", [("b", item), ("a", item + " " + words[0]), ("c", "no such words")], "item_id string, text string")
    return folder, {r[0]: r for r in rows}


def test_repeats_and_benchmark_hits(spark, stored):
    folder, rows = stored
    split = {i: (r[1] or "").split() for i, r in rows.items()}
    counts = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    for r in repeats.documents_without_repeats(spark, folder).collect():
        w = split[r.doc_id]
        gone = {p for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), SHA(" ".join(x for p, x in enumerate(w) if p not in gone)))
    items = {r.item_id: r.text.split() for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    hits = 0
    for r in contamination.benchmark_hits(spark, folder).collect():
        w, hit, found = split[r.doc_id], set(), set()
        for name, own in items.items():
            n = min(10, len(own))
            for k in range(len(w) - n + 1):
                if any(w[k : k + n] == own[a : a + n] for a in range(len(own) - n + 1)):
                    hit.update(range(k, k + n))
                    found.add(name)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(found), bool(hit))
        assert r.items_sha256 == SHA(",".join(sorted(found)))
        hits += bool(hit)
    assert hits >= 16


def test_near_duplicate_groups_and_fingerprints(spark, stored):
    folder, rows = stored
    found = {r.doc_id: r for r in simhash.document_components(spark, folder).collect()}
    assert set(found) == set(rows) and {found[i].component_id for i in (49, 50, 51, 52)} == {49}
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    for i, p in prints.items():
        assert all(found[j].component_id == found[i].component_id for j, q in prints.items() if (p ^ q).bit_count() <= 4)
    order = sorted(rows, reverse=True)
    for r in order_minhash.document_fingerprints(spark, folder).collect():
        text = rows[r.doc_id][1] or ""
        other = rows[order[(order.index(r.doc_id) + 1) % len(order)]][1] or ""
        half = len(text) // 2
        assert (r.n_chars, r.edited_sha256) == (len(text), SHA(text[: len(text) - half] + other[:half]))
        entries = lambda p: np.frombuffer(bytes.fromhex(p), "<u2")
        assert r.near_edited == np.mean(entries(r.fingerprint) == entries(r.edited_fingerprint))
        if r.doc_id == 303:
            # Half of a text without white space is unchanged.
            assert r.near_edited > 0


def test_order_minhash_entries_by_hand():
    """Every entry is the hash of the two least elements in text order."""
    from kronika.llm.arrays import mix64, text_slices
    import pyarrow as pa

    texts = ["a b a b a b", "b a", "語語言 " + "x" * 50, "one two three four five"]
    (_, column), = text_slices([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])])
    elements, first = order_minhash.word_pairs(column)
    assert np.diff(first).tolist() == [7, 3, 52, 6] and len(set(elements[:7].tolist())) == 7
    got = order_minhash.fingerprints(texts)
    for t, (a, b) in enumerate(zip(first, first[1:])):
        own = elements[a:b]
        for i, factor in enumerate(order_minhash._FACTORS):
            values = (own * factor) >> np.uint64(32)
            one, two = sorted(sorted(range(len(own)), key=lambda k: (values[k], k))[:2])
            pair = mix64(mix64(own[one : one + 1]) + own[two : two + 1]) % np.uint64(65535) + np.uint64(1)
            assert got[t, i] == pair[0]


def test_tokens_and_mixture(spark, stored):
    from tokenizers import Tokenizer

    folder, rows = stored
    counter, writer = (Tokenizer.from_str(tokens.read_tokenizer(tokens.tokenizer_path(n))) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    for r in token_counts.document_token_counts(spark, folder).collect():
        text = rows[r.doc_id][1] or ""
        n = len(counter.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)
    start = 0
    for r in sorted(token_files.corpus_token_files(spark, folder).collect()):
        ids = [*writer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)

    first = mixture.corpus_mixture(spark, folder).collect()
    assert sorted(first) == sorted(mixture.corpus_mixture(spark, folder).collect())
    taken, target = defaultdict(int), {}
    for r in first:
        assert r.size == len((rows[r.doc_id][1] or "").split()) and r.taken <= 2 * r.size
        taken[rows[r.doc_id][3]] += r.taken
        target[rows[r.doc_id][3]] = r.target
    assert all(abs(taken[s] - target[s]) <= 300 for s in target)


def test_null_texts_have_size_0_without_ansi_mode(spark, stored):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [r.size for r in mixture.corpus_mixture(spark, stored[0]).where("doc_id >= 300").orderBy("doc_id").collect()] == [0, 0, 1, 1]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_quality_votes_equal_a_plain_vote(spark, stored):
    folder, rows = stored
    labelled = [i for i in range(240) if zlib.crc32(str(i).encode()) % 5]
    found = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    index = quality.fit_neighbours(docs, labels.where(F.col("doc_id").isin(labelled)))
    assert len(index.labels) == len(labelled)
    from kronika.llm.arrays import text_slices
    import pyarrow as pa

    for i in (0, 5, 100, 239, 300):
        (_, column), = text_slices([pa.RecordBatch.from_arrays([pa.array([rows[i][1] or ""])], ["text"])])
        mine = index.project(quality.trigram_profile(column))[0]
        near = sorted(((float(v @ mine), label) for v, label in zip(index.vectors, index.labels)), reverse=True)[: quality.NEIGHBOURS]
        weight = sum(max(w, 0) for w, _ in near)
        expected = sum(max(w, 0) * label for w, label in near) / weight if weight else index.labels.mean()
        assert found[i].score == pytest.approx(expected, abs=1e-4)
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3)


def test_severity_weights_are_of_greatest_likelihood():
    rng = np.random.default_rng(1)
    x = rng.random((400, 3)).astype(np.float32)
    grade = np.clip(np.digitize(x @ [4, -2, 0] + rng.logistic(size=400), [0.5, 2, 3]), 0, 3)
    share = np.ones(400)

    def loss(weights, thresholds):
        below = toxicity.logistic(np.concatenate([[-np.inf], thresholds, [np.inf]]) - (x @ weights)[:, None])
        return -np.log(below[np.arange(400), grade + 1] - below[np.arange(400), grade]).mean() + 5e-6 * (weights**2).sum()

    weights, thresholds = toxicity.fit_cumulative_link(x, grade, share)
    best = loss(weights, thresholds)
    for k in range(3):
        for step in (-0.05, 0.05):
            assert loss(weights + step * np.eye(3)[k], thresholds) > best < loss(weights, thresholds + step * np.eye(3)[k])


def test_pipeline_keeps_clean_documents_once(spark, stored):
    folder, rows = stored
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept.append(stage(spark, kept[-1], folder).checkpoint(eager=True))
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept]
    insults = {i for i in range(240) if i % 10 == 3 and i % 15 != 4}
    assert len(ids[0] - ids[1] - insults) <= 2 and len(insults & ids[1]) <= 2
    assert len(ids[2] & {49, 50, 51, 52}) == 1
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 'b'").first().text
    assert ids[2] - ids[3] == {i for i in ids[2] if item in (rows[i][1] or "")}
    files = corpus_pipeline.run(spark, folder)
    assert files.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and {r.doc_id for r in files.collect()} <= ids[3]
