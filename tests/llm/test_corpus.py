"""The corpus stages, near duplicates, token files, packing, mixing and sharding, against plain Python on small rows."""

from __future__ import annotations

import collections
import itertools
import math
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from feedloom.llm import mixing, near_duplicates, packing, sharding, token_files
from feedloom.llm.tokens import encoder, vocabulary_path

# Made-up odd texts: null, empty, odd spaces, special tokens, long and repeated ones.
TEXTS = [None, "", " ", "a  b", " x \n y ", "x <|endoftext|> y", "a\0b c", "word " * 5000, "Ünï 😀's", "same text here now ok", "same text here now ok", "SAME text here now ok"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], ["src0", "src1", None][i % 3], i, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None)], SCHEMA).cache()


def tables(name: str) -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/") + f"/{name}"


def whole_ids(text: str | None, end: int) -> bytes:
    return (encoder(vocabulary_path()).encode_whole(text) if text else b"") + end.to_bytes(4, "little")


def test_counts_equal_the_ids_of_whole_texts():
    encode = encoder(vocabulary_path())
    for text in [*TEXTS, "one, two! three?", "stop.\nGo on", "it's 5 o'clock.", ". , a", "x." * 9]:
        assert encode.count_text(text) == len(whole_ids(text, 0)) // 4 - 1
        assert encode.encode_text(text) == whole_ids(text, 0)[:-4]


def test_token_files_round_trip(spark, docs, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path / "t"), vocabulary_path())
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(files).collect())
    want = [(i, whole_ids(t, 0)) for i, t in sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))]
    starts = np.cumsum([0, *(len(d) // 4 for _, d in want)]).tolist()
    assert got == [(s, i, len(d) // 4, zlib.crc32(d)) for s, (i, d) in zip(starts, want)]
    for f in files.collect():
        with token_files.TokenFile(f.path) as file:
            assert all(x.tobytes() == whole_ids(TEXTS[3], 0) for x in file.documents(3))


def test_damaged_frame_is_noticed(tmp_path):
    path = tmp_path / "x.zst"
    with path.open("wb") as out:
        token_files.write_frames(out, [(1, bytes(range(40)))])
    data = bytearray(path.read_bytes())
    data[12] ^= 1
    path.write_bytes(data)
    with token_files.TokenFile(str(path)) as file, pytest.raises(Exception):
        file.frame(0)


def test_best_fit_equals_one_by_one():
    rng = np.random.default_rng(0)
    for _ in range(100):
        capacity = int(rng.integers(5, 60))
        lengths = rng.integers(1, capacity + 1, rng.integers(0, 60)).tolist()
        rooms = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, r in enumerate(rooms) if r >= n]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= n
            else:
                rooms.append(capacity - n)
        used = collections.Counter()
        runs = sorted(packing.best_fit(dict(collections.Counter(lengths)), capacity))
        for n, many in collections.Counter(lengths).items():
            for rank in range(many):
                _, first, sequence, _ = [r for r in runs if r[0] == n and r[1] <= rank][-1]
                used[sequence + rank - first] += n
        assert sorted(capacity - v for v in used.values()) == sorted(rooms)


def test_packing_keeps_every_token(docs):
    pieces = packing.pack_documents(docs, vocabulary_path()).toPandas()
    places = pieces.sort_values(["sequence_id", "offset"])
    assert (places.groupby("sequence_id").length.cumsum() - places.length == places.offset).all()
    assert places.groupby("sequence_id").length.sum().max() <= 1024
    one = pieces[pieces.doc_id == 7].sort_values("start")
    assert b"".join(one.ids) == whole_ids(TEXTS[7], 2) and (one.length[1:] == 1024).all()
    assert len(set(zip(pieces.doc_id.fillna(-1), pieces.piece))) == len(pieces) - 1  # one row is there twice


def test_budget_goes_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 1000}
    assert mixing.split_budget(supply, {}, 200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}
    assert mixing.split_budget(supply, {}, 400) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 290}
    assert mixing.split_budget({}, {}, 5) == {}


def test_mix_follows_the_budget(spark):
    lengths = mixing.with_domain(mixing.token_lengths(spark.read.parquet(tables("odd") + "/documents.parquet"), vocabulary_path())).cache()
    rows = lengths.toPandas()
    mixed = mixing.mix_sources(lengths, lengths, mixing.WEIGHTS).toPandas()
    keys = list(mixing.LEVELS)
    supply = rows.fillna("-").groupby(keys).n_tokens.sum()
    budget = mixing.split_budget({k: 4.0 * v for k, v in supply.items()}, mixing.WEIGHTS, supply.sum())
    got = mixed.fillna("-").groupby(keys).n_tokens.sum()
    longest = rows.n_tokens.max()
    assert all(abs(got.get(k, 0) - v) <= longest for k, v in budget.items())


def test_shards(docs):
    rows = sharding.shuffle_to_shards(docs, shards=4).toPandas()
    sizes = rows.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(rows) == docs.count() and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_near_duplicates_equal_all_pairs(spark, name):
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables(name) + "/documents.parquet").collect()}
    texts |= {10**6 + i: t for i, t in enumerate(TEXTS)}
    sets, holders = {}, collections.defaultdict(list)
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for s in sets[i]:
            holders[s].append(i)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in {p for h in holders.values() for p in itertools.combinations(sorted(h), 2)}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, name):
    docs = spark.read.parquet(tables(name) + "/documents.parquet")
    seen = {r.doc_id for r in docs.collect()}
    pieces = corpus_pipeline.run(spark, tables(name)).toPandas()
    assert set(pieces.doc_id) < seen and pieces.groupby("sequence_id").length.sum().max() <= 1024


def test_rows_loaded_twice_are_kept_once(spark):
    text = "one two three four five six seven eight"
    rows = [(1, text), (1, text), (2, text), (3, "nine ten eleven twelve thirteen fourteen"), (3, "nine ten eleven twelve thirteen fourteen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_different_texts_under_one_id_are_kept_apart(spark):
    shared, other = "one two three four five six seven eight", "nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, shared), (5, shared), (5, other), (9, other)], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, shared), (5, other)]


def test_quality_stage_keeps_good_short_documents(spark):
    folder = tables("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, docs, folder).select("doc_id").collect()}
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    short = {r.doc_id for r in good.where("size(split(trim(text), '\\\\s+')) < 50").select("doc_id").collect()}
    assert len(short) > 100 and len(short & kept) > 0.95 * len(short)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    from feedloom.llm.licenses import scan_licenses
    from feedloom.llm.personal_data import redact
    from feedloom.llm.quality import judge_quality
    from feedloom.llm.toxicity import find_passages, fit_toxicity

    lengths = mixing.with_domain(mixing.token_lengths(empty, vocabulary_path()))
    found = [
        judge_quality(empty, labels), near_duplicates.near_duplicates(empty), redact(empty), mixing.mix_sources(lengths, lengths, {}), scan_licenses(empty),
        packing.pack_documents(empty, vocabulary_path()), sharding.shuffle_to_shards(empty), find_passages(empty, fit_toxicity(empty, labels)),
    ]
    assert [df.count() for df in found] == [0] * len(found)


def test_a_banned_leaf_leaves_its_budget_to_others():
    supply = {("a", "x"): 100.0, ("a", "y"): 100.0, ("b", "z"): 1000.0}
    budgets = mixing.split_budget(supply, {("a", "y"): 0.0}, 400.0)
    assert budgets == {("a", "x"): 100.0, ("a", "y"): 0.0, ("b", "z"): 300.0}
    assert set(mixing.split_budget(supply, {("a",): 0.0, ("b",): 0.0}, 400.0).values()) == {0.0}


def test_mixing_documents_with_clashing_names(spark):
    rows = [(i, "ab"[i % 2], 10, 1, 2, 3, 4) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, rest int, end int, passes int, leaf int")
    mixed = mixing.mix_sources(docs, docs, {("a",): 3.0}, budget_share=0.5, max_epochs=1, levels=["source"]).collect()
    assert 9 <= len(mixed) <= 11 and all((r.rest, r.end, r.passes, r.leaf) == (1, 2, 3, 4) for r in mixed)


def test_exchange_has_exact_sums_and_the_right_spread():
    for parts in ([5, 0, 17, 3], [3 * 10**9, 10**10 + 1, 7]):
        m = sharding.draw_exchange(parts, 4, seed=3)
        assert (m >= 0).all() and m.sum(axis=1).tolist() == parts and m.sum(axis=0).tolist() == sharding.shard_sizes(sum(parts), 4).tolist()
    rng = np.random.default_rng(0)
    drawn = np.array([sharding.draw_hypergeometric(rng, 6, 9, 5) for _ in range(20_000)])
    chances = [math.comb(6, k) * math.comb(9, 5 - k) / math.comb(15, 5) for k in range(6)]
    assert np.abs(np.bincount(drawn, minlength=6) / 20_000 - chances).max() < 0.015
    large = np.array([sharding.draw_hypergeometric(rng, 10**11, 3 * 10**11, 10**8) for _ in range(2_000)])
    assert abs(large.mean() / 25e6 - 1) < 1e-5 and abs(large.std() / np.sqrt(10**8 * 0.25 * 0.75) - 1) < 0.1


def test_sharded_documents_of_odd_table(spark):
    folder = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd"
    texts = collections.Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    rows = sharding.sharded_documents(spark, folder).collect()
    assert collections.Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    assert {r.law for r in rows} == {"rows"} and {r.grown_shard for r in rows} == {None}
