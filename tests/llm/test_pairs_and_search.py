"""SimHash groups, token alignment and lexical search against brute force, on small rows made up for these tests."""

import base64
import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from wareplan.llm import jaccard_join, lexical_search, simhash, token_alignment
from wareplan.llm.hashes import likely_among
from wareplan.llm.tokenizer_files import byte_level_encoder
from wareplan.session import checkpoint_dir
from wareplan.sources.tables import SHUFFLE_CLEANUP, passing_tables

SCHEMA = "doc_id long, text string, code string, rank int, component_id long"  # names that the operators use too


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices([a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"], k=n)


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    long = words(1, 1500)
    near = [[*long[:i], "other", *long[i + 1:]] for i in range(0, 1500, 150)]
    texts = [" ".join(long), None, "", "One", "one", " \t\n", "ünï cödé\x00 \x1f  x", "a  b\n\n  c\t", "x" * 3000, "▁ odd ▁",
             "<|endoftext|> <s> <0x0A>", "漢字 and 한국어 \U0001f600", *(" ".join(n) for n in near), *(" ".join(words(i, 40)) for i in range(20, 40))]
    return [(2 ** 60 + i, t) for i, t in enumerate(texts)] + [(None, "one"), (None, "lonely text here"), (2 ** 60, "One")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7, 7) for i, t in rows], SCHEMA).repartition(3)


def test_simhash_groups_match_brute_force(docs, rows):
    def code(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [code(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, f"{c:016x}", least[g]) for (i, _), c, g in zip(rows, codes, group))
    assert max(Counter(group).values()) > 3
    for shard in (50_000, 8):
        assert Counter(map(tuple, simhash.simhash_components(docs, shard_points=shard).collect())) == expected


def test_vantage_trees_bring_close_fingerprints_together():
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 2 ** 63, 400, "u8")
    codes = np.unique(np.concatenate([centers, *(centers ^ np.uint64(1 << int(b)) for b in rng.integers(0, 63, 3)),
                                      centers[0] ^ rng.integers(0, 256, 300, "u8")]))  # one dense cluster
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 2
    for capacity, sample, weight in ((100, codes, 1), (100, codes[::5], 5), (40, codes[:0], 1), (3, codes[:10], len(codes) / 10)):
        tree, met = simhash.VantageTree(sample, 2, capacity, weight), np.zeros_like(near)
        for shard, places in tree.deal(codes):
            assert 0 <= shard < tree.shards
            met[np.ix_(places, places)] = True
        assert met[near].all()
    root = simhash.representatives(codes, 2)
    reached = near
    while (wider := reached @ near).sum() > reached.sum():
        reached = wider
    assert ((root[:, None] == root[None]) == reached).all()


def test_alignment_matches_brute_force(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    a_path, b_path = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        a_bytes = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    piece = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    def spans(tokens):
        end = 0
        for token in tokens:
            yield end, (end := end + len(token))

    expected, links = [], []
    for i, text in rows:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        data = b" " + (text or "").encode()
        if not text or b"".join(a_bytes[t] for t in a) != data or b"".join(map(piece, b)) != data:
            a, b = [], []
        a_spans, b_spans = list(spans([a_bytes[t] for t in a])), list(spans(map(piece, b)))
        links.append([(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e])
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [";".join("|".join(",".join(str(t) for t, (_, e) in zip(ids, side) if low < e <= high)
                                    for ids, side in ((a, a_spans), (b, b_spans))) for low, high in zip([0, *cuts], cuts))]
        expected.append((i, len(a), len(b), len(cuts), hashlib.sha256(groups[0].encode()).hexdigest() if a else ""))
    counts = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    expected = Counter((i, n_a, n_b, n_groups, len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found), digest)
                       for (i, n_a, n_b, n_groups, digest), found in zip(expected, links))
    assert sum(row[1] == 0 for row in expected) >= 3
    for table in (10 ** 6, 50, 0):  # counts sent to all tasks, in part, and not at all
        assert Counter(map(tuple, token_alignment.align_documents(docs, a_path, b_path, table).collect())) == expected


def test_tokenizer_file_gives_the_tokenizers_ids(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, (encode, entries) = Tokenizer.from_file(path), byte_level_encoder(path)
    tokenizer.encode_special_tokens = True
    for _, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encode(text or "") == ids and b"".join(entries[i] for i in ids) == (text or "").encode()


def test_long_documents_are_aligned_in_tracks():
    a = np.cumsum([3, 1, 1, 1, 4, 2] * 50)
    b = np.cumsum([2, 2, 2, 2, 2, 2] * 50)
    whole = token_alignment.lockstep(a, b, np.array([len(a) - 1]), 10 ** 6)
    for track in (1, 5, 64):
        assert all((x == y).all() for x, y in zip(whole, token_alignment.lockstep(a, b, np.array([149, len(a) - 1]), track)))


def test_lexical_search_matches_brute_force(spark, docs, rows):
    items = [(1, " ".join(words(1, 30))), (2, "one ONE x"), (2, "one ONE x"), (3, None), (4, "?!"), (5, "absent"), (6, " ".join(words(25, 12)) + " ünï")]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    bags = [(i, Counter(find(t))) for i, t in rows if find(t)]
    total, number = sum(b.total() for _, b in bags), len(bags)
    df = Counter(t for _, b in bags for t in b)
    expected = Counter()
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in find(text))
            scored += [(-score, i is None, i or 0)] if score else []
        expected.update((item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:20], 1))
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit(1))
    for chars in (10 ** 6, 100):
        assert Counter(map(tuple, lexical_search.rank_documents(docs, table, item_chars=chars).collect())) == expected


def test_empty_tables_give_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert simhash.simhash_components(none).count() == 0
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(none, items.where("false")).count() == 0
    assert token_alignment.align_documents(none, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0


def test_near_duplicates_around_the_threshold_match_brute_force(spark):
    # Families of edited copies with 70 to 100 % in common, a passage in every text, and texts of that passage alone.
    rng, texts = random.Random(11), []
    passage = words(5, 40)
    for family in range(12):
        base = words(100 + family, rng.choice([12, 60, 200]))
        for _ in range(9):
            copy = list(base)
            for place in rng.sample(range(len(copy)), rng.randrange(1 + len(copy) // 25)):
                copy[place] = rng.choice(["new", "other", "word"])
            texts.append(" ".join(copy + passage * (family % 2)))
    texts += [" ".join(passage[i:]) for i in range(12)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group, near = list(range(len(texts))), 0
    for i in range(len(texts)):
        for j in range(i):
            share = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            near += 0.75 < share < 0.85
            if share >= 0.8:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert near > 20 and len(set(group)) > 20
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_components(table).collect()} == dict(enumerate(group))


def test_join_leaves_no_sketches_or_prefixes_behind(spark, docs):
    root = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    found = jaccard_join.similar_components(docs)
    left = {c for f in set(root.rglob("*.parquet")) - before if f.is_file() for c in pq.read_schema(f).names}
    assert left == {"doc_id", "n_shingles", "component_id", "u", "v"}
    assert found.count() == docs.count()


def test_sketches_never_part_alike_sets():
    rng = np.random.default_rng(8)
    parted = 0
    for size in (1, 2, 7, 100, 3000):
        for share in (0.3, 0.7, 0.79, 0.8, 0.81, 1.0):
            both = rng.integers(0, 2 ** 63, max(1, round(size * share)), "u8")
            a, b = (np.unique(np.concatenate([both, rng.integers(0, 2 ** 63, n, "u8")])) for n in ((size - len(both)) // 3, size - len(both) - (size - len(both)) // 3))
            alike = 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
            passed = jaccard_join.may_be_alike(jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(b), len(a) + len(b), 80)
            assert passed or not alike
            parted += not passed
    assert parted >= 5


def test_documents_that_share_many_prefixes_meet_once(spark):
    groups = {1: [1, 2], 2: [1, 2], 3: [1, 2, 3], 4: [2, 3], 5: [4], 6: [5], 7: [1, 2], 8: [2, 3, 1], 9: [3, 4]}
    rare = spark.createDataFrame([(d, p) for p, ds in groups.items() for d in ds], "doc_id long, prefix long")
    assert sorted(map(tuple, jaccard_join.different_groups(rare).collect())) == [
        (1, 1), (1, 3), (2, 1), (2, 3), (2, 4), (3, 3), (3, 4), (3, 9), (4, 9)]


def test_only_likely_rows_go_on_to_a_join(spark):
    table = spark.range(2000).select((F.col("id") * 2 ** 33).alias("doc_id"), F.lit("text").alias("text"))
    wanted = spark.createDataFrame([(0,), (7 * 2 ** 33,), (None,)], "node long")
    likely = {r["doc_id"] for r in likely_among(table, "doc_id", wanted, "node").collect()}
    assert {0, 7 * 2 ** 33} <= likely and len(likely) < 20


def test_passing_tables_leave_no_shuffle_files(spark):
    folders = (os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")).split(",")
    files = lambda: {f for d in folders for f in Path(d).glob("**/blockmgr-*/*/shuffle_*")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    with passing_tables(spark) as store:
        assert store(spark.range(1000).groupBy(F.col("id") % 10).count(), "counts").count() == 10
        for _ in range(50):  # Spark removes them in the background
            if not (left := files() - before):
                break
            time.sleep(0.1)
        assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_one_document_of_each_group_stays_and_other_texts_do_not_move(spark):
    texts = [" ".join(words(i % 30, 50)) for i in range(40)] + [None, None, ""]
    table = spark.createDataFrame([(i % 7, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    kept = drop_near_duplicates(spark, table, "")
    assert Counter(r["text"] for r in kept.collect()) == Counter([*texts[:30], None, None, ""])
    assert "Union" in kept._jdf.queryExecution().executedPlan().toString()
