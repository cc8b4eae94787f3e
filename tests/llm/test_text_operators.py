"""Text operators against brute force and exact round trips, on small rows made up for these tests."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from wareplan.llm import byte_bpe, fingerprints, jaccard_join, pii, substring_dedup, token_counts, toxicity, url_filter
from wareplan.llm.chunks import PRE_TOKEN
from wareplan.llm.components import connected_components
from wareplan.llm.packing import best_fit_moves, pack_documents
from wareplan.llm.vector_search import search

SCHEMA = "doc_id long, text string, source string"


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices([a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"], k=n)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long, shared = words(1, 1500), " ".join(words(2, 60))
    near = list(long)
    near[700] = "changed"
    return {1: " ".join(long), 2: " ".join(near), 3: None, 4: "", 5: "One", 6: "one", 7: " \t\n", 8: "ünï cödé\x00 \x1f  x",
            9: " ".join(words(3, 80)) + " " + shared, 10: shared + " " + " ".join(words(4, 90)), 11: "ab" * 400,
            12: " ".join(long), 13: "a b", 14: "x" * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_tiktoken_and_round_trips(docs, texts, vocabulary):
    path = os.path.join(vocabulary, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(f.read()))}
    encoding = tiktoken.Encoding("test", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.round_trip(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        ids = encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    assert {r["doc_id"]: bytes(r["data"]).decode() for r in back} == {i: t or "" for i, t in texts.items()}


def test_packing_places_every_token_once(docs, texts, vocabulary):
    rows = pack_documents(docs, os.path.join(vocabulary, "byte_bpe_50k.json"), capacity=64).collect()
    sequences, lengths = {}, Counter()
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        lengths[r["doc_id"]] += r["length"]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert set(lengths) == set(texts) and lengths[3] == lengths[4] == 1
    assert next(r["ids_crc32"] for r in rows if r["doc_id"] == 3) == zlib.crc32(bytes(4))
    assert len(sequences) <= sum(lengths.values()) // 64 + 2


def test_packed_pieces_hold_the_tokenizers_ids(spark, texts, vocabulary):
    path = os.path.join(vocabulary, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(2 ** 60 + i, t) for i, t in texts.items()] + [(None, "one"), (2 ** 60 + 1, "<|endoftext|>")]
    expected = Counter()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)] if len(ids) > 64 else [0, len(ids)]
        expected.update((i, n, a, zlib.crc32(np.array(ids[a:z], "<u4").tobytes())) for n, (a, z) in enumerate(zip(cuts, cuts[1:])))
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, capacity=64)
    assert Counter(map(tuple, got.select("doc_id", "piece", "start", "ids_crc32").collect())) == expected


def test_best_fit_moves_fill_gaps_first():
    moves = best_fit_moves({7: 2, 3: 5, 1: 1}, 10)
    placed = Counter()
    for length, first, last, sequence, each, offset in moves:
        for rank in range(last - first + 1):
            placed[sequence + rank // each] += length
    assert sum(placed.values()) == 30 and len(placed) == 3 and max(placed.values()) == 10
    assert best_fit_moves({}, 10) == []


def test_empty_tables_give_no_rows(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (byte_bpe.round_trip(none, os.path.join(vocabulary, "byte_bpe_50k.tiktoken")),
                   pack_documents(none, os.path.join(vocabulary, "byte_bpe_50k.json")),
                   fingerprints.fingerprint_edits(none), jaccard_join.similar_components(none),
                   substring_dedup.remove_repeats(none), pii.replace_personal_data(none, "k"),
                   toxicity.score_toxicity(none, labels)):
        assert result.count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("b.com", "/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://w.A.org/xy?q", "https://a.org/", "http://aa.org/x", "b.com/", "http://b.com", "ftp://b.com/#/",
            None, "", "x://y://z/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("clash"))
    expected = [("a.org/x", "block"), ("org/", "allow"), ("org/", "allow"), (None, "allow"), (None, "allow"),
                ("b.com/", "block"), (None, "allow"), (None, "allow"), (None, "allow")]
    for most in (100, 1):  # by filters, and by a join
        got = url_filter.judge_urls(pages, rules, max_entries=most).orderBy("page_id").collect()
        assert [(r["rule"], r["verdict"]) for r in got] == expected
    assert (got[0]["host"], got[0]["path"]) == ("w.a.org", "/xy")


def test_fingerprints_estimate_common_shingles(docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs, rows_per_range=3).collect()}
    assert rows[1]["fingerprint"] == rows[12]["fingerprint"] != rows[2]["fingerprint"]
    order = sorted(texts, reverse=True)
    for i, k in enumerate(order):
        text, other = texts[k] or "", texts[order[(i + 1) % len(order)]] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert abs(rows[2]["near_edited"] - 2 / 3) < 0.1  # its last third became a copy of its first


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower() if text and text.isascii() else text or "")
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    alike = lambda a, b: a and b and 100 * len(a & b) >= 90 * len(a | b)
    expected = {i: min(j for j in texts if i == j or alike(sets[i], sets[j])) for i in texts}
    for block in (10 ** 6, 500):  # families whole, and cut into blocks
        got = jaccard_join.similar_components(docs, 3, 90, block_shingles=block).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
            i: (len(sets[i]), expected[i]) for i in texts}


def test_short_sets_share_the_required_prefixes():
    small = np.arange(1, 5, dtype="u8")  # all in the first of four parts
    large = np.append(small, np.uint64(2 ** 62 + 5))
    (a, least_a), (b, least_b) = (jaccard_join.prefix_keys(s, 80) for s in (small, large))
    assert len(np.intersect1d(a, b)) >= max(least_a, least_b)


def test_near_duplicates_are_dropped_by_row(spark):
    one, other, third = (" ".join(words(seed, 40)) for seed in (1, 2, 3))
    rows = [(1, one, "x"), (2, one + " end", "x"), (2, other, "x"), (None, third, "x"), (None, third, "x"), (3, None, "x")]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert len(got) == 4
    assert {(r["text"] or "").removesuffix(" end") for r in got} == {one, other, third, ""}


def test_repeated_passages_match_brute_force(docs, texts):
    size, seen = 200, Counter()
    data = {i: (t or "").encode() for i, t in texts.items()}
    for d in data.values():
        seen.update(d[i:i + size] for i in range(len(d) - size + 1))
    for rows in (10_000, 4):  # in shards, and merged across them
        for r in substring_dedup.remove_repeats(docs, size, keep_text=True, shard_rows=rows).collect():
            d = data[r["doc_id"]]
            gone = {j for i in range(len(d) - size + 1) if seen[d[i:i + size]] > 1 for j in range(i, i + size)}
            left = bytes(b for i, b in enumerate(d) if i not in gone)
            assert (r["n_removed"], r["kept_sha256"]) == (len(gone), hashlib.sha256(left).hexdigest())
            assert r["source"] == "s"


def test_passages_in_circles_take_few_rows(spark):
    size, texts = 200, {i: " ".join(words(i, 60)) + " round and" * (100 + i) for i in range(6)}
    table = spark.createDataFrame([(bytes([i]), t) for i, t in texts.items()], "text_key binary, text string")
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    for rows in (10_000, 4):  # in shards, and merged across them
        found = substring_dedup.repeated_ranges(table, size, rows).collect()
        assert len(found) <= 5 * len(texts)  # not one for each round
        starts = {(r["text_key"][0], i) for r in found for i in range(r["first"], r["last"] + 1)}
        assert starts == {(k, i) for k, t in texts.items() for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1}


def test_columns_named_like_our_own_stay(spark):
    text = " ".join(words(4, 100))
    names = ["text_key", "ranges", "first_starts", "last_starts", "row"]
    rows = [(i, text, *range(i, i + 5)) for i in (1, 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    got = substring_dedup.remove_repeats(table, keep_text=True)
    assert got.columns[:7] == table.columns
    assert sorted(r[2:7] for r in got.collect()) == [r[2:] for r in rows]
    kept = drop_near_duplicates(spark, table, "")
    assert [tuple(r) for r in kept.collect()] in ([rows[0]], [rows[1]])


def test_token_files_across_blocks(spark, tmp_path):
    files = {"a": [5, 6, 9, 9, 1, 2, 3, 4, 5, 9], "b": [1] * 7, "c": [], "d": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u4").tobytes())
    for block in (1, 3, 100):
        rows = token_counts.count_tokens(token_counts.token_files(spark, str(tmp_path)), 9, block_ids=block).collect()
        got = {(r["path"][-1], r["document"]): r["n_tokens"] for r in rows}
        assert got == {("a", 0): 2, ("a", 1): 0, ("a", 2): 5, ("b", 0): 7, ("d", 0): 0}


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(120, 12)))]
    rows += [(200, rows[7][1]), (201, None), (202, [float("nan")] * 12), (203, [1.0, None]), (204, []), (None, rows[1][1])]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=5,
                 query_block=7, row_block=40).collect()
    whole = {i: np.floor(256 * np.array(v, "f4").astype("f8")) for i, v in rows[:121]}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_toxicity_sees_through_disguises(spark):
    # Made-up texts; "grumble" stands for an insult.
    rows = [(i, " ".join(words(i, 30) + ["grumble"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(120)]
    rows += [(1000 + i, " ".join(words(900 + i, 30)) + x, None) for i, x in enumerate([" gr0mble grumbl3", " g r u m b l e", ""])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table.drop("toxic"), table).collect()}
    assert [got[1000], got[1001], got[1002]] == [1, 1, 0]
    assert sum(got[i] == label for i, _, label in rows[:120]) >= 118


def test_spaced_and_stretched_insults_are_read():
    # Made-up text; "moron" stands for any insult.
    sentence = "the people who live near this river say that you are a moron and they will never change their mind about it"
    known = Counter({word: 50 for word in sentence.split()})
    read = toxicity.Words(toxicity.CharacterModel(toxicity.threes(known)), lambda word: word)
    assert "moron" in read.of("you are a m o r o n")
    assert "moron" in read.of(" ".join(sentence.replace(" ", "")))
    assert "moron" in read.of("m" + "o" * 40 + "ron")
    assert "moron" in read.of("m o r o n")
    assert {"moron", "river"} <= read.of("they,m0r0n;r1v3r/near")
    assert "moron" in read.of(",".join(["m0r0n"] * 3 + ["p30ple"] * 9))
    assert "moron" in read.of("th3peoplewhol1venearth1sriversaythaty0uaream0r0nandtheyw1llneverchange")


def test_letter_counts_are_of_small_alphabets():
    counts = toxicity.threes(Counter({"漢字漢字": 3, "한국어": 2, "été": 1, "мир": 1}))
    assert set(counts) == {"^^é", "^ét", "été", "té^", "^^м", "^ми", "мир", "ир^"}


def test_letters_of_many_different_words_take_little_memory():
    def texts():
        numbers = (np.base_repr(n, 26) for n in range(300_000))
        letters = str.maketrans("0123456789", "qrstuvwxyz")
        return (" ".join(n.translate(letters) for n in itertools.islice(numbers, 1000)) for _ in range(300))

    tracemalloc.start()
    got = toxicity.letters_of(texts())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000
    assert got == toxicity.threes(Counter(word for text in texts() for word in text.lower().split()))


def test_personal_data_is_replaced_alike_everywhere(spark):
    # Made-up personal data.
    text = ("Mail jo.ann@mail.example or +1 (555) 555-0100, card 4111 1111 1111 1111, host 10.20.30.40, "
            "password=0123456789abcdef; Mrs Anna Blom, г-н")
    rows = [(1, text, "x"), (2, "again jo.ann@mail.example", "y"), (3, None, "z"), (4, "nothing 12 here", "z"), (1, text, "x")]
    got = pii.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()
    assert sorted(r["doc_id"] for r in got) == [1, 1, 2, 3, 4]
    first, again = (next(r for r in got if r["doc_id"] == i) for i in (1, 2))
    assert first["n_replaced"] == 6
    for secret in ("jo.ann", "555-0100", "4111 1111 1111 1111", "10.20.30.40", "0123456789abcdef", "Anna", "Blom"):
        assert secret not in first["text"]
    assert re.search(r"Mrs \w+ \w+", first["text"])
    address = re.search(r"\S+@mail\.example", first["text"]).group()
    assert again["text"] == f"again {address}"
    card = [int(c) for c in re.search(r"card ([\d ]+),", first["text"]).group(1) if c != " "][::-1]
    assert (sum(card[::2]) + sum(d * 2 - 9 * (d > 4) for d in card[1::2])) % 10 == 0


def replaced(spark, *texts: str) -> list[str]:
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = pii.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()
    return [r["text"] for r in sorted(got, key=lambda r: r["doc_id"])]


def test_surrogates_depend_on_a_secret_key(spark):
    # A made-up address.
    docs = spark.createDataFrame([(1, "mail jo.ann@mail.example", "x")], SCHEMA)
    texts = [pii.replace_personal_data(docs, key).first()["text"] for key in ("one", "one", "two")]
    assert texts[0] == texts[1] != texts[2]
    with pytest.raises(ValueError):
        pii.replace_personal_data(docs, "")


def test_forms_without_free_surrogates_grow(spark):
    # Made-up secrets and addresses.
    addresses = [f"{c}@mail.example" for c in "abcdefghijklmnopqrstuvwxyz"] + ["李雷@mail.example"]
    masked, *got = replaced(spark, "password=********", *addresses)
    assert masked.startswith("password=") and masked != "password=********"
    assert len(set(got)) == 27 and not set(got) & set(addresses)
    assert all(re.fullmatch(r"[a-z]+\d*@mail\.example", address) for address in got)


def test_secrets_after_capital_keywords_are_replaced(spark):
    # Made-up secrets.
    token, password = replaced(spark, 'SET TOKEN = "9233A8B0C1D2E3F4" NOW', "Password=correcthorse")
    assert re.fullmatch(r'SET TOKEN = "[0-9A-F]{16}" NOW', token) and "9233A8B0C1D2E3F4" not in token
    assert re.fullmatch(r"Password=[a-z]{12}", password) and "correcthorse" not in password


def test_only_numbers_with_a_valid_check_digit_are_cards(spark):
    # Made-up numbers.
    order = "order 4111111111111112 shipped"
    kept, beside, phone = replaced(spark, order, "2024 4111 1111 1111 1111 123", "555-01-0100 2024")
    assert kept == order
    assert re.fullmatch(r"2024 4\d{3} \d{4} \d{4} \d{4} 123", beside) and "4111 1111" not in beside
    assert re.fullmatch(r"\d{3}-\d{2}-\d{4} 2024", phone) and "555-01-0100" not in phone


def test_mentions_of_one_person_or_number_stay_one(spark):
    # Made-up people and numbers.
    story, short, numbers, case = replaced(
        spark, "Mr Smith and Mr. Smith met Mr John Smith. Later John Smith left; SMITH's car, Smithson.", "Dear Mr. Smith",
        "4111 1111 1111 1111 or 4111111111111111, (555) 555-0100 or 555-555-0100", "Jo@mail.example jo@mail.example")
    first, last = re.search(r"Mr ([\w-]+) (\w+)\. Later", story).groups()
    assert first != "John" and last != "Smith"
    assert story == (f"Mr {last} and Mr. {last} met Mr {first} {last}. Later {first} {last} left; {last.upper()}'s car, Smithson.")
    assert short == f"Dear Mr. {last}"
    a, b, c, d = re.fullmatch(r"([\d ]{19}) or (\d{16}), (\(\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})", numbers).groups()
    assert a.replace(" ", "") == b != "4111111111111111"
    assert re.sub(r"\D", "", c) == re.sub(r"\D", "", d) != "5555550100"
    assert len(set(case.split())) == 1 and "jo@" not in case.lower()


def test_untitled_mentions_get_first_names_too(spark):
    # Made-up people.
    got, = replaced(spark, "Mrs Blom came. Then Blom and Anna Blom spoke.")
    assert re.fullmatch(r"Mrs (\w+) came\. Then \1 and [\w-]+ \1 spoke\.", got) and "Anna" not in got and "Blom" not in got


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(50, i) for i in range(51, 60)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 50 for i in range(50, 60)}
