"""The text operators against plain Python versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from failcast.llm import decontamination, fertility, packing, pii, ppm, quality_classifier, secret_scan, simhash, token_counts, url_filter, words
from failcast.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for these tests: an invalid card number, a valid test card number, reserved addresses, an invented token.
ODD = [
    None, "", " \n\t", "a", "word " * 3000, "x" * 50_000, "Ünï cödé ß 😀 é \x00 \x1c end",
    "mail a.b@example.com, 10.0.0.256 10.0.0.1, card 4111 1111 1111 1111 or 4111111111111112, +1 (017) 555-7713",
    'token = "abe29cfcdae4f03e1e339fcaa4c5bb6c83baff71" password: short api_key=LONGENOUGH1',
]


#: Made-up words.
WORDS = [a + b + c for a in ("ba", "ko", "ri", "su", "te") for b in ("lan", "mor", "vik", "zed") for c in ("", "a", "ish", "um", "on")]


def rows(n: int = 60, seed: int = 3) -> list[tuple]:
    """Random texts of few words, copies of them, and the odd ones; one row twice and one without an id."""
    rng = random.Random(seed)
    words = ["The", "the", "cat,", "Dog", "ran", "over", "hills", "blue.", "sky", "tree", "1.2.3.4", "a@b.c"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]
    texts += texts[:5] + [t + " more" for t in texts[:5]] + ODD
    found = [(i, t, "en", "clash", 1.5) for i, t in enumerate(texts)]
    return [*found, found[-1], (None, "without an id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), "doc_id long, text string, lang string, fingerprint string, score double")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def listed(text, kinds) -> str:
    found = sorted((m.start(), i, m.end(), k) for i, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in found).encode()).hexdigest()


def test_personal_data_spans(docs, nothing):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(x) < 256 for x in m[0].split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    got = pii.count_personal_data(docs).collect()
    assert len(got) == docs.count() and pii.count_personal_data(nothing).count() == 0
    texts = {r[0]: r[1] for r in rows()}
    assert all(r["base_sha256"] == listed(texts[r["doc_id"]], kinds) for r in got)


def test_context_and_checksums_decide_on_doubtful_numbers(spark):
    texts = ["bank account GB82 WEST 1234 5698 7654 32", "bank account GB83 WEST 1234 5698 7654 32", "phone 212-555-0134", "order 212-555-0134"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kinds = {i: [s["kind"] for s in r["spans"]] for i, r in by_id(pii.find_personal_data(df)).items()}
    assert kinds == {0: ["iban"], 1: [], 2: ["local_phone"], 3: []}
    masked = by_id(pii.mask_personal_data(df.withColumn("n_chars", F.lit(0))))
    assert masked[0]["text"] == "bank account <iban>" and masked[0]["n_chars"] == 19 and masked[3]["text"] == texts[3]


def test_account_numbers_end_where_their_country_says(spark):
    # Published examples of account numbers, which belong to nobody.
    text = "ES91 2100 0418 4502 0005 1332 BIC, DE89370400440532013000 and DE89370400440532013001"
    [row] = pii.count_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row["spans"] == "iban:0:29,iban:35:57"


@pytest.mark.parametrize("part", ["a-1-", "/", "=", "ab1/", "1 ", "7", "AB12", "a@b.", ".c", "token="])
def test_very_long_texts_of_one_pattern(spark, part):
    """A million characters that invite deep recursion or repeated scanning."""
    docs = spark.createDataFrame([(1, "a@b" + part * (1_000_000 // len(part)))], "doc_id long, text string")
    assert secret_scan.count_secrets(docs).count() == pii.count_personal_data(docs).count() == 1
    assert len(secret_scan.count_secrets(docs).collect()) == len(pii.count_personal_data(docs).collect()) == 1


def test_secret_spans(docs, nothing):
    name = "".join(f"[{c}{c.upper()}]" for c in "password") + "|" + "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("passwd", "secret", "token"))
    kinds = [
        ("assign", rf"""(?:{name}|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    texts = {r[0]: r[1] for r in rows()}
    assert all(r["base_sha256"] == listed(texts[r["doc_id"]], kinds) for r in secret_scan.count_secrets(docs).collect())
    assert secret_scan.count_secrets(nothing).count() == 0


def test_window_entropy(spark):
    values = ["", "aaaa", "abab", "aK9xQ2mZ7pL4vT8wR1bN5cY3", "a" * 30 + "bcdefghijklmnopqrstuvw", "0123456789" * 4]

    def slow(value: str) -> float:
        parts = [value[i : i + 20] for i in range(max(len(value) - 19, 1))]
        return max((-sum(n / len(p) * math.log2(n / len(p)) for n in Counter(p).values()) for p in parts if p), default=0.0)

    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.window_entropy(F.col("v")))
    assert all(abs(h - slow(v)) < 1e-9 for v, h in df.collect())


def test_random_keys_are_secrets_and_names_are_not(spark):
    texts = ["key aK9xQ2mZ7pL4vT8wR1bN5cY3 end", "see some-long-name-of-a-package-2", "id 123e4567-e89b-12d3-a456-426614174000"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [len(by_id(secret_scan.find_secrets(df))[i]["spans"]) for i in range(3)] == [1, 0, 0]


def slow_fingerprint(text) -> int:
    import xxhash

    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups_against_all_pairs(docs, nothing):
    got = simhash.group_documents(docs).collect()
    texts = {r[0]: r[1] for r in rows()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    assert len(got) == docs.count() and all(r["fingerprint"] % 2**64 == prints[r["doc_id"]] for r in got)
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    assert all(r["component_id"] == min((x for x in group[r["doc_id"]] if x is not None), default=None) for r in got)
    kept = simhash.keep_one_per_group(docs)
    assert kept.count() == len({id(g) for g in group.values()}) and kept.columns == docs.columns
    assert simhash.group_documents(nothing).count() == 0


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(5)
    near = [int(x) for x in np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (300, 2)).astype(np.uint64), axis=1)]
    df = spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in set(near)], "fingerprint long")
    few, many = (connected_components(simhash.fingerprint_links(df, crowded=c)).select("component").distinct().count() for c in (3, 2000))
    assert few == many == 1


def test_any_three_bits_avoid_some_mask():
    masks = simhash.covering_masks((1 << 64) - 1, 3)
    for _ in range(5000):
        differing = sum(1 << b for b in random.sample(range(64), 3))
        assert any(not m & differing for m in masks)


def test_differences_in_the_top_bit_count_like_others():
    def linked(*bits):
        values = np.sort(np.array([0, sum(1 << b for b in bits)], np.uint64).view(np.int64))
        return len(list(simhash.near_fingerprints(values, 3))) == 1

    assert linked(63)
    assert all(linked(63, b) for b in range(63))
    assert all(linked(63, b, c) for b in range(63) for c in range(b))
    assert not linked(60, 61, 62, 63)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_edited_benchmark_passages_are_found(spark, nothing):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [" ".join(word() for _ in range(30)) for _ in range(8)]
    filler = lambda n: " ".join(word() for _ in range(n))

    def edited(text: str) -> str:
        words = text.split()
        for at in (4, 12, 20, 27):
            words[at] = word()
        del words[8]
        return " ".join(words)

    texts = [f"{filler(50)} {items[0].upper()}, {filler(50)}", f"{filler(9)} {edited(items[1])} {filler(9)}", filler(200), items[2][:40], None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0]), (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    for block in (16_000_000, 500):
        found = decontamination.find_passages(docs, benchmark, block_bytes=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1)}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.where("false")).count() == 0


def test_many_copies_of_one_edited_passage_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    edited = " ".join(f"new{i}" if i % 4 == 3 else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(0, " ".join(words)), *((i, f"before {edited} after") for i in range(1, 40))], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == set(range(40))


def test_a_common_phrase_costs_little():
    """Passages of random words around one phrase that all of them have: few are compared with a document that has it, too."""
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choices(WORDS, k=n))
    phrase = "which of the following is right"
    passages = [(i, f"{some(15)} {phrase} {some(15)}".encode()) for i in range(3000)]
    index = decontamination.PassageIndex(passages, 3)
    assert max(map(len, index.places.values())) < 800  # every passage keeps its rarest n-grams; most others are dropped
    text = f"{some(100)} {phrase} {some(100)}".encode()
    assert list(index.matches(text, 0.5)) == []
    assert [i for i, *_ in index.matches(text + b" " + passages[7][1], 0.5)] == [7]


def test_leaks_against_alignment_of_all_pairs(spark):
    rng = random.Random(8)
    passages = [(i, " ".join(rng.choices(WORDS, k=rng.randint(12, 40)))) for i in range(25)]
    texts = []
    for i in range(120):
        around, words = rng.choices(WORDS, k=60), passages[i % 25][1].split()
        edited = [rng.choice(WORDS) if rng.random() < (i % 5) * 0.08 else w for w in words]
        texts.append((i, " ".join(around[:30] + (edited if i % 3 else []) + around[30:])))
    docs, items = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(passages, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, items).collect()}
    number = {w: i for i, w in enumerate(WORDS, 1)}
    as_numbers = lambda t: np.array([number[w] for w in t.split()])
    want = {
        (d, p) for d, text in texts for p, passage in passages
        if decontamination.align(as_numbers(passage), as_numbers(text))[0] >= 0.5 * 2 * len(passage.split())
    }
    assert got == want and len(want) > 60


def test_garbled_texts_take_more_tokens_than_their_language(spark):
    rng = random.Random(2)
    languages = {"en": "the cat sat on a mat and looked at some birds in old trees near our house".split(), "ru": "кошка сидела на окне и смотрела как птицы летят над старым домом у реки".split()}
    rows = []
    for lang, words in languages.items():
        for i in range(40):
            text = rng.choices(words, k=80)
            rows.append((len(rows), " ".join(w + rng.choice(["$#%", "&*|", "<>#"]) if i % 10 == 0 else w for w in text), lang, i % 10 > 0))
    judged = by_id(fertility.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, clean boolean")))
    assert {i: judged[i]["kept"] for i, *_ in rows} == {i: clean for i, _, _, clean in rows}


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, capacity=256).toPandas()
    texts = [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1]) for r in rows()]
    expected = Counter((d, p, bytes(struct.pack(f"<{len(part)}I", *part))) for d, ids in texts for p, part in ((i // 256, ids[i : i + 256]) for i in range(0, len(ids), 256)))
    assert Counter((None if d != d else int(d), p, bytes(t)) for d, p, t in zip(pieces["doc_id"], pieces["piece"], pieces["token_ids"])) == expected
    ordered = pieces.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (before == ordered["offset"]).all() and ordered.groupby("sequence_id")["length"].sum().max() <= 256
    assert ordered["sequence_id"].nunique() <= 1.02 * pieces["length"].sum() / 256 + 1
    assert packing.pack_documents(nothing).count() == 0


def test_packing_over_several_islands(spark):
    pieces = spark.range(20_000).select(F.col("id").alias("piece_id"), (1 + F.pmod(F.xxhash64("id"), F.lit(900))).alias("length"))
    packed = packing.pack_lengths(pieces, 1000).join(pieces, "piece_id")
    total, n, fullest = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.sum("n"), F.count("*"), F.max("n")).first()
    assert packed.count() == 20_000 and fullest <= 1000 and n <= 1.01 * total / 1000


@pytest.mark.parametrize(("n", "one_in", "capacity"), [(9_000, 1, 4096), (100_000, 3, 4096), (20_000, 1, 50_000)])
def test_packing_ends_with_many_empty_texts(spark, n, one_in, capacity):
    other = 2 + F.pmod(F.xxhash64("id"), F.lit(900))
    pieces = spark.range(n).select(F.col("id").alias("piece_id"), F.when(F.col("id") % one_in == 0, 1).otherwise(other).cast("long").alias("length"))
    packed = packing.pack_lengths(pieces, capacity).join(pieces, "piece_id")
    total, sequences, fullest = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.sum("n"), F.count("*"), F.max("n")).first()
    assert packed.count() == n and fullest <= capacity and sequences <= 1.01 * total / capacity + 1


def test_fertility_counts_and_verdicts(docs, nothing):
    texts = {r[0]: r[1] for r in rows()}
    for r in fertility.judge_documents(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words)) and not (r["base_failed"] and r["kept"])
    assert fertility.judge_documents(nothing).count() == 0


def test_token_counts_against_plain_dynamic_programming():
    scores = token_counts.piece_scores(["▁", "a", "b", "ab", "▁ab", "ba", "aba", "▁b"])

    def slow(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            options = [(best[end - 1][0] + n * min(scores.values()), best[end - 1][1] + n)]
            options += [(best[i][0] + scores[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in scores]
            best.append(max(options, key=lambda o: (o[0], -o[1])))
        return best[-1][1]

    rng, counter = random.Random(2), token_counts.PrefixCounts(scores, most_nodes=50)
    for _ in range(500):
        word = "".join(rng.choices("abé", k=rng.randint(1, 9)))
        assert counter.count(word.encode()) == slow("▁" + word)


def test_token_counts_of_documents(docs, nothing):
    got = token_counts.count_tokens(docs).collect()
    texts = {r[0]: r[1] for r in rows()}
    assert len(got) == docs.count() and all(r["n_words"] == len(WORD.findall(texts[r["doc_id"]] or "")) for r in got)
    assert all(r["n_tokens"] >= r["n_words"] for r in got) and token_counts.count_tokens(nothing).count() == 0


def test_byte_model_is_a_distribution():
    learnt, counts = np.unique(ppm.windows(ppm.byte_stream(b"abracadabra abrac".split(), 3), 3), return_counts=True)
    model = ppm.ByteModel(learnt, counts.astype(float), 3)
    for context in (b"\xff\xff\xff", b"abr", b"zzz", b"zab", b"zza"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert abs((10 ** model.log10_probabilities(every)).sum() - 1) < 1e-5


def test_text_probabilities(docs, nothing):
    got = ppm.score_documents(docs, frequent=3).collect()
    tokens = {r[0]: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), ""] for r in rows()}
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    seen = Counter(t for r in rows() if not held(r[0]) for t in tokens[r[0]])
    total = sum(seen.values())
    for r in got:
        mine = tokens[r["doc_id"]]
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in mine)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held(r["doc_id"]), len(mine), sum(t in seen for t in mine), total)
        assert abs(r["base_score"] - base) < 1e-6 * abs(base) and r["score"] < 0
    stream = lambda i: ppm.windows(ppm.byte_stream(" ".join(tokens[i][:-1]).encode().split(), ppm.ORDER), ppm.ORDER)
    learnt, counts = np.unique(np.concatenate([stream(r[0]) for r in rows() if not held(r[0])]), return_counts=True)
    whole = ppm.ByteModel(learnt, counts.astype(float), ppm.ORDER)
    for r in got:
        assert math.isclose(r["score"], whole.log10_probabilities(stream(r["doc_id"])).sum(), rel_tol=1e-5)
    in_blocks = sorted(r["score"] for r in ppm.score_documents(docs, frequent=3, block=40, chunk=500).collect())
    assert np.allclose(in_blocks, sorted(r["score"] for r in got))
    assert ppm.score_documents(nothing).count() == 0


def test_held_out_quality(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.score_documents(docs, labels)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_of_odd_rows(docs, nothing):
    none = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert {r["score"] for r in quality_classifier.score_documents(docs, none).collect()} == {0.5}
    ones = docs.select("doc_id", F.lit(1).alias("quality")).dropDuplicates()
    assert quality_classifier.keep_good(docs, ones).count() == docs.count()
    assert quality_classifier.score_documents(nothing, ones).count() == 0


@pytest.mark.parametrize(
    "link, page, want",
    [
        ("c.html", "http://h.net/a/b.html?x", "http://h.net/a/c.html"), ("?q=1", "http://h.net/a/b.html?x#y", "http://h.net/a/b.html?q=1"),
        ("../c?d", "http://h.net/a/b/d", "http://h.net/a/c?d"), ("../../../c", "http://h.net/a/b", "http://h.net/c"), ("c", "http://h.net", "http://h.net/c"),
        ("/x/./y/..", "http://h.net/a", "http://h.net/x/"), ("//o.net/x", "https://h.net", "https://o.net/x"), ("http://o.net/..", "http://h.net/a", "http://o.net/.."),
    ],
)
def test_links_are_resolved_against_their_page(spark, link, page, want):
    assert spark.range(1).select(url_filter.resolved(F.lit(link), F.lit(page))).first()[0] == want


def test_a_page_takes_the_block_of_a_relative_alias(spark):
    pages = [(1, "http://b.com/de/a.html", None), (2, "http://b.com/x/b.html", '<link rel="canonical" href="../de/a.html">'), (3, "http://b.com/x/c.html", None)]
    judged = by_id(url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).withColumnRenamed("page_id", "doc_id"))
    assert [judged[i]["verdict"] for i in (1, 2, 3)] == ["block", "block", "allow"]


def test_url_rules_and_aliases(spark):
    pages = [
        (1, "http://a.net/x", '<link rel="canonical" href="http://b.com/de/1">', "k"), (2, "HTTP://B.com/de/1?q#f", None, "k"), (3, None, None, None),
        (4, "http://www.a.net/x/", "", "k"), (5, "http://c.net/1", '<meta http-equiv="refresh" content="0; url=//a.net/x">', "k"),
        (6, "http://d.net", "", "k"), (7, "no address", "", "k"), (8, "http://x.example.org/en/12", "", "k"), (8, "http://x.example.org/en/12", "", "k"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, rule string")
    redirects = spark.createDataFrame([("http://d.net", "http://e.com/de/"), ("http://d.net", "http://e.com/fr/")], "source string, target string")
    got = url_filter.judge_pages(df, redirects).collect()
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in got}
    assert len(got) == 9 and verdicts == {
        1: (None, "block"), 2: ("com/de/", "block"), 3: (None, "allow"), 4: (None, "block"), 5: (None, "block"),
        6: (None, "allow"), 7: (None, "allow"), 8: ("example.org/en/1", "block"),
    }
    assert url_filter.judge_pages(df.where("false")).count() == 0


def test_forgotten_words_are_made_again():
    made = []
    memory = words.Memory(lambda keys: (made.append(k) or k.encode() for k in keys), limit=3)
    for keys in ({"a", "b"}, {"a", "c"}, {"a", "d"}, {"e", "f"}, {"b"}, set("abcdefgh")):
        known = memory.holding(keys)
        assert all(known[k] == k.encode() for k in keys)
    assert made.count("a") <= 2 and made.count("b") == 2
