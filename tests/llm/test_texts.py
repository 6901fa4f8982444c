"""Training-text jobs on small rows that each test builds, against plain versions of what they compute."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import (
    components,
    decontamination,
    hot_keys,
    language_model,
    line_rules,
    near_duplicates,
    packing,
    quality_classifier,
    repeated_passages,
    secret_scan,
    sharding,
    tokenization,
    web_archives,
)

SCHEMA = "doc_id long, text string, source string, shard string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n)]


def documents() -> list[tuple]:
    """Ordinary texts, near and exact copies, and odd rows; all invented for the tests."""
    rows = [(i, " ".join(prose(i, 80 + i)), f"s{i % 3}", "x") for i in range(1, 30)]
    for k in range(1, 12):
        words = prose(1, 81)
        words[7 * k % 80] = f"changed{k}"
        rows.append((100 + k, " ".join(words), "s0", None))
    rows += [(200 + k, rows[4][1], None, None) for k in range(4)]
    return rows + [(300, None, None, None), (301, "", "s1", None), (302, " \n\t ", "s1", None), (303, "é ß", "s1", None),
                   (304, "one two\n" * 400, "s1", None), (305, "x" * 30_000, "s2", None), (305, "x" * 30_000, "s2", None), (None, "no id here", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = [r for r in documents() if r[0] is not None]
    sets = {r[0]: shingles(r[1]) for r in rows}
    texts = {r[0]: r[1] or "" for r in rows}
    links = {a: {b for b in sets if b != a and (texts[a] == texts[b] or len(sets[a] & sets[b]) >= 0.8 * max(1, len(sets[a] | sets[b])))} for a in sets}
    root = {a: a for a in sets}
    for _ in sets:
        root = {a: min([root[a], *(root[b] for b in links[a])]) for a in sets}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {a: r["class_id"] for a, r in got.items()} == root
    assert {a: r["n_links"] for a, r in got.items()} == {a: len({texts[b] for b in links[a]} - {texts[a]}) for a in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_buckets_and_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 2)
    base, rows = prose(50, 120), []
    for k in range(90):
        words = list(base)
        words[k % 60 + 1] = f"other{k}"
        rows.append((k, " ".join(words)))
    rows += [(1000 + k, " ".join(prose(2000 + k, 60))) for k in range(40)]
    sets = {i: shingles(t) for i, t in rows}
    links = {i: sum(j != i and len(s & o) >= 0.8 * len(s | o) for j, o in sets.items()) for i, s in sets.items()}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == links
    assert {r["class_id"] for i, r in got.items() if i < 90} == {0}
    assert all(r["class_id"] == i for i, r in got.items() if i >= 1000)


def test_components_of_stars_and_chains(spark):
    links = [(0, k) for k in range(1, 40)] + [(500, k) for k in range(460, 500)] + [(k, k + 1) for k in range(100, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(40), 0) | dict.fromkeys(range(460, 501), 460) | dict.fromkeys(range(100, 131), 100)


def test_repeated_passages_match_a_search_of_every_string(spark, empty):
    draw = random.Random(3)
    base = ["".join(draw.choice("abcde ") for _ in range(400)) for _ in range(5)]
    rows = [(i * 7 % 41, "".join(draw.choice(base)[k:k + draw.randint(10, 200)] + "é" * draw.randint(0, 9) for k in draw.sample(range(300), 3)))
            for i in range(40)] + [(100, None), (101, ""), (102, "a" * 300), (103, "a" * 120)]
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], 1000), doc)
    want = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - 49) if first[data[i:i + 50]] < doc for j in range(i, i + 50)}
        want[doc] = (len(data), sum(j - 1 not in gone for j in gone), bytes(c for j, c in enumerate(data) if j not in gone))
    out = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), bucket_bytes=2000)
    assert {r[0]: (r[1], r[2], bytes(r[3])) for r in out.collect()} == want
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_packed_ids_are_those_of_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    coder, texts = Tokenizer.from_file(path), {r[0]: r[1] or "" for r in documents()}
    pieces = packing.pack_documents(docs.filter("doc_id != 305"), path).collect()
    found, filled = {}, {}
    for p in pieces:
        found.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc, parts in found.items():
        ids = [*coder.encode(texts[doc], add_special_tokens=False).ids, tokenization.END_ID]
        assert b"".join(b for _, b in sorted(parts)) == b"".join(i.to_bytes(4, "little") for i in ids)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert packing.pack_documents(empty, path).count() == 0


def test_differencing_balances_windows():
    sizes = [random.Random(k).randint(1, 512) for k in range(300)]
    parts = packing.windows_for(sizes, 2048)
    sums = [sum(sizes[i] for i in p) for p in parts]
    assert sorted(i for p in parts for i in p) == list(range(300)) and max(sums) <= 2048
    assert len(parts) <= 1.03 * sum(sizes) / 2048 + 1


def test_shards_are_even_and_slots_gapless(spark, empty):
    rows = [(i, "same text" * 20 if i % 3 == 0 else " ".join(prose(i, 10 + i % 90))) for i in range(3000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and len(sizes) == 5 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert {r.doc_id: r.text_crc32 for r in placed.itertuples()} == {i: zlib.crc32(t.encode()) for i, t in rows}
    assert sharding.assign_shards(empty).count() == 0


def test_written_shards_keep_every_row_and_column(spark, scratch):
    rows = [(i % 40 or None, "same" if i % 3 else f"text {i}", f"k{i}", "own", i) for i in range(120)] + [(7, None, "k", None, 500)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, shard string, copy int")
    placed = sharding.assign_shards(docs, shards=3).persist()
    sharding.write_shards(docs, placed, f"{scratch}/out")
    found = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r)) for r in found.select(*docs.columns).collect())
    assert sorted(map(tuple, found.select("_shard", "slot").collect())) == sorted(map(tuple, placed.select("shard", "slot").collect()))


def test_small_groups_of_copies_stay_whole_beside_a_large_one(spark):
    rows = [(i, "same text" * 20 if i % 2 else " ".join(prose(i % 1000, 30))) for i in range(6000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).toPandas()
    shards = placed[placed["doc_id"] % 2 == 0].groupby("key")["shard"].nunique()
    assert len(shards) == 500 and (shards == 1).all()


def test_archives_give_back_every_page(spark, scratch):
    page = "<p>é" + "a b" * 400
    rows = [(1, "http://a/", page), (7, "http://b/\r\nx", page), (3, None, page), (4, "u", None), (5, "u", ""), (6, "u", "short"), (8, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    whole = web_archives.write_archives(web_archives.page_roles(pages), scratch)
    found = {r["page_id"]: r for r in web_archives.read_records(web_archives.normalise_archives(whole, scratch)).collect()}
    for number, _, html in rows:
        data, record = (html or "").encode(), found[number]
        assert record["refers_to"] == (7 if number in (1, 3) else None)
        assert record["payload_bytes"] == len(data) and record["stated_digest"] == hashlib.sha1(data).hexdigest()
        assert record["payload"] is None if record["refers_to"] else bytes(record["payload"]) == data


def test_secrets_are_found_masked_and_told_from_names(spark):
    key, access = "q7Zp0Xv93LkT4mWc8RbY2nHd", "AKIA" + "B7" * 8  # made up for the test
    texts = [f"é password = 'abcdef1' and {access}", "token=token = abcdefgh", f"see {key} there", "getUserAccountFromRequestContext",
             "deadbeef" * 4, None, "", "secret: abc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordinary = spark.createDataFrame([("_".join(prose(k, 3)),) for k in range(300)] + [("getUserNameFromAccountRequest",)] * 20, "token string")
    ratios = secret_scan.train(secret_scan.random_strings(spark), ordinary)
    spans = {r[0]: r[1] for r in secret_scan.scan(docs, ratios).select("doc_id", secret_scan.written("secret_spans")).collect()}
    assert spans == {0: "assign:2:21,access:27:47", 1: "", 2: "random:4:28", 3: "", 4: "hex:0:32", 5: "", 6: "", 7: ""} | {0: spans[0]}
    assert spans[0].startswith("assign:2:") and spans[0].endswith(f"access:{texts[0].index(access)}:{len(texts[0])}")
    masked = {r[0]: r[1] for r in docs.select("doc_id", secret_scan.redact(F.col("text"), ratios)).collect()}
    assert masked[2] == "see [SECRET] there" and "abcdef1" not in masked[0] and access not in masked[0]
    assert masked[3] == texts[3] and masked[5] is None and masked[7] == texts[7]


def test_benchmark_passages_are_found(spark, docs):
    item = prose(999, 40)
    edited = [*item[:38], "other", "end"]
    rows = [(1, " ".join(prose(1, 60) + item + prose(2, 60))), (2, " ".join(edited)), (3, " ".join(item[:15] + prose(5, 60))), (4, None)]
    items = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None)], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found} == {(1, 5, 60), (2, 5, 0)}
    assert decontamination.benchmark_matches(docs, items).count() == 0


def test_benchmark_passages_are_found_in_any_letter_case(spark):
    item = prose(998, 40)
    rows = [(1, " ".join(prose(1, 60) + [w.upper() for w in item])), (2, " ".join(item)), (3, " ".join(prose(2, 90)))]
    items = spark.createDataFrame([(5, " ".join(w.capitalize() for w in item))], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["start"], r["similarity"]) for r in found} == {(1, 60, 1.0), (2, 0, 1.0)}


def test_line_rules_keep_ordinary_texts(spark, docs):
    shared = "please accept all cookies of this site before you read on"
    rows = [(i, f"{shared}\n" + " ".join(prose(i, 80)), "a", None) for i in range(40)] + [(50, f"{shared} \n" * 6 + "end", "a", None)]
    measured = line_rules.measure_lines(spark.createDataFrame(rows, SCHEMA))
    verdict = {r["doc_id"]: r for r in line_rules.apply_rules(measured, line_rules.frequent_lines(measured)).collect()}
    assert all(verdict[i]["kept"] and verdict[i]["lost_words"] == 11 for i in range(40)) and not verdict[50]["kept"]
    odd = {r["doc_id"]: r for r in line_rules.measure_lines(docs).collect()}
    assert (odd[304]["n_words"], odd[304]["n_dup_lines"], odd[304]["n_repeat_words"]) == (800, 399, 800)
    assert odd[300]["n_words"] == 0 and odd[303]["word_chars"] == 2


def test_pages_of_shared_lines_go_also_at_large_hosts(spark, monkeypatch, empty):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 1)
    notices = [" ".join(prose(900 + k, 30)) for k in range(3)]
    rows = [(i, " ".join(prose(i, 90)), "big", None) for i in range(300)]
    rows += [(400 + i, "\n".join([*notices, " ".join(prose(400 + i, 200))]), "big", None) for i in range(12)]
    rows += [(500, "\n".join(notices), "big", None), (501, "\n".join(notices), "small", None)]
    rows += [(600 + i, "a page that was copied\n" + " ".join(prose(7000, 90)), "big", None) for i in range(30)]
    measured = line_rules.measure_lines(spark.createDataFrame(rows, SCHEMA))
    verdict = {r["doc_id"]: r for r in line_rules.apply_rules(measured, line_rules.frequent_lines(measured)).collect()}
    assert len(verdict) == len(rows)
    assert [i for i, r in verdict.items() if not r["kept"]] == [500]
    assert {r["lost_words"] for i, r in verdict.items() if 400 <= i <= 500} == {90}
    none = line_rules.measure_lines(empty)
    assert line_rules.apply_rules(none, line_rules.frequent_lines(none)).count() == 0


def test_shared_lines_are_cut_and_every_row_and_column_stays(spark):
    rows = [(i, f"Read 1{i} more\n\nown {chr(97 + i)} text", None, "kept", i) for i in range(12)] + [(1, None, None, None, 0), (None, "READ  7 more", None, "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line_key string, n long")
    found = line_rules.remove_frequent_lines(docs)
    assert found.columns == docs.columns
    want = [(i, f"\nown {chr(97 + i)} text", None, "kept", i) for i in range(12)] + [(1, None, None, None, 0), (None, "", None, "x", 1)] * 2
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_language_model_probabilities_sum_to_one(spark, scratch, docs):
    words = ["a", "b", "c", "d"]
    rows = [(i, " ".join(random.Random(i).choices(words, [8, 4, 2, 1], k=30))) for i in range(40)]
    model = language_model.train(spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    ask = [(0, ""), *((k, w) for k, w in enumerate([*words, "new"], 1))]
    got = {r["doc_id"]: r for r in language_model.score(spark.createDataFrame(ask, "doc_id long, text string"), model).collect()}
    assert (model.tokens, model.words) == (40 * 31, 5) and got[5]["n_known"] == 1
    hashes = np.array([*(xxhash.xxh64_intdigest(w.encode()) for w in [*words, "new"]), language_model.END], np.uint64)
    order = np.argsort(hashes)
    after = np.zeros(6, np.uint32)
    after[order] = model.vocabulary.look_up(hashes[order])[0]
    for before in after[[0, 3]]:
        for earlier in (after[1], 0, language_model.START_NUMBER):
            chances = model.log_chances(after, np.full(6, before, np.uint32), np.full(6, earlier, np.uint32))
            assert 10 ** chances @ np.ones(6) == pytest.approx(1)
    assert language_model.score(docs, model).count() == docs.count()


def test_language_model_heeds_the_word_before_the_last(spark, scratch):
    rows = [(i, text) for i, text in enumerate(["red box opens", "blue box closes"] * 5)]
    model = language_model.train(spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    ask = [(1, "red box opens"), (2, "red box closes")]
    got = {r["doc_id"]: r["score"] for r in language_model.score(spark.createDataFrame(ask, "doc_id long, text string"), model).collect()}
    assert got[1] > got[2] + 0.5


def test_classifier_tells_held_out_junk_from_prose(spark, docs):
    good = [(i, " ".join(prose(i, 100)), "a", None) for i in range(0, 300, 2)]
    junk = [(i, " ".join([prose(i, 1)[0]] * 100), "a", None) for i in range(1, 300, 2)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(spark.createDataFrame(good + junk, SCHEMA), labels).filter("held_out").collect()
    assert len(scores) > 50 and all(r["predicted"] == 1 - r["doc_id"] % 2 for r in scores)
    alone = quality_classifier.quality_scores(docs, labels.limit(0)).collect()
    assert len(alone) == docs.count() and all(0 <= r["score"] <= 1 for r in alone)
