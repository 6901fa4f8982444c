"""Token files, fill-in-the-middle texts and whitened embeddings, against plain versions; all rows are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from tidemark.llm import eigenpairs, fill_in_middle, packing, record_files, tokenization, whitening

TEXTS = {3: "Plain words, don't stop!", 1: None, 7: "", 2: "é ß 漢字 (naïve) İ*** a<|endoftext|>b", 9: "long text " * 30_000,
         5: "<P>marked", 6: "a < b <S", 8: "x", 12: " \n\t ", 11: "ends with <"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A landed ``documents`` table with odd rows and columns whose names the jobs use themselves."""
    base = str(tmp_path_factory.mktemp("landed"))
    rows = [(i, t, "source", "n", 1) for i, t in TEXTS.items()] + [(100 + i, " ".join(random.Random(i).choices("aé b.cD", k=i)), None, None, None) for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, form string, start int").repartition(4).write.parquet(f"{base}/documents.parquet")
    return base


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def token_bytes(text: str) -> bytes:
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(packing.tokenizer_path()).encode(text, add_special_tokens=False).ids
    return np.array([*ids, tokenization.END_ID], "<u4").tobytes()


def test_words_encode_as_in_whole_texts(texts):
    with open(packing.tokenizer_path(), encoding="utf-8") as f:
        encode = tokenization.Encoder(f.read())
    odd = ["it's***", "(it's)", "'s'S", "A<|ENDOFTEXT|>B", "***́a", "क़**", "x²**", "“abc”.", "a b", "***'s", "ﬁ*", "5%*5"]
    for text in [*texts.values(), *odd]:
        assert encode([text.encode()])[0] == token_bytes(text), text[:50]


def test_token_files_give_back_every_document(spark, folder, texts, scratch):
    got = record_files.token_records_job(spark, folder, store=scratch).collect()
    want, start = {}, 0
    for doc in sorted(texts):
        data = token_bytes(texts[doc])
        want[doc] = (start, len(data) // 4, zlib.crc32(data))
        start += len(data) // 4
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_shuffled_reads_return_each_record_once(spark, folder, texts, scratch):
    files = record_files.write_records(spark.read.parquet(f"{folder}/documents.parquet"), packing.tokenizer_path(), scratch)
    one, two = (record_files.read_shuffled(files, seed).collect() for seed in (1, 2))
    assert [r["doc_id"] for r in one] != [r["doc_id"] for r in two]
    assert [r["turn"] for r in one] == sorted(r["turn"] for r in one)
    assert {r["doc_id"]: bytes(r["ids"]) for r in one} == {doc: token_bytes(t) for doc, t in texts.items()}


def test_repeated_and_missing_ids_keep_all_rows(spark, scratch):
    docs = spark.createDataFrame([(None, "a")] * 30 + [(4, "b")] * 3 + [(4, "c")], "doc_id long, text string").repartition(3)
    files = record_files.write_records(docs, packing.tokenizer_path(), scratch)
    rows = record_files.read_records(files).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None] * 30 + [4] * 4 and [r["start"] for r in rows] == list(range(0, 68, 2))
    none = record_files.write_records(docs.limit(0), packing.tokenizer_path(), scratch)
    assert record_files.read_records(none).count() == 0


def test_record_frames_carry_castagnoli_checksums():
    def bitwise(data):
        state = 0xFFFFFFFF
        for byte in data:
            state ^= byte
            for _ in range(8):
                state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
        return state ^ 0xFFFFFFFF

    assert bitwise(b"123456789") == 0xE3069283
    parts = [random.Random(n).randbytes(n) for n in (4, 9, 255, 256, 257, 1000)]
    masked = [(((c >> 15) | (c << 17)) + 0xA282EAD8) % 2**32 for c in map(bitwise, parts)]
    assert record_files.masked_checksums(parts).tolist() == masked
    records = record_files.framed(parts)
    assert [bytes(p) for p in record_files.unframed([memoryview(r) for r in records])] == parts
    broken = bytearray(records[3])
    broken[40] ^= 1
    with pytest.raises(ValueError):
        record_files.unframed([memoryview(bytes(broken))])


def middle_last(doc: int, text: str) -> tuple:
    """The rearranged text, assembled from slices of the string."""
    h = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    one, two, share, order = (int(h[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or share % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_come_last_and_texts_are_restored(spark, folder, texts):
    got = fill_in_middle.middle_last_job(spark, folder).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {doc: (*middle_last(doc, t)[:4], digest(middle_last(doc, t)[4]), digest(t)) for doc, t in texts.items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}
    docs = spark.createDataFrame([(None, "no id"), (1, "same"), (1, "same")], "doc_id long, text string")
    output = fill_in_middle.fill_in_middle(docs, rearranged=100)
    assert sorted(r["restored"] for r in fill_in_middle.restore(output, ["doc_id"]).collect()) == ["no id", "same", "same"]
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(docs.limit(0)), ["doc_id"]).count() == 0


def test_whitened_embeddings_match_a_dense_solver(spark, scratch):
    draw = np.random.default_rng(4)
    data = (draw.standard_normal((400, 20)) @ np.diag(np.linspace(3, 0.2, 20)) @ draw.standard_normal((20, 20)) + 2).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), 0) for i in range(200)]
    odd = [(2000, None, 0), (2001, [], 0), (2002, [None] * 20, 0), (2003, [float("nan")] * 20, 0), (2004, [float("inf"), *[0.0] * 19], 0)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    got = whitening.whitened_embeddings_job(spark, scratch).toPandas().sort_values(["vec_id", "component"])
    points = np.floor(64 * np.array([r[1] for r in rows], float)).astype(np.int64) + 1_000_000
    fitted = np.unique(points, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    white = (points - sums / n) @ vectors / np.sqrt(values)
    found = got["whitened"].to_numpy().reshape(len(rows), 16)
    assert np.abs(found * np.sign((found * white).sum(0)) - white).max() < 1e-7
    assert (got["deviation"].to_numpy().reshape(-1, 16) == ((n * points - sums) ** 2).sum(1)[:, None]).all()
    assert np.allclose(got["explained"][:16], values / np.trace(np.cov(fitted.T, bias=True))) and (got["n"] == n).all()
    assert got["identity_error"].max() < 1e-9 and sorted(set(got["vec_id"])) == [r[0] for r in rows]


def test_embeddings_without_spread_have_no_components(spark):
    points = whitening.on_lattice(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
    for table in (points, points.limit(0)):
        model = whitening.fit(table)
        assert len(model.values) == 0 and all(r["whitened"] == [] for r in whitening.whiten(table, model).collect())


@pytest.mark.parametrize("values", [np.linspace(0, 9, 40), np.r_[[5.0] * 30, np.linspace(0, 3, 10)], np.exp(-np.arange(40.0)), np.r_[7, 3, np.zeros(38)]])
def test_no_eigenvalue_is_missed(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = eigenpairs.leading((matrix + matrix.T) / 2, 16)
    want = np.sort(values)[::-1][:16]
    assert np.allclose(found, want[want > 1e-12 * values.sum()], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11) and np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
