"""Token alignment, token files and whitening against plain versions, with odd rows.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import weakref
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lavoura.llm import alignment, packing, search, token_files, whitening, worker_memory
from lavoura.llm.token_counts import TextCounter, text_counter

VOCABULARIES = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = f"{VOCABULARIES}/byte_bpe_50k.json", f"{VOCABULARIES}/piece_bpe_32k.model"
WORDS = f"{VOCABULARIES}/word_bpe_49k.json"
DOCUMENT = "doc_id long, text string, id long, start long, shard long, size string"
ODD = [None, "", " ", "\n", "  two  spaces ", "a▁b c", "tab\tand\n\nline\n", "née 漢字 🙂 don't",
       "<|endoftext|> </s> <unk> <0x41>", "nul\0byte", "no\xa0break", "same words", "same words",
       "x" * 70_000, "漢字" * 5_000, "word " * 20_000, "a\n b \nc", "trailing space ", "İ Σς ﬁ"]


def texts(n: int, seed: int = 4) -> list[str | None]:
    rng = random.Random(seed)
    return ODD + ["".join(rng.choice("  \n\tabeinorstthe.,é'0漢<") for _ in range(60))
                  for _ in range(n)]


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, None, 1, "s") for i, t in rows], DOCUMENT)


def plain_alignment(texts):
    """Both whole texts tokenised by the libraries and compared by byte offsets."""
    first = Tokenizer.from_file(BYTE_BPE)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found, count = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False)
        b = second.encode(text or "")
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        ends_a = np.cumsum([len(t) for t in a.tokens]).tolist()
        ends_b = np.cumsum([len(t) for t in b_bytes]).tolist()
        at_a = {e: k for k, e in enumerate(ends_a)}
        links, groups, i, j = [], [], 0, 0
        for k, end in enumerate(ends_b):
            if end in at_a:
                links.append((a.ids[at_a[end]], b[k]))
                groups.append(f"{','.join(map(str, a.ids[i:at_a[end] + 1]))}"
                              f"|{','.join(map(str, b[j:k + 1]))}")
                i, j = at_a[end] + 1, k + 1
        count.update(links)
        found.append((len(a.ids), len(b), links, ";".join(groups)))
    most: dict[int, int] = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    return [(0,) * 6 + ("",) if f is None else
            (f[0], f[1], len(f[2]), len(f[2]), sum(count[x] == most[x[1]] for x in f[2]),
             sum(count[x] for x in f[2]), hashlib.sha256(f[3].encode()).hexdigest())
            for f in found]


def test_alignment_equals_the_libraries_on_whole_texts(spark):
    given = texts(400)
    docs = documents(spark, list(enumerate(given))).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs, BYTE_BPE, PIECES).collect()}
    want = plain_alignment(given)
    assert len(got) == len(given)
    assert [i for i, w in enumerate(want) if got[i] != w] == []


def test_pair_counts_by_document_and_link(spark):
    docs = documents(spark, [(1, "the the cat"), (1, "the dog"), (None, "a cat"), (2, None)])
    index = alignment.align_shards(docs, BYTE_BPE, PIECES, id_column="doc_id", text_column="text")
    first = Tokenizer.from_file(BYTE_BPE)
    got = {first.id_to_token(r["a"]): (r["documents"], r["links"])
           for r in alignment.pair_counts(index).collect()}
    assert got == {"Ġthe": (2, 3), "Ġcat": (2, 2), "Ġdog": (1, 1), "Ġa": (1, 1)}
    found = alignment.align_tokens(docs, BYTE_BPE, PIECES)
    assert sorted(r["count_sum"] for r in found.where("doc_id = 1").collect()) == [4, 8]
    assert found.where("doc_id is null").first()["count_sum"] == 3
    assert alignment.align_tokens(docs.where("false"), BYTE_BPE, PIECES).collect() == []


def test_bitmaps_hold_any_set():
    rng = np.random.default_rng(1)
    for size in (1, 8, 17, 60_000):
        for n in (1, size // 20 + 1, size):
            inside = np.sort(rng.choice(size, n, replace=False))
            assert alignment.members(alignment.compressed(inside, size), size).tolist() == \
                inside.tolist()


def test_token_files_round_trip(spark, tmp_path):
    rows = [(3 * i % 1009, t) for i, t in enumerate(texts(300))] + [(5, "twice"), (5, "twice"),
                                                                  (None, "no id"), (-4, "first")]
    location = f"{tmp_path}/corpus"
    token_files.write_tokens(documents(spark, rows).repartition(6), WORDS, location)
    library = Tokenizer.from_file(WORDS)
    want = Counter((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 1],
                                "<u4").tobytes()) for i, t in rows)
    got = token_files.read_tokens(spark, location).sort("start").collect()
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in got) == want
    assert [r["doc_id"] for r in got] == [None, *sorted(i for i, _ in rows if i is not None)]
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    # A loader maps the files without Spark.
    manifest = token_files.read_manifest(location)
    flat = np.concatenate([token_files.Shard(location, s["name"], manifest["bytes"]).tokens
                           for s in manifest["shards"]])
    assert manifest["bytes"] == 2 and len(manifest["shards"]) > 0
    assert zlib.crc32(flat.astype("<u4").tobytes()) == zlib.crc32(b"".join(r["ids"] for r in got))
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(spark, rows), WORDS, location)
    token_files.write_tokens(documents(spark, []), WORDS, f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").collect() == []


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows],
                                 "vec_id long, embedding array<float>, n long, component string")


def test_whitening_equals_plain_eigenvectors(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    data[1] = data[0]
    odd = [(None, data[2].tolist()), (900, None), (901, [0.5] * 11 + [None]), (902, []),
           (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11), (905, [1.0] * 3)]
    got = whitening.whiten(vectors(spark, [*enumerate(data.tolist()), *odd]).repartition(4)).collect()
    data = np.vstack([data, data[2]])
    x = np.floor(1024 * data.astype(float)).astype(np.int64) + 100_000
    n, mean = len(x), x.mean(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    plain = (x - mean) @ axes / np.sqrt(values)
    assert len(got) == 8 * n and {r["n"] for r in got} == {n}
    sign = {r["component"]: np.sign(r["whitened"] * plain[0, r["component"] - 1])
            for r in got if r["vec_id"] == 0}
    sums = x.sum(0)
    for r in got:
        i, k = n - 1 if r["vec_id"] is None else r["vec_id"], r["component"] - 1
        assert abs(r["whitened"] * sign[k + 1] - plain[i, k]) < 1e-9
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-12
        assert r["identity_error"] < 1e-9
        assert int(r["deviation"]) == sum((n * int(v) - int(s))**2 for v, s in zip(x[i], sums))


def test_whitening_of_few_dimensions_and_rows(spark):
    flat = [(i, [i / 8, i / 4, 1.0]) for i in range(9)]  # one direction only
    got = whitening.whiten(vectors(spark, flat)).collect()
    assert {r["component"] for r in got} == {1} and len(got) == 9
    assert abs(got[0]["explained"] - 1) < 1e-12
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, None)]):
        assert whitening.whiten(vectors(spark, rows)).collect() == []


def test_small_eigenvalues_keep_their_digits():
    scale = np.diag([1.0, 1e-4, 1e-7])
    base = np.array([[2, 1, 0], [1, 3, 1], [0, 1, 4]])
    values, axes = whitening.principal_components(scale @ base @ scale)
    # Determinant 18 of the integer matrix, exactly, however small the scales are.
    assert abs(np.prod(values) / float(Fraction(18) * Fraction(1, 10**22)) - 1) < 1e-12
    assert np.abs(axes.T @ axes - np.eye(3)).max() < 1e-12


def test_workers_keep_no_long_runs_of_characters():
    rng = random.Random(6)
    runs = ["".join(rng.choice("漢字文本") for _ in range(5_000)) for _ in range(20)]
    with open(PIECES, "rb") as fh:
        counter = TextCounter(fh.read())
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert counter.counts(runs).tolist() == [len(model.encode(r)) for r in runs]
    assert not counter.known
    with open(WORDS, "rb") as fh:
        tokenizer = packing.WordTokenizer(fh.read())
    library = Tokenizer.from_file(WORDS)
    assert all(np.frombuffer(tokenizer.ids(r), "<u4").tolist() == library.encode(r).ids for r in runs)
    assert not tokenizer


def test_search_skips_blocks_and_stays_exact():
    rng = random.Random(8)
    topics = [[f"t{t}w{i}" for i in range(30)] for t in range(40)]
    made = [" ".join(rng.choices(rng.choice(topics), k=20) + ["common"] * rng.randint(0, 3)).encode()
            for _ in range(4_000)]
    arrays = search.index_shard(list(range(len(made))), made)
    shard = search.Shard(arrays, 21.5)
    asked = 25
    for q in range(asked):
        terms = np.array(sorted({search.term_hash(w) for w in made[q].split()}))
        weights = np.array([0.01 if t == search.term_hash(b"common") else 3.0 for t in terms])
        weight = dict(zip(terms.tolist(), weights.tolist()))
        plain = np.zeros(len(made))
        for i, text in enumerate(made):
            bag = Counter(text.split())
            own = sum(bag.values())
            plain[i] = sum(weight.get(search.term_hash(w), 0.0) * n * 2.2
                           / (n + 1.2 * (0.25 + 0.75 * own / 21.5)) for w, n in bag.items())
        ids, scores = shard.top(terms, weights, 10)
        best = np.lexsort((ids, -scores))[:10]
        assert scores[best] == pytest.approx(np.sort(plain)[::-1][:10])
    assert shard.blocks > 60 and shard.blocks_read < asked * shard.blocks / 2


def test_search_answers_many_queries_in_one_pass_over_a_shard(monkeypatch):
    rng = random.Random(9)
    made = [" ".join(f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(rng.randint(0, 60))).encode()
            for _ in range(700)]
    made += made[:150]  # copies, which must score exactly the same
    shard = search.Shard(search.index_shard(list(range(len(made))), made), 30.0)
    assert 0 < (shard.column >= 0).sum() < len(shard.terms)
    monkeypatch.setattr(search, "MOST_SCORES", 20_000)  # some twenty queries at once
    asked = [np.array(sorted({search.term_hash(w) for w in t.split()}), np.int64) for t in made[:100]]
    queries = [(terms, 1 + (terms % 7) / 3) for terms in asked]
    found = {q: (ids, scores) for q, ids, scores in shard.top_of_each(queries, 5, np.zeros(100))}
    bags = [Counter(map(search.term_hash, t.split())) for t in made]
    for q, (terms, weights) in enumerate(queries):
        plain = np.array([sum(w * b[t] * 2.2 / (b[t] + 1.2 * (0.25 + 0.75 * b.total() / 30.0))
                              for t, w in zip(terms.tolist(), weights)) for b in bags])
        want = np.lexsort((np.arange(len(made)), -plain.round(9)))[:5]
        want = want[plain[want] > 0]
        ids, scores = found.get(q, (np.zeros(0, int), np.zeros(0)))
        best = np.lexsort((ids, -scores))[:5]
        assert ids[best].tolist() == want.tolist()
        assert scores[best] == pytest.approx(plain[want], rel=1e-12)


def test_a_worker_lets_go_of_what_an_earlier_step_kept():
    with open(WORDS, "rb") as fh:
        definition = fh.read()
    tokenizer = weakref.ref(packing.word_tokenizer(definition))
    assert packing.word_tokenizer(definition) is tokenizer()
    with open(PIECES, "rb") as fh:
        counter = weakref.ref(text_counter(fh.read()))
    assert tokenizer() is None and counter() is not None
    worker_memory.release()
    assert counter() is None
