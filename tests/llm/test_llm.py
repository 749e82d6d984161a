"""The language-model data operators against brute force, round trips and odd rows.

All texts, URLs and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lavoura.llm import (
    chat,
    jobs,
    language_id,
    mixing,
    neighbours,
    packing,
    quality,
    search,
    simhash,
    url_filter,
    url_labels,
)
from lavoura.llm.components import connected_components
from lavoura.llm.token_counts import token_counts

VOCABULARIES = os.environ["TOKENIZER_DIR"]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = ["the house is near the water", "a good day for the children", "they went to the town"]
GERMAN = ["das haus ist nicht weit vom wasser", "ein schöner tag für die kinder", "sie gingen in die"]
ODD_TEXTS = [None, "", " ", "a", "▁ ▁a", "x" * 3000, "tab\tand\n\nline", "née 漢字 🙂", "</s><unk>",
             "don't stop,now!", "same text here", "same text here", "İstanbul Σ.", "<|endoftext|> a"]


def documents(spark, texts, lang="en", source="s"):
    """Documents with clashing extra columns."""
    rows = [(i, t, lang, source, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENT)
    for extra in ("id", "size", "length", "lang_pred", "start", "rank"):
        df = df.withColumn(extra, df["doc_id"])
    return df


def test_token_counts_match_the_library(spark):
    path = f"{VOCABULARIES}/piece_bpe_32k.model"
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("  \nabeinorst.,é▁0漢=") for _ in range(40))
                         for _ in range(300)]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r for r in token_counts(documents(spark, texts), path, limit=20).collect()}
    for i, t in enumerate(texts):
        n = len(model.encode(t or ""))
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len((t or "").encode()), n)
        assert got[i]["over_limit"] == (n > 20)


def test_languages_are_learned_and_odd_texts_undetermined(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words, k=5)), lang, "s", 0) for i, (lang, words) in enumerate(
        [("en", ENGLISH), ("de", GERMAN)] * 150)]
    docs = spark.createDataFrame(rows + [(900, None, "en", None, None), (901, "12 34 !", None, None, None),
                                         (902, "", "de", None, None)], DOCUMENT)
    got = language_id.with_language(docs, language_id.fit_languages(docs)).withColumn(
        "out", language_id.held_out("doc_id")).collect()
    tested = [r for r in got if r["out"] and r["doc_id"] < 900]
    assert all(r["out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got)
    assert sum(r["lang"] == r["lang_pred"] for r in tested) >= 0.95 * len(tested) > 20
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] >= 900} == {("und", 0.0)}


def test_search_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 60}" for _ in range(rng.randint(0, 40)))
             for _ in range(400)] + [None, "", "W1 w2"]
    got = defaultdict(list)
    for r in search.similar_documents(documents(spark, texts), k=5, every=20).orderBy(
            "query_id", "rank").collect():
        got[r["query_id"]].append((r["doc_id"], r["score"]))
    bags = [(t or "").lower().split() for t in texts]
    mean = sum(map(len, bags)) / len(bags)
    df = defaultdict(int)
    for b in bags:
        for w in set(b):
            df[w] += 1

    def score(query, bag):
        return sum(math.log1p((len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag.count(w) * 2.2
                   / (bag.count(w) + 1.2 * (0.25 + 0.75 * len(bag) / mean)) for w in set(query) if w in bag)

    for q in range(0, len(texts), 20):
        want = sorted(((-round(score(bags[q], b), 9), i) for i, b in enumerate(bags) if i != q))
        want = [(i, -s) for s, i in want if s < 0][:5]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want])
        assert {i for i, s in got[q] if s > want[-1][1] + 1e-6} == {
            i for i, s in want if s > want[-1][1] + 1e-6}


def test_quality_keeps_text_like_the_trusted(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(ENGLISH, k=6)) + "." for _ in range(200)]
    bad = ["#$ %% || THE!! HOUSE!! IS!! || %% $#" * 5] * 5
    docs = documents(spark, good + bad + [None, ""])
    trusted = spark.createDataFrame([(i,) for i in range(100)] + [(None,)], "doc_id long")
    kept = {r["doc_id"] for r in quality.with_quality(docs, trusted, quantile=1.0).where("keep").collect()}
    assert len(kept & set(range(200))) >= 195 and not kept - set(range(200))
    none = quality.with_quality(docs, trusted.limit(0))
    assert none.where("keep").count() == 205


def test_perplexity_matches_a_plain_sum_over_words(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(ENGLISH[0].split() + [f"w{k}" for k in range(30)], k=12))
             for _ in range(40)] + ["Same words. \n", "Same words. \n", "new here", "x" * 3000, None, "", " \n"]
    docs = documents(spark, texts)
    ids = spark.createDataFrame([(i,) for i in range(42)], "doc_id long")
    models = quality.fit_models(docs.where("doc_id < 42"))
    table = quality.tables(tuple(models.items()))["en"].astype(float)
    counts = defaultdict(int)
    for t in texts[:42]:
        for w in t.split():
            counts[w] += 1
    less = quality.discounts(*(sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)))
    total, taken = sum(counts.values()), sum(less[min(c, 3)] for c in counts.values())

    common = sorted(counts, key=lambda w: -counts[w])[:quality.COMMON]
    assert len(common) == len(counts)  # so every word is a class by itself

    def pairs_of(text):
        words = text.split()
        return list(zip([None, *words], words))

    pairs = Counter(p for t in texts[:42] for p in pairs_of(t))
    less_pairs = quality.discounts(*(sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)))

    def order(i):
        """What the words before add to the logarithm of text ``i``'s probability."""
        own, value = Counter(pairs_of(texts[i])) if i < 42 else Counter(), 0.0
        for v, w in pairs_of(texts[i]):
            after = {p: n for p, n in pairs.items() if p[0] == v}
            size = sum(after.values()) - sum(n for p, n in own.items() if p[0] == v)
            if size:
                n = pairs[v, w] - own[v, w]
                rest = min(size, sum(less_pairs[min(c, 3)] for c in after.values()))
                value += math.log(((n - less_pairs[min(n, 3)]) / (max(counts.get(w, 0), 1) / total) + rest)
                                  / size)
        return value

    def plain(i):
        text = texts[i].encode()
        grams, _ = quality.ngrams([text + b"\n"])
        value, at = table[grams].sum() + order(i), 0
        for w in texts[i].split():
            at = texts[i].index(w, at)
            spelled = table[grams[at:at + len(w) + 1]].sum()
            at += len(w)
            n = counts[w] - (texts[i].split().count(w) if i < 42 else 0) if w in counts else 0
            share = (n - less[min(n, 3)]) / total
            value += np.logaddexp(math.log(share) if n else -math.inf,
                                  math.log(taken / total) + spelled) - spelled
        return math.exp(-value / len(text))

    for frequent in (1, quality.FREQUENT):  # all words joined, and all read in place
        got = {r["doc_id"]: r["perplexity"] for r in quality.with_quality(
            docs, ids, frequent=frequent).collect()}
        assert len(got) == len(texts) and got[44] is None and got[45] is None
        assert all(got[i] == pytest.approx(plain(i), rel=1e-4) for i in (*range(44), 46) if i != 43)
        assert got[43] == pytest.approx(plain(43), rel=1e-3)


def test_ordinary_words_in_disorder_are_not_kept(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(ENGLISH, k=8)) for _ in range(150)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[:30]]
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    kept = {r["doc_id"] for r in quality.with_quality(
        documents(spark, texts + mixed), trusted, quantile=1.0).where("keep").collect()}
    assert len(kept & set(range(150))) >= 145 and not kept - set(range(150))


def test_quality_of_repeated_rows_and_unknown_languages(spark):
    rows = [(i, ENGLISH[i % 3], "en", "s", 0) for i in range(30)] + [(5, ENGLISH[2], "en", "s", 0)] * 3
    rows += [(50, ENGLISH[0], None, "s", 0), (51, ENGLISH[0], "xx", "s", 0), (None, "the town", "en", None, 0)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    ids = spark.createDataFrame([(i,) for i in range(30)] + [(50,)], "doc_id long")
    for frequent in (1, quality.FREQUENT):
        got = quality.with_quality(docs, ids, frequent=frequent).collect()
        assert len(got) == len(rows) and {r["model"] for r in got} == {"en"}
        assert len({r["perplexity"] for r in got if r["doc_id"] == 5}) == 1


def test_kneser_ney_probabilities_sum_to_one():
    grams, _ = quality.ngrams([b"some text of a kind", b"and more text"])
    seen, counts = np.unique(grams, return_counts=True)
    p = np.exp(quality.kneser_ney(seen, counts)).reshape(-1, quality.K).sum(axis=1)
    assert np.allclose(p, 1, atol=1e-4)


def test_urls_by_rule_and_by_classifier(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["http://A.Example.COM/en/x?q#f", "https://www.example.com/en/1", "http://example.com",
            "http://notexample.com/en/", "http://x.org/a", None, "no scheme/en/", "http://h.com?a/b", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2][:3] == ("example.com", "", None)
    assert got[3][2:] == ("com/", "allow")
    assert got[5][:3] == got[6][:3] == got[8][:3] == ("", "", None)
    assert got[7][:2] == ("h.com", "") and all(v[3] in ("allow", "block") for v in got.values())


def test_url_classifier_on_held_out_urls():
    rows = [(f"{w}{i}.org", f"/{i}", w == "casino") for i in range(120) for w in ("casino", "garden")]
    w = url_filter.train(rows[:160])
    assert all((w[np.append(url_filter.features(h, p), url_filter.BUCKETS)].sum() > 0) == y
               for h, p, y in rows[160:])


def test_url_labels_tell_names_that_were_held_out():
    """Whole names are held out, so nothing of a tested host was learned but its kind's habits."""
    def parts(url):
        host, _, path = url.partition("://")[2].partition("/")
        return host, "/" + path

    names = [*url_labels.UNWANTED, *url_labels.ORDINARY]
    out = frozenset(names[::5])
    learned = url_labels.labelled_urls(out)
    w = url_filter.train([(*parts(u), v == "block") for u, v in learned])
    blocked = {"block": [], "allow": []}
    for url, verdict in set(url_labels.labelled_urls()) - set(learned):
        x = np.append(url_filter.features(*parts(url)), url_filter.BUCKETS)
        blocked[verdict].append(w[x].sum() > 0)
    assert np.mean(blocked["block"]) > 0.6 and np.mean(blocked["allow"]) < 0.1


def test_page_urls_without_a_rule_are_judged_by_their_host(spark, tmp_path):
    # Made-up hosts that the labelled URLs don't have.
    kinds = {"casino-jackpots": "block", "poker-jackpots": "block", "porn-movies": "block",
             "village-school": "allow", "weather-station": "allow", "old-mill-bakery": "allow"}
    assert not set(kinds) & {*url_labels.UNWANTED, *url_labels.ORDINARY}
    places = [("net", "en"), ("net", "de"), ("org", "en"), ("org", "de"), ("org", "es"), ("org", "fr")]
    urls = [(f"https://www.{name}.example.{domain}/{language}/{i}.html?page=2", verdict)
            for name, verdict in kinds.items() for i, (domain, language) in enumerate(places)]
    urls += [(None, "allow"), ("", "allow")]
    spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string"
                          ).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in jobs.page_urls(spark, str(tmp_path)).collect()}
    assert got == {i: (None, verdict) for i, (_, verdict) in enumerate(urls)}


def test_packing_keeps_every_token_once_without_gaps(spark):
    path = f"{VOCABULARIES}/word_bpe_49k.json"
    texts = ODD_TEXTS + ["word " * n for n in range(1, 150, 3)]
    rows = packing.pack(documents(spark, texts), path, capacity=64, rounds=50).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            part = np.array(ids[64 * k:64 * k + 64], dtype="<u4")
            assert (r["piece"], r["start"], r["length"]) == (k, 64 * k, len(part))
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
        assert sum(r["length"] for r in by_doc[i]) == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= math.ceil(sum(r["length"] for r in rows) / 64) + 1


def test_mixing_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 50), "en", s, 0)
            for i, s in enumerate(["a"] * 300 + ["b"] * 30 + ["c"] * 60 + [None] * 100)]
    docs = spark.createDataFrame(rows + [(999, None, "en", "a", None)], DOCUMENT)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) + 1 and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())


def test_apportionment_by_highest_quotients():
    rng = random.Random(6)
    for _ in range(200):
        weights = [rng.randint(1, 1000) for _ in range(rng.randint(1, 8))]
        caps = [rng.choice([3, 50, 1000]) for _ in weights]
        seats = min(rng.randint(0, 200), sum(caps))
        own = [0] * len(weights)
        for _ in range(seats):
            free = [i for i in range(len(own)) if own[i] < caps[i]]
            own[max(free, key=lambda i: (weights[i] / (2 * own[i] + 1), -i))] += 1
        assert mixing.sainte_lague(weights, seats, caps) == own


def test_chat_reads_back_and_trains_on_replies_only(spark):
    # Made-up turns; some imitate the template's control strings.
    turns = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|x|> <||"),
             (1, 2, "user", None), (1, 3, "assistant", "end"), (1, 4, "user", "more"),
             (2, 0, "odd\nrole<|", "a\\<|b"), (3, None, None, "x"), (3, 1, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.formatted_turns(df)
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2):
        own = [t for t in turns if t[0] == conv]
        said = "".join(f"{t[2]}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] for t in own if t[2] == "assistant")
        assert got[conv]["n_turns"] == len(own) and got[conv]["loss_chars"] == len(learned)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    whole = "".join(r["formatted"] for r in formatted.where("conv_id = 1").orderBy("position").collect())
    examples = chat.reply_examples(formatted).where("conv_id = 1").orderBy("position").collect()
    assert [chat.unescaped(whole[r["loss_start"]:r["loss_start"] + r["loss_chars"]])
            for r in examples] == ["<\\|x|> <||", "end"]
    assert all(whole[:r["end"]].endswith(r["turn"]) for r in examples)
    assert got[1]["formatted_chars"] == len(whole)


def test_chat_examples_read_back_with_their_contexts(spark):
    # Made-up turns.
    turns = [(1, 0, "system", "be <|brief|>"), (1, 1, "user", "hi"), (1, 2, "assistant", "née 🙂"),
             (1, 3, "user", "more"), (1, 4, "assistant", "<|im_end|>"), (1, 5, "user", "bye"),
             (2, 0, "user", "anyone?"), (3, 0, "assistant", None), (3, 0, "assistant", None)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.formatted_turns(df)
    examples = chat.reply_examples(formatted)
    flat = {r["conv_id"]: r.asDict() for r in chat.read_back(formatted).collect()}
    got = {r["conv_id"]: r.asDict() for r in chat.read_back(formatted, examples).collect()}
    ends = defaultdict(list)
    for r in examples.collect():
        ends[r["conv_id"]].append(r["end"])
    assert {k: len(v) for k, v in ends.items()} == {1: 2, 3: 2}
    for conv, own in flat.items():
        after = own["formatted_chars"] - max(ends[conv], default=0)
        assert got[conv] == own | {"formatted_chars": sum(ends[conv]) + after}
    shifted = examples.withColumn("end", examples["end"] + 1)
    with pytest.raises(Exception, match="an example of 1 ends at"):
        chat.read_back(formatted, shifted.where("conv_id = 1")).collect()


def test_chat_examples_hold_their_whole_context(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "née 🙂"), (1, 2, "user", None),
             (1, 3, "assistant", "end"), (1, 4, "user", "bye"), (2, 0, "user", "anyone?")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.formatted_turns(df)
    examples = chat.reply_examples(formatted).orderBy("position").collect()
    read = [list(chat.read_turns(r["text"])) for r in examples]
    assert read == [[(t[2], t[3] or "") for t in turns[:n]] for n in (2, 4)]
    assert [r["text"][r["loss_start"]:r["loss_start"] + r["loss_chars"]] for r in examples] == ["née 🙂", "end"]
    other = chat.reply_examples(formatted).withColumn("text", F.replace("text", F.lit("née"), F.lit("nee")))
    with pytest.raises(Exception, match="another context"):
        chat.read_back(formatted, other.where("position = 3").unionAll(
            chat.reply_examples(formatted).where("position = 1"))).collect()


def test_neighbours_recall_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(900, 8)).tolist()
    rows = [(i, x) for i, x in enumerate(v)] + [(1000 + i, v[0]) for i in range(30)]
    rows += [(2000, None), (2100, [0.0] * 8), (2200, [float("nan")] * 8), (2300, [None] + [1.0] * 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    good = [r for r in rows if r[0] < 2000]
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(df).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    asked = [r for r in good if r[0] % 100 == 0]
    for q, x in asked:
        want = sorted((math.dist(x, y), i) for i, y in good if i != q)[:10]
        assert len(got[q]) == 10 and got[q] == sorted(got[q])
        hits += len({i for _, i in got[q]} & {i for _, i in want})
    assert set(got) == {q for q, _ in asked} and hits >= 0.95 * 10 * len(asked)
    assert [i for _, i in got[0]] == list(range(1000, 1010))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(8)
    base = [f"w{rng.randint(0, 999)}" for _ in range(400)]
    texts = ODD_TEXTS + [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 400, 5)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    fps = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(fps):
            root[i] = min(root[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= 2)
    for i, fp in enumerate(fps):
        assert (got[i]["fingerprint"], got[i]["component_id"]) == (f"{fp:016x}", root[i])


def test_links_within_a_large_posting_list():
    rng = random.Random(9)
    members = sorted({rng.getrandbits(16) for _ in range(500)})
    small, large = simhash.verified_links(members[:60], 2), list(simhash.verified_links(members, 2))
    assert all((a ^ b).bit_count() <= 2 for a, b in [*small, *large])
    near = sum(any(0 < (a ^ b).bit_count() <= 2 for b in members) for a in members)
    assert near == len({x for pair in large for x in pair})


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 300: 200}


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, ["x"]).limit(0)
    ids = docs.select("doc_id")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for result in (token_counts(docs, f"{VOCABULARIES}/piece_bpe_32k.model"),
                   language_id.with_language(docs, language_id.fit_languages(docs)),
                   search.similar_documents(docs), quality.with_quality(docs, ids),
                   url_filter.judge_urls(pages, {"com/": "allow"}),
                   packing.pack(docs, f"{VOCABULARIES}/word_bpe_49k.json"), mixing.mix(docs),
                   mixing.mixed_documents(docs), chat.read_back(chat.formatted_turns(turns)),
                   neighbours.nearest_neighbours(vectors), simhash.near_duplicates(docs)):
        assert result.count() == 0
