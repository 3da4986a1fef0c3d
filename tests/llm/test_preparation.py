"""Each preparation step against a brute-force version, on rows made up for the tests.

The rows include NULLs, empty and very long texts, ties, repeated rows, extra
columns and empty tables.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import sentencepiece
import xxhash

from starmart.llm import (
    components,
    embedding_dedup,
    line_dedup,
    lm_scoring,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    shard_placement,
    simhash_dedup,
    source_mixing,
    warc_archive,
)
from starmart.session import new_run_dir, share_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "And", "of", "über", "x#y", "a", "b", "c", "ZEBRA", "lion"]
    made = [(n, " ".join(rng.choices(words, k=rng.randint(1, 60))), "en", f"s{n % 3}") for n in range(120)]
    made += [(200 + n, made[5][1], "en", "s0") for n in range(40)]
    made += [(300, None, None, None), (301, "", "en", None), (302, " \n\t ", None, "s1"), (303, "one", "de", "s2")]
    made += [(304, "long words and more " * 20_000, "en", "s1"), (5, *made[5][1:]), (305, "a\n\nb\na\r\n a ", "en", "s2")]
    return [(*row, 0, "extra") for row in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return share_package(spark).createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return share_package(spark).createDataFrame([], DOCS)


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(330)] + [(n, n + 1) for n in range(500, 560)]
    links += [(600, None), (7, 7)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(frame, "a", "b").collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    roots = _roots({n for link in real for n in link}, real)
    assert found == {node: root for node, root in roots.items() if node != root}


def test_classifier_ranks_held_out_texts(spark, docs, empty):
    rng = random.Random(5)
    filler = [f"w{n}" for n in range(300)]

    def text(grade):
        added = {0: ["spam%%%"] * 3, 1: ["rude"] * 2, 2: []}[grade]
        return " ".join(rng.sample(filler, 40) + added)

    rated = [(n, text(n % 3), n % 3) for n in range(900)] + [(1000, None, 0), (1001, "no grade", None)]
    model = quality_classifier.train(spark.createDataFrame(rated, "doc_id long, text string, grade int"), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    fresh = spark.createDataFrame([(n, text(n % 3), n % 3) for n in range(300)], "doc_id long, text string, grade int")
    graded = quality_classifier.grade_texts(fresh, model).collect()
    assert sum(r["kept"] == (r["grade"] == 2) for r in graded) > 290
    assert quality_classifier.grade_texts(docs, model).count() == docs.count()
    assert quality_classifier.grade_texts(empty, model).count() == 0


def test_an_id_rated_very_often_counts_once(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SAMPLE_ROWS", 200)
    fitted = []
    monkeypatch.setattr(quality_classifier, "fit_grades", lambda found, grades, n: fitted.append((len(found), grades.sum())))
    rows = [(n, f"text {n}", n % 2) for n in range(1000)]
    for repeats in (1, 3000):
        frame = spark.createDataFrame(rows + [(7, "text 7", 1)] * repeats, "doc_id long, text string, grade int")
        quality_classifier.train(frame, 2)
    assert fitted[0] == fitted[1]
    assert 150 < fitted[0][0] < 250


def test_only_drawn_texts_meet_their_grades(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SAMPLE_ROWS", 200)
    texts = spark.createDataFrame([(n, f"text {n}") for n in range(2000)], "doc_id long, text string")
    grades = spark.createDataFrame([(n, n % 2) for n in range(1000, 5000)] + [(5, None)], "doc_id long, grade int")
    drawn = quality_classifier.rated_texts(texts, grades)
    found = [tuple(r) for r in drawn.collect()]
    assert 150 < len(found) < 250
    assert all(n >= 1000 and text == f"text {n}" and grade == n % 2 for n, text, grade in found)
    # What training takes of all rated texts is what was drawn.
    fitted = []
    monkeypatch.setattr(quality_classifier, "fit_grades", lambda found, grades, n: fitted.append((len(found), grades.sum())))
    for rated in (drawn, texts.join(grades, "doc_id")):
        quality_classifier.train(rated, 2)
    assert fitted[0] == fitted[1]


def test_boilerplate_lines(spark, docs, empty):
    pages = [(n, f"Menu\nstory {n}\n\n Footer ", "a") for n in range(20)] + [(50 + n, "copied\npage", "a") for n in range(20)]
    pages += [(90, "Menu\nstory", "b"), (91, None, "a"), (92, "Menu", None)]
    frame = spark.createDataFrame(pages, "id long, text string, site string")
    cleaned = {r["id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(frame, "site", max_ratio=0.5).collect()}
    expected = {n: (f"story {n}\n" if n < 20 else text) for n, text, _ in pages}
    assert cleaned == expected
    assert line_dedup.drop_boilerplate_lines(docs, "source").count() == docs.count()
    assert line_dedup.drop_boilerplate_lines(empty, "source").count() == 0


def test_headers_of_a_part_of_a_site_are_boilerplate(spark):
    # A tenth of the site's sections have a header each on 2% of all pages; "Yes." is an ordinary line.
    pages = [(n, f"Section {n % 50}\nstory {n}" if n % 50 < 5 else f"story {n}", "a") for n in range(1000)]
    pages += [(2000 + n, f"Yes.\ntale {n}", "a") for n in range(7)]
    pages += [(3000 + n, f"Yes.\ntale {n}" if n < 4 else f"tale {n}", "small") for n in range(40)]
    frame = spark.createDataFrame(pages, "id long, text string, site string")
    cleaned = {r["id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(frame, "site").collect()}
    assert cleaned == {n: f"story {n}" if n < 1000 else text for n, text, _ in pages}


def test_mix_reaches_its_targets(spark, docs, empty):
    texts = [(n, "w " * (n % 90), "abc"[n % 7 % 3]) for n in range(3000)] + [(5000, None, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    drawn = source_mixing.draw(frame, [5.0, 2.0, 1.0], share=1.5).collect()
    assert len(drawn) == len(texts) and max(r["copies"] for r in drawn) <= 2
    taken, target = collections.Counter(), {}
    for r in drawn:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(n % 90 for n in range(3000)))
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)
    again = source_mixing.draw(frame.repartition(7), [5.0, 2.0, 1.0], share=1.5).collect()
    assert sorted(map(str, drawn)) == sorted(map(str, again))
    mixed = source_mixing.mix(docs, [1.0], share=2.0)
    # The two documents without a source have no words.
    assert mixed.columns == docs.columns and mixed.count() == 2 * (docs.count() - 2)
    assert source_mixing.mix(empty, [1.0]).count() == 0


def test_scores_and_base_scores(docs, rows, empty):
    training = docs["doc_id"] % 10 != 0
    scored = lm_scoring.score_texts(docs, training).collect()
    tokens = {r[0]: [w.decode() for w in (r[1] or "").encode().lower().split()] + ["\n"] for r in rows}
    counts = collections.Counter(w for r in rows if r[0] % 10 for w in tokens[r[0]])
    total = sum(counts.values())
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base)
    assert sum(r["score"] for r in scored) > sum(r["base_score"] for r in scored)
    assert lm_scoring.score_texts(empty, empty["doc_id"] > 0).count() == 0


def test_quantised_counts_come_back(spark):
    share_package(spark)
    counts = {n * 7919: n % 50 + 1 for n in range(5000)}
    grams = spark.createDataFrame([(k, False, n) for k, n in counts.items()], "key long, pair boolean, n long")
    [model] = lm_scoring.build_model(grams)
    steps = model.steps(np.array(list(counts), np.int64))
    expected = lm_scoring._steps(np.array(list(counts.values())))
    # The filter never loses an entry, and rarely makes one up.
    assert (steps >= expected).all() and (steps == expected).mean() > 0.97
    assert (model.steps(np.arange(1, 5001) * 7919 + 1) > 0).mean() < 0.03


def test_every_count_is_kept_at_any_size(spark):
    share_package(spark)
    # One very common word, as in a large corpus, must not push out rare words and pairs.
    counts = {n * 7919: n % 3 + 1 for n in range(1, 300_000)} | {7: 10**12}
    grams = spark.createDataFrame([(k, k % 2 == 0, n) for k, n in counts.items()], "key long, pair boolean, n long")
    slices = list(lm_scoring.build_model(grams, slice_bytes=1 << 18))
    found = np.array([model.steps(np.array(list(counts), np.int64)) for model in slices])
    assert len(slices) > 1 and [model.last for model in slices] == [False] * (len(slices) - 1) + [True]
    assert ((found > 0).sum(axis=0) == 1).all()


def test_scores_do_not_depend_on_slices(spark):
    rng = random.Random(8)
    texts = [(n, " ".join(f"w{int(rng.paretovariate(0.3)) % 10**9}" for _ in range(n % 400))) for n in range(1500)]
    frame = share_package(spark).createDataFrame(texts + [(5000, None)], "doc_id long, text string")
    whole, sliced = (
        {r["doc_id"]: r for r in lm_scoring.score_texts(frame, frame["doc_id"] % 10 != 0, slice_bytes=size).collect()}
        for size in (lm_scoring.SLICE_BYTES, 1)
    )
    assert len(whole) == len(texts) + 1 and whole == sliced


def test_a_pair_seen_once_counts(spark):
    texts = [(1, "red fox"), (2, "blue whale"), (10, "red fox"), (20, "red whale")]
    frame = share_package(spark).createDataFrame(texts, "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(frame, frame["doc_id"] < 10).collect()}
    assert score[10] > score[20] + 0.05


def test_vectors(spark):
    share_package(spark)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 24))
    made = [c + rng.normal(size=24) * rng.uniform(0, 0.45) for c in centres for _ in range(4)]
    values = [(n, [float(x) for x in v]) for n, v in enumerate(made)]
    values += [(5000 + n, values[8][1]) for n in range(30)]
    odd = [(6000, None), (6001, [0.0] * 24), (6002, [float("nan")] * 24), (6003, [None] * 24), (6004, []), (6005, [1.0])]
    frame = spark.createDataFrame(values + odd, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    x = np.array([v for _, v in values], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    links = np.array([found[n]["n_links"] for n, _ in values])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.95 * close.sum()
    assert all(found[n]["n_links"] == 0 and found[n]["component_id"] == n and found[n]["kept"] for n, _ in odd)
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def _print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(docs, rows, empty):
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    prints = {r[0]: _print(r[1]) for r in rows}
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    roots = _roots(ids, links)
    assert len(found) == len(rows)
    assert all(r["fingerprint"] == f"{prints[r['doc_id']]:016x}" and r["component_id"] == roots[r["doc_id"]] for r in found)
    kept = simhash_dedup.keep_first_of_groups(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots.values()))
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    texts = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (None, "x y z"), (None, "x y z")]
    frame = share_package(spark).createDataFrame(texts, "doc_id long, text string")
    kept = simhash_dedup.keep_first_of_groups(frame).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c"), (None, "x y z")]


def test_close_fingerprints_meet_in_a_shard(spark):
    share_package(spark)
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(3000)}
    # A dense ball that no boundary can halve, larger than a block.
    values |= {0xABCDEF ^ 1 << a ^ 1 << b for a in range(64) for b in range(a)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in rng.sample(sorted(values), 500)}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash_dedup.close_links(spark.createDataFrame(signed, "print long"), "print").collect()
    bits = np.array([v for (v,) in signed], np.int64).view(np.uint64)
    real = [(signed[i][0], signed[j][0]) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2) if i < j]
    nodes = [v for (v,) in signed]
    assert _roots(nodes, [(r["a"], r["b"]) for r in links]) == _roots(nodes, real)


def test_shards_stay_small():
    values = np.random.default_rng(3).integers(0, 2**63, 50_000).astype(np.uint64)
    tree = simhash_dedup.build_tree(values[:20_000], 1_000 / len(values), 2)
    sizes = [len(rows) for _, rows in simhash_dedup.shards_of(tree, values, 2)]
    assert max(sizes) < 1_500
    assert sum(sizes) < 6 * len(values)


def test_placement_is_even_and_stable(docs, empty):
    before, after = (shard_placement.slot_owners([f"s{k}" for k in range(n)], 10_007) for n in (20, 21))
    shares = collections.Counter(before)
    assert max(shares.values()) - min(shares.values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.15 * len(before)
    placed = shard_placement.place_on_shards(docs, "doc_id", ["x", "y"]).collect()
    assert len(placed) == docs.count() and {r["shard"] for r in placed} == {"x", "y"}
    assert shard_placement.place_on_shards(empty, "doc_id", ["x"]).count() == 0


def test_quality_counts_and_outliers(spark, docs, rows, empty):
    judged = {r["doc_id"]: r for r in quality_rules.judge_texts(docs).collect()}
    for doc_id, text, *_ in rows:
        words, windows, repeated = (text or "").split(), collections.defaultdict(list), set()
        for n in range(len(words) - 4):
            windows[tuple(words[n : n + 5])].append(n)
        for starts in windows.values():
            if len(starts) > 1:
                repeated.update(s + k for s in starts for k in range(5))
        lines = [line for line in (text or "").split("\n") if line.split()]
        r = judged[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert r["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    rng = random.Random(4)
    usual = [(n, " ".join(f"{rng.choice('abcdef') * rng.randint(1, 9)}{n}" for _ in range(rng.randint(30, 300)))) for n in range(600)]
    odd = [(1000 + n, " ".join(f"{k}#$%&" for k in range(50))) for n in range(20)]
    frame = spark.createDataFrame([(*r, "en", "s") for r in usual + odd], "doc_id long, text string, lang string, source string")
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.judge_texts(frame).where("not base_failed").collect()}
    assert sum(verdicts[n] for n, _ in usual if n in verdicts) > 0.98 * sum(n in verdicts for n, _ in usual)
    assert not any(verdicts[n] for n, _ in odd)
    assert quality_rules.judge_texts(empty).count() == 0


def test_menus_are_outliers(spark):
    rng = random.Random(4)

    def text(n, mark):
        return " ".join(f"{rng.choice('abcdef') * rng.randint(1, 9)}{n}{mark}" for _ in range(rng.randint(60, 200)))

    # About a tenth of the characters of a menu separate its entries.
    texts = [(n, text(n, "|" if n >= 1600 else ""), "en", "s") for n in range(1000, 1620)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_texts(frame).where("not base_failed").collect()}
    usual = [kept[n] for n in kept if n < 1600]
    assert sum(usual) > 0.98 * len(usual) > 500
    assert {kept[n] for n in kept if n >= 1600} == {False}


def test_archives_round_trip(spark):
    share_package(spark)
    html = ["<p>é\r\n\r\nx</p>", None, "", "same", "same", "x" * 300_000, "same"]
    pages = spark.createDataFrame([(n, f"http://a/{n}" if n else None, h) for n, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_run_dir(spark, "archive-test")
    index = warc_archive.write_archives(pages.repartition(2), folder)
    read = {r["page_id"]: r for r in warc_archive.read_records(index, folder).collect()}
    for n, text in enumerate(html):
        payload = (text or "").encode()
        first = next(k for k, other in enumerate(html) if (other or "") == (text or ""))
        r = read[n]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == n else ("revisit", first))
        assert r["payload"] is None if first != n else bytes(r["payload"]) == payload
        assert r["url"] == (f"http://a/{n}" if n else None)
    assert [r["page_id"] for r in warc_archive.read_records(index.where("page_id = 3"), folder).collect()] == [3]
    assert warc_archive.read_records(warc_archive.write_archives(pages.limit(0), folder), folder).count() == 0


def test_encoding_equals_the_library(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), sentencepiece_codec.read_model(path)
    codec, rng = sentencepiece_codec.Codec(model), random.Random(6)
    for alphabet in ("ab ", "aeiou tnsr", "  \n\tabc", "的日本a é鿿", "==--__ .", " ▁x", "ßäüö en", "\U0001F600 \x00"):
        for _ in range(500):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert codec.encode(text) == library.encode(text), text
    encoded = sentencepiece_codec.encode_texts(docs, model)
    for r in sentencepiece_codec.decode_ids(encoded, model).collect():
        assert r["ids"] == library.encode(r["text"] or "") and r["decoded"] == (r["text"] or "")
    assert sentencepiece_codec.encode_texts(empty, model).count() == 0


def test_small_groups_are_judged_by_their_language(spark):
    rng = random.Random(8)

    def text(n, mark=""):
        return " ".join(f"{rng.choice('abcdef') * rng.randint(1, 9)}{n}{mark}" for _ in range(rng.randint(60, 200)))

    usual = [(n, text(n), "en", "large") for n in range(1000, 1600)]
    # Sources with four texts each, one of them full of symbols: as many as the estimate withstands.
    alone = [(n, text(n, "" if n % 4 else "#$%&"), "en", f"site {n // 4}") for n in range(2000, 2040)]
    frame = spark.createDataFrame(usual + alone, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_texts(frame).where("not base_failed").collect()}
    judged = [n for n in kept if n >= 2000]
    assert len(judged) > 35
    assert all(kept[n] == (n % 4 > 0) for n in judged)
