"""Small cases and brute-force statements of the training-data operators.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.llm import (
    count_tree, fingerprints, language_id, mixing, ngram_join, passages, pieces, quality_rules,
    token_files, url_filter, warc)
from cinerank.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns with clashing names."""
    base = prose(1, 300)
    near = base.replace(base.split()[100], "changed", 1)
    long = prose(2, 30_000)
    rows = [(1, base, "xx", "a"), (2, base.translate({k: k - 32 for k in range(97, 123)}), "xx", "a"), (3, near, None, "b"),
            (4, None, None, None), (5, "", "xx", "a"), (6, "one", "yy", None), (7, "one", "yy", "b"),
            (8, " \n\t ", "yy", "b"), (9, long, "xx", "a"), (10, long[:4000] + prose(3, 50), "xx", "c"),
            (11, "Ab!" * 700, "yy", "c"), (11, prose(4, 40), "yy", "c"), (12, base, "xx", "a"),
            (12, base, "xx", "a"), (None, prose(5, 40), "xx", "b"), (13, "123 456 !?", None, "b")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "old", "old") for r in rows], SCHEMA)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[k:] for k in range(width))))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 40), (3, 100)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    rng = random.Random(width * percent)
    texts = {}
    for k in range(150):
        words = prose(k % 12, 20 + k % 12 * 10).split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        texts[k] = " ".join(words)
    root = {k: k for k in texts}
    sets = {k: shingles(x, width) for k, x in texts.items()}
    links = dict.fromkeys(texts, 0)
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = ngram_join.near_duplicates(docs, width, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_links for r in found} == links
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(x) for k, x in sets.items()}


def test_tiles_lose_no_link(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(k, prose(0, 100 + k)) for k in range(60)], "doc_id long, text string")
    whole = sorted(ngram_join.near_duplicates(docs).collect())
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 900)
    assert sorted(ngram_join.near_duplicates(docs).collect()) == whole
    assert {r.component_id for r in whole} == {0}


def test_a_shared_passage_alone_rarely_forms_a_block(spark):
    passage = prose(0, 150)
    docs = spark.createDataFrame([(k, f"{passage} {prose(k + 1, 300)}") for k in range(40)],
                                 "doc_id long, text string")
    assert ngram_join._blocks(docs, 5, 80).count() < 10


def test_copies_are_combined_ahead_of_the_shuffle(spark):
    docs = spark.createDataFrame([(prose(0, 30),)] * 500, "text string").coalesce(1)
    keys = ngram_join._key_table(docs, 5, 80)
    assert keys.count() == keys.distinct().count() > 0


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = ngram_join.near_duplicates(odd_docs, 3, 90).collect()
    assert len(rows) == odd_docs.count()
    groups = {(r.doc_id, r.n_shingles): r.component_id for r in rows}
    by_id = {k[0]: v for k, v in groups.items()}
    assert by_id[2] == by_id[3] == by_id[12] == 1 and by_id[7] == 6
    assert (by_id[4], by_id[5], by_id[8], by_id[None]) == (4, 5, 8, None)
    # 1, 2, 3 and both rows of 12 are linked with each other, the others of 6 and 7 only.
    assert {r.doc_id: r.n_links for r in rows if r.n_links} == {1: 4, 2: 4, 3: 4, 12: 4, 6: 1, 7: 1}
    assert groups[(4, 0)] == 4


def test_count_tree_bounds_hold():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2 ** 63, 80, dtype=np.uint64)) for _ in range(60)]
    sets += [np.unique(np.r_[sets[k][:-k % 9 - 1], sets[k + 1][:2]]) for k in range(50)]
    tree = count_tree.CountTree(np.stack([count_tree.group_counts(x) for x in sets]))
    for k, a in enumerate(sets):
        near = set(tree.near(tree.points[k], 80))
        for j, b in enumerate(sets):
            if len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)):
                assert j in near


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (5, 5), (7, None)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def cut(texts: list[str | None], length: int) -> list[tuple]:
    """What is left of each text, by comparing every string with every other."""
    data = [(x or "").encode() for x in texts]
    seen: dict[bytes, int] = {}
    for x in data:
        for k in range(len(x) - length + 1):
            seen[x[k:k + length]] = seen.get(x[k:k + length], 0) + 1
    rows = []
    for x in data:
        gone = [False] * len(x)
        for k in range(len(x) - length + 1):
            if seen[x[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        rows.append((len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g)))
    return rows


@pytest.mark.parametrize("length", [12, 60, 400])
def test_repeats_match_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(passages, "TILE_RUNS", 40)
    rng = random.Random(length)
    shared = [prose(k, 120) for k in range(4)]
    texts = [None, "", "a" * 1500, "ab" * 500, shared[0], shared[0]]
    for k in range(60):
        part = rng.choice(shared)
        a = rng.randrange(len(part) // 2)
        texts.append(prose(100 + k, 20) + part[a:a + rng.randrange(30, 600)] + prose(200 + k, 20))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(passages.cut_repeats(docs, length).collect(), key=lambda r: r.doc_id)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == cut(texts, length)


def test_repeated_words_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "TILE_RUNS", 40)
    rng = random.Random(8)
    shared = [prose(k, 120).split() for k in range(3)]
    texts = [None, "", " \n", "a b " * 20, "ß", " ".join(shared[0])]
    for k in range(60):
        part, a = rng.choice(shared), rng.randrange(80)
        words = prose(100 + k, 9).split() + part[a:a + rng.randrange(5, 40)] + prose(200 + k, 9).split()
        texts.append("".join(x + rng.choice([" ", "\n", "  "]) for x in words))
    rows = [(x or "").split() for x in texts]
    seen = Counter(tuple(x[k:k + 12]) for x in rows for k in range(len(x) - 11))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.cut_repeats(docs, 12, words=True).collect()}
    for k, x in enumerate(rows):
        gone = {j for i in range(len(x) - 11) if seen[tuple(x[i:i + 12])] > 1 for j in range(i, i + 12)}
        assert bytes(found[k].kept).decode().split() == [w for i, w in enumerate(x) if i not in gone]
        assert gone or bytes(found[k].kept).decode() == (texts[k] or "")


def test_repeats_of_odd_rows(odd_docs):
    rows = passages.cut_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.n_removed == r.n_bytes for r in rows if r.doc_id in (1, 12))
    assert {r.score for r in rows} == {"old"}


def test_shares_stop_at_three_times_a_source():
    assert mixing.share_out({"a": 100, "b": 100, "c": 100}) == {"a": 187.5, "b": 75.0, "c": 37.5}
    assert mixing.share_out({"a": 10, "b": 100, None: 100}) == {"a": 30.0, "b": 120.0, None: 60.0}
    assert mixing.share_out({}) == {} and mixing.share_out({None: 0}) == {None: 0.0}


def test_flight_keeps_totals():
    rng = np.random.default_rng(1)
    chances, sizes = rng.uniform(0, 1, 500), rng.integers(1, 2000, 500)
    done = mixing._fly(chances, sizes, 1, land=False)
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert done.sum() == pytest.approx(chances.sum()) and done @ sizes == pytest.approx(chances @ sizes)


def test_mix_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 100)
    rng = random.Random(2)
    rows = [(k, rng.choice(["a", "a", "a", "b", None]), rng.randrange(1, 400)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 3000 and max(r.copies for r in found) <= 3
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(found, key=lambda r: r.doc_id) == sorted(
        mixing.mix_sources(docs.repartition(7)).collect(), key=lambda r: r.doc_id)


def test_mix_of_odd_rows(odd_docs):
    rows = odd_docs.withColumn("size", mixing.word_count())
    assert mixing.mix_sources(rows).count() == odd_docs.count()
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_pieces_match_the_library(odd_docs):
    import sentencepiece
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.encode_texts(odd_docs, pieces.PieceModel.load(path)).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.ids == known.encode(r.text or "") and r.decoded == (r.text or "")
    encoder = pieces.Encoder(pieces.PieceModel.load(path))
    unbroken = "".join(random.Random(1).choices("etaoinshrdlu+é", k=400_000))
    assert encoder.encode(["a " + unbroken]) == [known.encode("a " + unbroken)]
    for text in ("  two  blanks \n", "\ttab", "日本語 😀 x²", "<s> </s> <0x0A>", "I'm 3.14 a_b", "x" * 3000):
        assert encoder.encode([text]) == [known.encode(text)]


def test_viterbi_finds_the_best_path():
    texts = ["<unk>", "▁", "a", "b", "c", "ab", "bc", "▁a", "abc", "ca"]
    scores = np.array([0, -3, -2, -2.5, -2.2, -3.1, -3.0, -4.4, -6.5, -2.9])
    model = pieces.PieceModel(texts, scores, np.arange(10) > 0, np.full(256, -1), 0, merges=False)
    encoder = pieces.Encoder(model)

    def best(word: str) -> float:
        if not word:
            return 0.0
        return max(scores[k] + best(word[len(p):]) for k, p in enumerate(texts) if k and word.startswith(p))
    for word in map("".join, itertools.product("abc", repeat=5)):
        found = encoder.encode([word])[0]
        assert "".join(texts[k] for k in found) == "▁" + word
        assert sum(scores[k] for k in found) == pytest.approx(best("▁" + word))


def test_url_rules(spark):
    urls = ["http://www.Example.com/en/1?x", "https://a.example.com/en/2", "http://b.com/fr", "http://c.net/es/x#y",
            "http://notcom/en/", "http://d.net", None, "no scheme", "http://ample.com/en/", "ftp://x.net/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge(pages.withColumn("host", F.lit(1))).collect()}
    assert [rows[k].rule for k in range(10)] == [
        "www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None, "com/", "net/fr/"]
    assert (rows[0].host, rows[0].path, rows[6].host, rows[7].path) == ("www.example.com", "/en/1", "", "")
    assert [rows[k].verdict for k in (0, 1, 3, 6)] == ["allow", "block", "block", "allow"]
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_url_classifier_learns_paths(spark):
    rng = random.Random(4)
    rows = [(f"site{rng.randrange(99)}.com", f"/{kind}/{rng.randrange(9999)}", verdict)
            for _ in range(300) for kind, verdict in (("casino-spin", "block"), ("garden", "allow"))]
    labelled = spark.createDataFrame(rows, "host string, path string, ruled string")
    model = url_filter.train(labelled)
    new = spark.createDataFrame([("new.org", "/casino-spin/x"), ("new.org", "/garden/x")], "host string, path string")
    assert [r.prediction for r in model.transform(url_filter._features(new)).collect()] == [1.0, 0.0]


def test_quality_measurements(spark, odd_docs):
    text = "a b c d a b c\n#x | y\n\n#x | y\n  \n"
    row = quality_rules.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    # "a b c" occurs twice, and so do "#x | y" and no other window.
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 15, 4, 1, 12)
    rows = quality_rules.ledger(odd_docs)
    found = rows.collect()
    assert len(found) == odd_docs.count() and {r.score for r in found} == {"old"}
    assert {r.n_words for r in found if r.doc_id in (4, 5, 8)} == {0}
    counts = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(rows, quality_rules.BASE).collect()}
    short = 1 << 0
    assert counts["short"][0] == sum(bool(r.failures & short) for r in found)
    assert quality_rules.ablation(rows.limit(0), quality_rules.BASE).count() == 2


def test_token_files_hold_the_library_ids(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    texts = ["Don't STOP... a's!b ² \t x", "İstanbul <|endoftext|> É,é", "\r\n"]
    docs = odd_docs.where("doc_id IS NOT NULL").select("doc_id", "text").union(
        spark.createDataFrame([(100 + k, x) for k, x in enumerate(texts)], "doc_id long, text string"))
    token_files.write_tokens(docs, path, str(tmp_path / "ids"))
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    want = sorted((r.doc_id, [*known.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect())
    assert sorted((r.doc_id, r.ids) for r in rows) == want
    assert [r.start for r in rows] == [0, *itertools.accumulate(len(r.ids) for r in rows)][:-1]
    sums = token_files.checksums(token_files.read_tokens(spark, str(tmp_path / "ids"))).collect()
    assert sorted((r.doc_id, r.ids_crc32) for r in sums) == sorted(
        (k, zlib.crc32(struct.pack(f"<{len(x)}I", *x))) for k, x in want)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_of_other_tokenizers_ids_and_empty_tables(spark, tmp_path, name):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, name)
    texts = {"b": "Keep CASE and  blanks\n\n é", "a": None, "c": ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    token_files.write_tokens(docs, path, str(tmp_path / "ids"))
    rows = token_files.read_tokens(spark, str(tmp_path / "ids"))
    known = Tokenizer.from_file(path)
    assert {r.doc_id: r.ids for r in rows.collect()} == {
        k: [*known.encode(x or "", add_special_tokens=False).ids, 1] for k, x in texts.items()}
    assert token_files.checksums(rows).count() == 3
    token_files.write_tokens(docs.limit(0), path, str(tmp_path / "none"))
    assert token_files.checksums(token_files.read_tokens(spark, str(tmp_path / "none"))).count() == 0


def test_word_encoder_cuts_words_like_the_library_and_keeps_those_in_use(monkeypatch):
    from tokenizers import Tokenizer
    from cinerank.llm import token_files

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = file.read()
    library, encoder = Tokenizer.from_str(rules), token_files.WordEncoder(rules)
    # Made up for the test.
    texts = [".", None, " \n", "été. É! ×. ª. a—, b—", "it'. It's… (a) a.'s <|endoftext|>.", "e\u0301\u0327. 5. " + "a" + "-" * 20]
    for some in ([x] for x in texts):
        assert encoder.encode(pa.array(some, pa.string()), 1).to_pylist() == [
            [*library.encode(some[0] or "", add_special_tokens=False).ids, 1]]
    monkeypatch.setattr(token_files, "REMEMBERED", 0)
    asked = []
    monkeypatch.setattr(encoder, "_learn", asked.extend)
    assert len(encoder.encode(pa.array(["été. 5."]), 1)) == 1 and not asked


def test_warc_round_trip(spark, tmp_path):
    pages = [(3, "http://a/ü?x y\r\nz", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (4, "u", ""),
             (5, "http://" + "long/" * 900, "x" * 300_000), (None, "http://c", "<p>é</p>"), (6, "d", "single")]
    warc.register(spark)
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.to_records(docs).write.format("warc").mode("append").save(str(tmp_path / "w"))
    read = spark.read.format("warc").load(str(tmp_path / "w"))
    rows = {r.page_id: r for r in read.collect()}
    kinds = {k: (r.record_type, r.refers_to) for k, r in rows.items()}
    assert kinds == {1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None),
                     4: ("revisit", 2), 5: ("response", None), 6: ("response", None)}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(payload), warc.digest(payload))
        assert rows[key].payload is None or bytes(rows[key].payload) == payload
    assert read.where("record_type = 'revisit' AND page_id > 3").count() == 1
    light = spark.read.format("warc").option("payloads", "false").load(str(tmp_path / "w"))
    assert light.where("payload IS NOT NULL").count() == 0 and light.count() == 7


def test_archives_of_other_programs(spark, tmp_path):
    # Made-up records, as a crawler writes them: no page ids, no lengths in the gzip headers.
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>\xc3\xa9</p>"
    heads = [("warcinfo", None, b"software: x\r\n"), ("response", "http://a/1", http), ("revisit", "http://a/2", b""),
             ("response", "http://a/3", b"HTTP/1.1 200 OK\r\n\r\n" + b"long" * 700_000)]
    with open(tmp_path / "crawl.warc.gz", "wb") as file:
        for kind, url, block in heads:
            lines = ["WARC/1.0", f"WARC-Type: {kind}", f"Content-Length:{len(block)}"]
            lines += [f"WARC-Target-URI: {url}", "Content-Type: application/http; msgtype=response"] if url else []
            file.write(gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
    warc.register(spark)
    read = spark.read.format("warc").load(str(tmp_path))
    rows = [(r.record_type, r.url, r.payload_bytes, r.payload and bytes(r.payload[:9])) for r in read.collect()]
    assert rows == [("warcinfo", None, 13, b"software:"), ("response", "http://a/1", 9, "<p>é</p>".encode()),
                    ("revisit", "http://a/2", None, None), ("response", "http://a/3", 2_800_000, b"longlongl")]
    assert [r.url for r in read.where("record_type = 'response' AND url = 'http://a/3'").collect()] == ["http://a/3"]


def test_warc_short_payloads_are_not_shared(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "page_id long, url string, html string")
    assert {r.record_type for r in warc.to_records(docs, least_bytes=2).collect()} == {"response"}
    assert warc.to_records(docs.limit(0)).count() == 0


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    texts = {k * 3: prose(k, 5 + k) + "\n\n" + prose(k + 50, 30) for k in range(60)}
    texts |= {9: None, 12: "", 15: texts[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.compare_with_edit(docs).collect()}
    order = sorted(texts)
    for here, following in zip(order, order[1:] + order[:1]):
        text, other = texts[here] or "", texts[following] or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert rows[here].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[here].n_chars == len(text)
    assert rows[0].fingerprint == rows[15].fingerprint and rows[9].near_next == 1.0
    assert len({r.fingerprint for r in rows.values()}) == 58
    assert rows[30].near_next < rows[30].near_edited < 1


def test_fingerprints_of_odd_rows(odd_docs):
    assert fingerprints.compare_with_edit(odd_docs).count() == odd_docs.count()
    assert fingerprints.compare_with_edit(odd_docs.where("doc_id IS NULL")).count() == 1
    assert fingerprints.compare_with_edit(odd_docs.limit(0)).count() == 0


def test_outlying_ids_leave_ranges_even(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 5)
    ids = [-2 ** 62, *range(100, 160), 2 ** 62]
    docs = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next(docs).collect()}
    assert found == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_edits_are_located(spark):
    rows = spark.createDataFrame([("One. Two.\nThree. Four.\nFive.", "One. Two.\nThree. 4.\nFive.")], "a string, b string")
    found = rows.select(fingerprints.tree("a").alias("a"), fingerprints.tree("b").alias("b")).select(
        fingerprints.edits("a", "b").alias("e")).first().e
    assert [(x.section, x.leaves) for x in found] == [(1, [1])]


def test_languages(spark, odd_docs):
    train = [(prose(k, 60), "xx") for k in range(20)]
    train += [(prose(k, 60).translate(str.maketrans("abcde", "mnopq")), "yy") for k in range(20)]
    model = language_id.train(spark.createDataFrame([*train, ("zz", None)], "text string, lang string"))
    rows = language_id.identify(odd_docs, model).collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert len(rows) == odd_docs.count() and found[1] == found[9] == "xx"
    assert found[4] == found[5] == found[8] == found[13] == "und"
    assert not any(map(language_id.has_letter, ("½ ²", "①", "_ 3", ""))) and language_id.has_letter("² é")
    assert all(0 <= r.score <= 1 for r in rows)
    empty = language_id.train(odd_docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(odd_docs, empty).collect()} == {"und"}


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    right, total = rows.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * total > 0


def test_quality_equals_a_plain_version(spark, odd_docs):
    rng = random.Random(7)
    texts = ["\n".join(" ".join(rng.choices(["a", "b#", "c", "|", "dé"], k=rng.randrange(9))) for _ in range(rng.randrange(20)))
             for _ in range(60)] + [r.text for r in odd_docs.collect()]
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in rows.collect():
        text = texts[r.doc_id] or ""
        words = [x.decode() for x in text.encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def test_url_rules_equal_a_plain_version(spark):
    rng = random.Random(9)
    hosts = ["com", "example.com", "www.example.com", "a.www.Example.com", "xexample.com", "net", "b.net", "org"]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/a', '/es/b', '/fr', '/fr/'])}"
            f"{rng.choice(['', '?q=/en/', '#x'])}" for _ in range(300)]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def best(url: str) -> str | None:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        fits = [x for x in rules if (slash + path).startswith("/" + x.split("/", 1)[1])
                and f".{host.lower()}".endswith("." + x.split("/")[0])]
        return max(fits, key=len, default=None)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge(pages).collect()
    assert [r.rule for r in sorted(rows, key=lambda r: r.page_id)] == [best(x) for x in urls]
    assert all(r.verdict == rules[r.rule] for r in rows if r.rule)
