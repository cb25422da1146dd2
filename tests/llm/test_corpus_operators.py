"""Corpus operators against plain Python on small rows, odd ones included.

All texts here are made up for the tests.
"""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from rostermill.llm import (fingerprints, licenses, mixing, near_dedup, packing, quality_rules, substring_dedup,
                            token_counts, toxicity, warc)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    pick = random.Random(seed)
    return [pick.choice("abcdefgh") + pick.choice("aeiou") + pick.choice("klmnprst") for _ in range(n)]


def texts():
    """Copies, near copies, a shared passage, blank, short and very long texts."""
    base, passage = words(120, 1), words(40, 2)
    near = base.copy()
    near[60] = "changed"
    return [None, "", " \n\t ", "one", "two words", " ".join(base), " ".join(base), " ".join(near),
            " ".join(words(30, 3) + passage + words(30, 4)), " ".join(words(25, 5) + passage),
            " ".join(passage + passage), "Ünïcode – İ K text here " * 3, " ".join(words(20_000, 6)),
            "same line\nsame line\n\n|#* x", "MIT License. The Apache  license; GNU General Public License, general public license"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def odd(spark, docs):
    """Also a missing id, repeated rows, and columns named like the operators' own."""
    more = spark.createDataFrame([(None, "no id here", None, None, None), (5, texts()[5], "en", "a", 1)], COLUMNS)
    return docs.union(more).selectExpr("*", "1 AS size", "2 AS label", "3 AS id", "4 AS same", "5 AS row", "6 AS band")


def shingles(text, width):
    found = (text or "").encode().lower().split()
    width = min(width, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if width else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {i: shingles(t, 2) for i, t in enumerate(texts())}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = {k: min(root[a], root[b]) if r in (root[a], root[b]) else r for k, r in root.items()}
    got = {r.id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_long_chains_and_stars_form_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)]
    found = near_dedup.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == 101 and len({r.label for r in found}) == 2


def test_repeated_passages_equal_window_scan(docs):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(found, gone) if not g)
        want[i] = (len(found), sum(gone), hashlib.sha256(kept).hexdigest())
    rows = substring_dedup.remove_repeats(docs).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    assert want[10][1] > 0


def test_frequent_anchors_are_spread(docs, monkeypatch):
    whole = {r.id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()}
    monkeypatch.setattr(substring_dedup, "SPREAD_ABOVE", 1)
    assert {r.id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == whole


def test_index_finds_first_occurrences():
    symbols = np.append(np.random.default_rng(3).integers(1, 4, 400), 0)
    starts = np.arange(395)
    want = [next(p for p in range(395) if (symbols[p:p + 5] == symbols[s:s + 5]).all()) for s in starts]
    assert substring_dedup.WordIndex(symbols, 5).earliest(symbols, starts, 5).tolist() == want


def test_packing_holds_every_token_once(docs):
    pieces = packing.cut_documents(docs, os.environ["TOKENIZER_DIR"])
    rows = packing.pack_pieces(pieces).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in mine) == np.array(ids, dtype="<u4").tobytes()
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_packing_of_very_long_blank_runs(spark):
    blanks = "a" + " " * 2_000_000 + "b"
    rows = packing.cut_documents(spark.createDataFrame([(1, blanks)], "doc_id long, text string"),
                                 os.environ["TOKENIZER_DIR"]).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = tokenizer.encode(blanks, add_special_tokens=False).ids + [1]
    assert b"".join(r.ids for r in rows) == np.array(ids, dtype="<u4").tobytes()


def test_patterns_meet_demand_with_little_waste():
    demand = np.random.default_rng(5).integers(0, 9_000, 64) // np.arange(1, 65) ** 2
    patterns = packing.solve_patterns(demand)
    sizes = np.arange(1, 65)
    assert (sum(p * n for p, n in patterns) == demand).all() and all((p * sizes).sum() <= 64 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.01 * (demand * sizes).sum() / 64 + 1


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), f"s{i % 5}" if i % 5 else None) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.plan_mix(table).selectExpr("row.source", "size", "source_size", "target", "copies").collect()
    targets = {r.source: (r.source_size, r.target) for r in planned}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert all(t <= 2 * s for s, t in targets.values()) and max(r.copies for r in planned) <= 2
    for source, (_, target) in targets.items():
        assert sum(r.size * r.copies for r in planned if r.source == source) == pytest.approx(target, rel=0.1)


def test_fingerprints_match_plain_winnowing(spark, docs):
    row = docs.filter("doc_id = 10").select(fingerprints.fingerprint(docs.text).alias("f")).first()
    found = texts()[10].split()
    hashes = [spark.range(1).selectExpr(f"xxhash64({', '.join(repr(w) for w in found[i:i + 4])}) AS h").first().h
              for i in range(0, 12)]
    chosen = {min(range(i, i + 6), key=lambda k: (hashes[k], -k)) for i in range(7)}
    assert {-p.back for p in row.f if -p.back < 7} == {c for c in chosen if c < 7}


def test_next_text_follows_ids_across_blocks(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 4)
    table = docs.filter("text IS NOT NULL AND doc_id <> 7").selectExpr("doc_id AS id", "text")
    rows = sorted(fingerprints.with_next_text(table).collect())
    assert [r.next_text for r in rows] == [r.text for r in rows[1:] + rows[:1]]


def test_next_text_where_ids_lie_far_apart(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 3)
    monkeypatch.setattr(fingerprints, "BLOCK_GROUPS", 4)
    ids = [-2 ** 63, -9 * 10 ** 18, *range(40), 10 ** 9, 9 * 10 ** 18, 2 ** 63 - 1]
    table = spark.createDataFrame([(i, f"text {i}") for i in ids], "id long, text string")
    rows = sorted(fingerprints.with_next_text(table).collect())
    assert [r.next_text for r in rows] == [r.text for r in rows[1:] + rows[:1]]
    assert table.select(fingerprints.id_blocks(table)).distinct().count() > 8


def test_license_places(docs):
    rows = {r.id: r for r in licenses.scan_licenses(docs).collect()}
    named = rows[14]
    assert (named.n_base, named.first_word, named.last_word, named.base_labels) == (4, 0, 9, "apache,gpl,mit")
    assert named.score == 1.0 and rows[0].n_words == 0 and rows[3].labels == ""
    for i, text in enumerate(texts()):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        assert rows[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))


def test_text_statistics_equal_plain_counts(docs):
    for r in quality_rules.text_statistics(docs.select("doc_id", "text")).collect():
        text = texts()[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(found, found[1:], found[2:]))
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_are_learned_and_precise():
    pick = np.random.default_rng(7)
    values = {"a": pick.random(3000), "b": pick.random(3000)}
    bad = (values["a"] > 0.8) & (values["b"] <= 0.5)
    found = np.zeros(3000, dtype=bool)
    for rule in quality_rules.learn_rules(values, bad):
        found |= quality_rules._covers(rule, values)
    assert (found == bad).mean() > 0.98
    assert quality_rules.learn_rules(values, np.zeros(3000, dtype=bool)) == []


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, " ".join(words(60, i) + (["grumblefoul"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = table.filter("doc_id >= 400").withColumn("score", toxicity.toxicity_score(model, table.text)).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.97
    empty = toxicity.fit_toxicity(table.select("doc_id", "text"), table.limit(0))
    assert table.limit(3).select(toxicity.toxicity_score(empty, table.text).alias("s")).distinct().collect()[0].s == 0.5


def test_token_counts_equal_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram(token_counts.load_vocabulary(path), unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    for r in token_counts.count_tokens(docs, path).collect():
        assert r.n_tokens == len(tokenizer.encode(texts()[r.doc_id] or "", add_special_tokens=False).ids)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é</p>\r\n\r\n"), (2, None, "<p>é</p>\r\n\r\n"), (3, "u", None), (4, "u", ""),
             (5, "u", "WARC/1.1\r\n" * 50_000), (None, "u", "<p>é</p>\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumnRenamed("url", "url")
    warc.write_archives(table, f"{tmp_path}/streams")
    index = warc.normalize_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/members")
    assert sum(r.records for r in index.collect()) == 6
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/members").collect()}
    for key, _, html in pages:
        data = (html or "").encode()
        assert got[key].payload_bytes == len(data)
        assert got[key].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(got[key].payload) == (data if got[key].record_type == "response" else b"")
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: 2}
    # Every member stands alone.
    archive = next(p for p in (tmp_path / "members").iterdir() if p.name.endswith(".warc.gz"))
    offset, length = map(int, (archive.parent / f"{archive.name}.idx").read_text().split("\n")[0].split("\t"))
    assert zlib.decompress(archive.read_bytes()[offset:offset + length], wbits=31).startswith(b"WARC/1.1")
    # Every record has a name of its own, and revisits say what they have in common with their response.
    heads = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "members").glob("*.warc.gz"))
    assert len(set(re.findall(rb"WARC-Record-ID: <urn:\w+:[\w-]+>", heads))) == 6
    assert heads.count(b"WARC-Profile: http://netpreserve.org/") == heads.count(b"WARC-Type: revisit") == 3


OPERATORS = {
    "near": lambda d: near_dedup.near_duplicates(d), "passages": lambda d: substring_dedup.remove_repeats(d),
    "mix": lambda d: mixing.plan_mix(d), "mixed": lambda d: mixing.mix_sources(d),
    "pack": lambda d: packing.pack_pieces(packing.cut_documents(d, os.environ["TOKENIZER_DIR"])),
    "licenses": lambda d: licenses.scan_licenses(d),
    "statistics": lambda d: quality_rules.text_statistics(d.select("doc_id", "text")),
    "fingerprints": lambda d: fingerprints.with_next_text(d.selectExpr("doc_id AS id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    got = OPERATORS[name](odd).count()
    assert got >= odd.count() if name == "pack" else got == odd.count() or name == "mixed"
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_pipeline_steps_keep_the_columns(spark, odd, tmp_path):
    labels = spark.createDataFrame([(5, 0, 1), (8, 1, 1), (9, 0, 1)], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table = odd
    for _, step in corpus_pipeline.STAGES[:-1]:
        table = step(spark, table, str(tmp_path))
        assert table.columns == odd.columns
    assert corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).count() > 0


@pytest.mark.parametrize("labels", [[], [(5, None), (None, 1)], [(999, 1), (998, 0)], [(5, 1), (8, 1)]],
                         ids=["empty", "nulls", "unknown ids", "one label only"])
def test_labels_that_teach_nothing_drop_nothing(spark, docs, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect(), key=str) == sorted(docs.collect(), key=str)


@pytest.mark.parametrize("step", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages])
def test_repeated_ids_lose_copies_but_no_unique_text(spark, step):
    passage, own = words(40, 21), [words(60, 30 + k) for k in range(4)]
    rows = [(1, own[0] + passage), (2, own[1]), (2, own[2] + passage), (3, own[1]), (None, own[3]), (None, own[0] + passage), (4, [])]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    cut = step is corpus_pipeline.drop_repeated_passages
    want = [(1, own[0] + passage), (2, own[1]), (2, own[2] + passage * (not cut)), (None, own[3]), (4, [])]
    for loaded in (table, table.union(table)):
        got = [(r.doc_id, r.text.split()) for r in step(spark, loaded, "").collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_cut_texts_keep_their_layout(spark):
    passage = " ".join(words(30, 41))
    rows = [(1, passage), (2, f"\tdef f():\n\n        é = 1\n{passage}\n    return  é\n"), (3, f"{passage}\n\n  end"),
            (4, f"a  b\n {passage}"), (5, f" {passage}\n")]
    cut = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.kept_text for r in cut} == {
        1: None, 2: "\tdef f():\n\n        é = 1\n\n    return  é\n", 3: "\n\n  end", 4: "a  b\n ", 5: ""}
