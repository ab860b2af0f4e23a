"""Corpus operations against brute-force readings of small made-up tables."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np

import corpus_pipeline
from ledgerline.llm import corpus_jobs
from ledgerline.llm.decontamination import benchmark_hits
from ledgerline.llm.licenses import licence_places
from ledgerline.llm.neighbours import nearest_neighbours
from ledgerline.llm.packing import WordTokenizer, pack_documents
from ledgerline.llm.packing_plan import plan_windows
from ledgerline.llm.personal_data import _automaton, find_personal_data, personal_data_spans
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.repeated_lines import repeated_spans
from ledgerline.llm.secrets import hide_secrets, secret_spans
from ledgerline.llm.similar_texts import similar_groups
from ledgerline.llm.url_rules import judge_urls
from ledgerline.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, words string"  # a further column named like an inner one


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "en", None) for i, text in enumerate(texts)], DOCS)


def _words(seed, count):
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, count)]


def test_similar_groups_agree_with_all_pairs(spark):
    base = _words(1, 120)
    texts = [None, "", "one two", "One  TWO", " ".join(base), " ".join(base)]
    for seed in range(30):  # near copies with up to nine changed words
        copy, rng = list(base), np.random.default_rng(seed)
        for place in rng.integers(0, len(base), seed % 10):
            copy[place] = f"new{seed}-{place}"
        texts.append(" ".join(copy))
    texts += [" ".join(_words(100 + n, 60) + base[:20]) for n in range(10)]  # a shared passage
    texts.append(" ".join(_words(7, 20_000)))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        width = min(4, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r["id"]: (r["n_shingles"], r["group"]) for r in similar_groups(_docs(spark, texts), 4, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_benchmark_hits_cover_exact_spans(spark):
    item = _words(3, 30)
    texts = [None, "", " ".join(_words(4, 50) + item[5:20] + _words(5, 50)), " ".join(item[:9]), "a Short, item b"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "short item"), (3, None)], "item_id long, text string")
    rows = {r["id"]: r for r in benchmark_hits(_docs(spark, texts), items).collect()}
    assert [(s["start"], s["end"]) for s in rows[2]["spans"]] == [(50, 65)] and rows[2]["items"] == ["1"]
    assert [(s["start"], s["end"]) for s in rows[4]["spans"]] == [(1, 3)] and rows[4]["items"] == ["2"]
    assert not rows[0]["spans"] and not rows[1]["spans"] and not rows[3]["spans"]


def test_url_rules_prefer_the_longest(spark):
    rules = spark.createDataFrame(list(corpus_jobs.URL_RULES), "rule string, verdict string")
    urls = {1: "https://A.Example.org/es/1", 2: "http://x.com/de/?q", 3: "http://example.org/en/12", 4: None, 5: "no scheme",
            6: "http://a.org?x", 7: "http://b.org/es/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert found == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.com", "/de/", "com/de/", "block"),
                     3: ("example.org", "/en/12", "example.org/en/1", "block"), 4: ("", "", None, "allow"),
                     5: ("", "", None, "allow"), 6: ("a.org", "", None, "allow"), 7: ("b.org", "/es/", "org/", "allow")}


def test_licence_places(spark):
    texts = [None, "Plain words", "x All rights  reserved. y", "under the GNU General Public License; CC-BY", "rights all reserved"]
    rows = {r["id"]: r for r in licence_places(_docs(spark, texts)).collect()}
    assert [(p["start"], p["label"]) for p in rows[2]["places"]] == [(1, "reserved")]
    assert [(p["start"], p["label"]) for p in rows[3]["places"]] == [(3, "gpl"), (6, "cc-by")]
    assert not rows[0]["places"] and not rows[1]["places"] and not rows[4]["places"]


def test_secrets_and_random_strings(spark):
    # credentials made up for the test
    rng = np.random.default_rng(5)
    signs = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    drawn = ["".join(rng.choice(signs, 40)) + "7" for _ in range(40)]
    plain = ["".join(rng.choice(["the", "ing", "ion", "ess", "ent"], 7)) for _ in range(400)]
    texts = [None, "", 'é password: "abcdefghijkl"', "token=short", "é " + " ".join(plain), *[f"see {d} now" for d in drawn]]
    rows = {r["id"]: [tuple(s) for s in r["spans"]] for r in secret_spans(_docs(spark, texts)).collect()}
    assert rows[0] == rows[1] == rows[3] == rows[4] == []
    assert rows[2] == [("assign", 2, 25)]
    assert sum(rows[n] == [("random", 4, 45)] for n in range(5, 45)) > 30
    hidden = {r["doc_id"]: r["text"] for r in hide_secrets(_docs(spark, texts)).collect()}
    assert hidden[2] == 'é [secret]"' and hidden[0] is None and hidden[3] == "token=short"


def test_random_strings_are_judged_by_themselves(spark):
    # keys and page names made up for the test
    rng = np.random.default_rng(6)
    keys = ["".join(rng.choice(list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"), 40)) for _ in range(20)]
    parts = ["how", "to", "paint", "your", "garden", "fence", "before", "winter", "cheap", "bicycle", "repair", "guide"]
    slugs = ["-".join([*rng.choice(parts, 7), str(n)]) for n in range(1000)]
    alone = {r["id"]: r["spans"] for r in secret_spans(_docs(spark, keys)).collect()}
    among = {r["id"]: r["spans"] for r in secret_spans(_docs(spark, [*keys, *slugs])).collect()}
    assert sum(len(spans) for spans in alone.values()) >= 18
    assert all(among[n] == alone[n] for n in alone) and sum(len(among[n]) for n in range(20, 1020)) <= 10


def test_personal_data_boundaries(spark):
    # addresses and numbers made up for the test
    texts = [None, "é a.b@c.example.org, 10.0.0.1 10.0.0.999", "4111 1111 1111 1111 and +1 (202) 555-0100.", "@x a@b"]
    rows = {r["id"]: [tuple(s) for s in r["spans"]] for r in personal_data_spans(_docs(spark, texts)).collect()}
    assert rows == {0: [], 1: [("email", 2, 19), ("ip", 21, 29)], 2: [("card", 0, 19), ("phone", 24, 41)], 3: []}


def test_account_numbers_end_at_their_country_s_length():
    # well-known sample numbers, no real accounts
    for before, number, after in (("IBAN ", "DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"), ("IBAN: ", "DE89370400440532013000", " Thanks"),
                                  ("IBAN ", "GB82 WEST 1234 5698 7654 32", "."), ("IBAN ", "NO93 8601 1117 947", " 2 days")):
        found = find_personal_data(before + number + after, _automaton())
        assert (len(before), 4, len(before) + len(number)) in found
    assert not [kind for _, kind, _ in find_personal_data("IBAN DE893704004405320130009", _automaton()) if kind == 4]


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((400, 16)).astype("float32")
    vectors[10:40] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table["vec_id"] % 50 == 0).orderBy("query_id", "rank").collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 400, 50):
        near = [i for i in np.lexsort((range(400), -np.round(unit @ unit[query], 12))) if i != query][:5]
        hits += len(set(near) & {r["id"] for r in found if r["query_id"] == query})
    assert len(found) == 40 and hits >= 36
    assert [r["id"] for r in found if r["query_id"] == 0] == [10, 11, 12, 13, 14]


def test_plan_places_every_piece():
    counts = np.random.default_rng(3).integers(0, 50, 129)
    counts[0] = 0
    plan = plan_windows(counts, 128)
    used = sum(times * np.bincount(mix, minlength=129) for mix, times in plan)
    assert (used == counts).all() and all(sum(mix) <= 128 for mix, _ in plan)


def test_packed_pieces_hold_all_ids(spark):
    from tokenizers import Tokenizer
    file = corpus_jobs.word_tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    texts = [None, "", "Hello, WORLD!! it's 12 é x\x1cy", " ".join(_words(9, 5000)), "ΟΔΟΣ, ΟΔΟΣ",
             "İ, don't! ÀB,. a<|endoftext|>b"]
    rng = np.random.default_rng(12)
    texts += ["".join(rng.choice(list("abAB,.!?-;:'İßéΣς̇ \t\n\u0085漢1٣"), rng.integers(1, 25))) for _ in range(300)]
    pieces = pack_documents(_docs(spark, texts), file).orderBy("id", "start").collect()
    for number, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for piece in (p for p in pieces if p["id"] == number):
            some = np.array(ids[at:at + piece["length"]], dtype="<u4").tobytes()
            assert piece["start"] == at and piece["ids_crc32"] == zlib.crc32(some)
            at += piece["length"]
        assert at == len(ids)
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == filled.get(piece["sequence_id"], 0)
        filled[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(filled.values()) <= 2048


def test_tokenizers_that_keep_spaces_encode_whole_texts():
    from tokenizers import Tokenizer
    file = os.path.join(os.path.dirname(corpus_jobs.word_tokenizer_file()), "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as definition:
        ids = WordTokenizer(definition.read()).ids("Two words,  and More")
    assert np.frombuffer(ids, dtype="<u4").tolist() == Tokenizer.from_file(file).encode("Two words,  and More").ids


def test_quality_tells_shouted_text_from_trusted(spark):
    rng = np.random.default_rng(8)
    plain = [" ".join(rng.choice(["the", "house", "stands", "near", "a", "river", "and", "trees"], 60)) for _ in range(60)]
    docs = _docs(spark, [*plain, plain[0].upper().replace(" ", "!! "), None, ""])
    trusted = spark.createDataFrame([(i,) for i in range(50)], "doc_id long")
    keep = {r["id"]: r["keep"] for r in judge_quality(docs, trusted).collect()}
    assert all(keep[i] for i in range(60)) and not keep[60] and not keep[61] and not keep[62]


def test_quality_tells_letters_of_any_script_apart(spark):
    rng = np.random.default_rng(10)
    plain = [" ".join(rng.choice(["дом", "стоит", "у", "реки", "и", "леса"], 60)) for _ in range(60)]
    other = "".join(chr(ord(sign) + 8) if sign != " " else sign for sign in plain[0])  # no words, made up for the test
    trusted = spark.createDataFrame([(i,) for i in range(50)], "doc_id long")
    keep = {r["id"]: r["keep"] for r in judge_quality(_docs(spark, [*plain, other]), trusted).collect()}
    assert all(keep[i] for i in range(60)) and not keep[60]


def test_quality_rejects_one_insult_in_a_long_text(spark):
    rng = np.random.default_rng(9)  # texts and insults made up for the test
    plain = [list(rng.choice(["the", "house", "stands", "near", "a", "river", "and", "trees"], 80)) for _ in range(160)]
    for number in range(80):
        plain[number][40] = ["blockhead", "nitwit"][number % 2]
    docs = _docs(spark, [" ".join(text) for text in plain])
    toxic, trusted = (spark.createDataFrame([(i,) for i in ids], "doc_id long") for ids in (range(60), range(80, 140)))
    keep = {r["id"]: r["keep"] for r in judge_quality(docs, trusted, toxic).collect()}
    assert not any(keep[i] for i in range(80)) and all(keep[i] for i in range(80, 160))


def test_repeated_passages_keep_their_first_place(spark):
    line = "One two three four five six seven eight."
    texts = [None, "", f"é start\n{line}\nshort line", f"short line\n{line.upper()}  {line}", "nothing here"]
    rows = {r["id"]: [tuple(s) for s in r["spans"]] for r in repeated_spans(_docs(spark, texts)).collect()}
    assert rows == {0: [], 1: [], 2: [], 3: [(0, 10), (11, 51), (51, 93)], 4: []}


def test_short_sentences_go_with_the_passage_around_them(spark):
    passage = "One two three four five six seven eight. Nine ten. Eleven twelve thirteen fourteen fifteen sixteen seventeen now."
    texts = [f"Alpha beta. {passage} Gamma.", f"Delta. {passage} Epsilon zeta.", "Nine ten. Other words stand here. Nine ten."]
    rows = {r["id"]: [texts[r["id"]][s["start"]:s["end"]].strip() for s in r["spans"]]
            for r in repeated_spans(_docs(spark, texts)).collect()}
    assert rows == {0: [], 1: [part.strip() + "." for part in passage.split(".")[:3]], 2: []}


def test_short_lines_and_edges_of_passages_repeat(spark):
    texts = ["Released under the MIT License.\nSome words of the first text.", "Other words open this one.\nReleased under the MIT License.",
             "Nine ten. One two three four five six seven eight. Alpha.", "Nine ten. One two three four five six seven eight. Beta."]
    rows = {r["id"]: [texts[r["id"]][s["start"]:s["end"]].strip() for s in r["spans"]]
            for r in repeated_spans(_docs(spark, texts)).collect()}
    assert rows == {0: [], 1: ["Released under the MIT License."], 2: [], 3: ["Nine ten.", "One two three four five six seven eight."]}


def test_short_repeated_runs_can_stay(spark):
    lines = [f"{n} two three four five six seven eight nine ten." for n in ("One", "Another", "Third")]
    texts = ["\n".join(lines), f"New words.\n{lines[0]}\n{lines[1]}\nOther words.\n{lines[2]}", lines[1], f"Start. {lines[0]}\n\n{lines[2]}"]
    rows = {r["id"]: [texts[r["id"]][s["start"]:s["end"]].strip() for s in r["spans"]]
            for r in repeated_spans(_docs(spark, texts), least_run=20).collect()}
    assert rows == {0: [], 1: lines[:2], 2: [], 3: [lines[0], lines[2]]}


def test_clean_documents_without_an_id_stay(spark, scratch_dir):
    item = " ".join(_words(11, 20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame([(None, "a clean text"), (None, ""), (None, item), (7, "another text"), (7, item)], "doc_id long, text string")
    docs = docs.selectExpr("*", "'en' as lang")
    good = corpus_pipeline.keep_good_text(spark, docs, scratch_dir)
    assert sorted(r["text"] for r in good.collect()) == sorted(["a clean text", item, "another text", item])
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir)
    assert sorted(r["text"] for r in clean.collect()) == ["", "a clean text", "another text"]


def test_one_of_each_group_stays_whatever_the_ids(spark, scratch_dir):
    copy, other = " ".join(_words(13, 40)), " ".join(_words(14, 40))
    rows = [(5, copy), (3, copy + " more"), (3, other), (None, "a text without id"), (None, "a text without id"), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    expected = [row for row in set(rows) if row != (3, copy + " more")]  # its id is repeated, so the copy with id 5 stays
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))


def test_all_stages_from_documents_to_windows(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), small_dir).count() == 0, name
    packed = corpus_pipeline.run(spark, small_dir).collect()
    kept = {r["doc_id"] for r in packed}
    assert 0 < len(kept) < docs.count()
    texts = [r["text"] for r in docs.collect() if r["doc_id"] in kept]
    assert len(texts) == len(set(texts)) and None not in texts
    for doc in kept:
        pieces = sorted((r["start"], r["length"], r["doc_tokens"]) for r in packed if r["doc_id"] == doc)
        assert sum(length for _, length, _ in pieces) == pieces[0][2]


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_groups(docs), repeated_spans(docs), benchmark_hits(docs, items), licence_places(docs), secret_spans(docs),
                   personal_data_spans(docs), pack_documents(docs, corpus_jobs.word_tokenizer_file()),
                   judge_quality(docs, docs.select("doc_id"))):
        assert result.count() == 0
