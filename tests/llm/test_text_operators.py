"""Text operators against brute force, exact round trips and odd rows.

All texts are made up for the tests: random words, with copies, edits and toxic words put in on purpose.
"""

import json
import os
import random

import pytest

from riskloom.llm import (
    bpe,
    components,
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    quality,
    repeated_passages,
    tool_calls,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, `similarity` string, label string"
ODD = [(None, None), (7, ""), (7, "  \n"), (8, "é"), (8, "é"), (9, None), (None, "one two")]


def _words(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 8))) for _ in range(n)]


def _documents(spark, rows):
    """Rows (doc_id, text) with further columns, some named like what operators add."""
    return spark.createDataFrame([(i, t, "xx", "s", "l") for i, t in rows], SCHEMA)


def _long_rows():
    long = " ".join(_words(1, 6000))
    return [*ODD, (10, long), (11, long), (12, long[:-9])]


def test_connected_groups_take_the_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.node: r.label for r in components.connected_groups(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}


def _repeats_by_force(rows):
    def id_of(i):
        return repeated_passages.NO_ID if i is None else i

    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            window = data[at : at + 50]
            first[window] = min(first.get(window, id_of(i)), id_of(i))
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < id_of(i):
                gone[at : at + 50] = [True] * 50
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        yield i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)


def test_repeated_passages_match_brute_force(spark):
    rnd = random.Random(5)
    shared = [" ".join(_words(s, 30)) for s in range(6)]
    rows = [*ODD, (3, "ab" * 400), (4, "ab" * 300), (5, "x" * 49), (6, "x" * 50), (2, "x" * 51)]
    for i in range(20, 60):
        parts = [" ".join(_words(1000 + i, 25)), rnd.choice(shared)[: rnd.randint(40, 150)], " ".join(_words(2000 + i, 9)), rnd.choice(shared)]
        rows.append((i, " ".join(parts)))
    found = repeated_passages.remove_repeated_passages(_documents(spark, rows)).collect()
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found]
    assert sorted(got, key=repr) == sorted(_repeats_by_force(rows), key=repr)
    assert found[0].lang == "xx"


def test_near_duplicates_are_grouped_and_others_left(spark):
    words = _words(3, 300)
    edited = words[:150] + ["changed"] + words[151:]
    apart = words[:150] + _words(4, 150)
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(apart)), (4, " ".join(words).upper()), (1, " ".join(words)), *ODD]
    documents = _documents(spark, rows)
    classes = near_duplicates.near_duplicate_classes(documents).collect()
    assert len(classes) == len(rows)
    of = {r.doc_id: r.class_id for r in classes}
    assert (of[1], of[2], of[3], of[4], of[8]) == (1, 1, 3, 1, 8)
    kept = near_duplicates.keep_first_of_class(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect() if r.doc_id not in (7, 9, None)) == [
        (1, " ".join(words)),
        (3, " ".join(apart)),
        (8, "é"),
    ]


def test_near_duplicates_among_pages_of_one_template_are_all_found(spark):
    template = _words(5, 84)
    # Two pages that also share a heading are 0.82 similar, all others 0.75.
    pages = [(i, " ".join(template + _words(700 + i // 2, 4) + _words(900 + i, 9))) for i in range(240)]
    classes = near_duplicates.near_duplicate_classes(_documents(spark, pages)).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i // 2 * 2 for i in range(240)}


def test_short_texts_that_differ_by_one_word_are_near_duplicates(spark):
    rows = []
    for i in range(0, 120, 2):
        words = _words(5000 + i, 9 + i % 3)
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[1:] if i % 4 else words[:-1]))]
    # One more word inside a run of equal ones adds a shingle in the middle; 7 and 8 words are too unlike.
    rows += [(200, "x a a a a a a a y"), (201, "x a a a a a a a a y"), (202, "b c d e f g h"), (203, "b c d e f g h i")]
    classes = near_duplicates.near_duplicate_classes(_documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in classes} == {**{i: i // 2 * 2 for i in range(120)}, 200: 200, 201: 200, 202: 202, 203: 203}


def test_few_texts_beside_the_wanted_ones_are_moved(spark, monkeypatch):
    texts = _documents(spark, [(i if i % 7 else None, f"text {i}") for i in range(3000)])
    texts = texts.select("doc_id", "text", near_duplicates.text_key(texts["text"]).alias("text_key"))
    wanted = texts.where("endswith(text, '5')").drop("text")
    every = {r.text_key for r in wanted.collect()}
    kept = near_duplicates._likely_among(texts, wanted).collect()
    assert every <= {r.text_key for r in kept} and len(every) == 300 and len(kept) < 450
    # About one in 32 of the others stays. A full bitmap leaves nothing out, and nothing is kept when nothing is wanted.
    monkeypatch.setattr(near_duplicates, "MAX_FILTER_BITS", 1)
    assert near_duplicates._likely_among(texts, wanted).count() == 3000
    assert near_duplicates._likely_among(texts, wanted.where("false")).count() == 0


def test_benchmark_passages_are_found_inside_documents(spark):
    items = [" ".join(_words(50 + i, 12 + 5 * i)) for i in range(8)]
    rows = [(i, " ".join(_words(200 + i, 80)) + " " + items[i].title() + ", " + " ".join(_words(300 + i, 40))) for i in range(8)]
    rows += [(100 + i, " ".join(_words(400 + i, 150))) for i in range(8)] + _long_rows()
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    documents = _documents(spark, rows)
    found = decontamination.find_benchmark_passages(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(8)]
    assert decontamination.drop_leaking_documents(documents, benchmark).count() == len(rows) - 8


def test_all_fingerprints_within_the_radius_are_found():
    rnd = random.Random(8)
    import numpy as np

    shingles = [np.array([rnd.getrandbits(64) for _ in range(20)], np.uint64) for _ in range(50)]
    index = decontamination.ItemIndex(list(range(50)), shingles)
    for item in range(50):
        for flips in (0, 7, decontamination.RADIUS):
            near = index.fingerprints[item]
            for bit in rnd.sample(range(64), flips):
                near ^= 1 << bit
            expected = {i for i, f in enumerate(index.fingerprints) if (f ^ near).bit_count() <= decontamination.RADIUS}
            assert item in expected and index.within_radius(near, 20) == expected


def _vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = _vocabulary()
    with open(path, encoding="utf-8") as file:
        encoder = bpe.PairEncoder(file.read())
    library = Tokenizer.from_file(path)
    rnd = random.Random(2)
    texts = ["", " \x85", "Don't STOP <|endoftext|> now", "ΣΑΣ İx ½ 日本語 \x00", "a" * 3000, "inth" * 700]
    texts += ["".join(rnd.choice("abcdetinghsaeioulrn") for _ in range(n)) for n in (30, 400, 900) for _ in range(10)]
    for text in texts:
        ids = list(encoder.encode(text))
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:40]
        assert " ".join(encoder.decode_pieces(ids)) == library.decode(ids, skip_special_tokens=False)
    assert "".join(encoder.decode(encoder.encode("größe 日本 x"))) == "größe 日本 x "


def test_fingerprints_of_neighbours(spark):
    rows = [(i, " ".join(_words(500 + i, 300))) for i in range(12)] + ODD
    found = fingerprints.fingerprint_with_next(_documents(spark, rows)).collect()
    assert len(found) == len(rows)
    following = {r.doc_id: r for r in found if r.doc_id is not None and r.doc_id < 6}
    for i, r in following.items():
        text, after = rows[i][1], rows[i + 1][1]
        half = len(text) // 2
        assert r.edited == text[: len(text) - half] + after[:half]
        assert 0.2 < r.near_edited < 0.9 and r.near_next < 0.2
    assert fingerprints.fingerprint_with_next(_documents(spark, [])).count() == 0


def test_languages_by_words_then_by_parts(spark):
    rnd = random.Random(4)
    stems = {"aa": ["kalo", "mira", "tesu"], "bb": ["wrix", "ptoz", "grum"]}
    rows = [(i, " ".join(rnd.choice(stems[x]) + rnd.choice(["", "a", "x"]) for _ in range(30)), x) for i in range(60) for x in stems]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "mira kalo"), (2, "grumptoz wrixgrum"), (3, "12 - 3"), (4, None), (5, "")]
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(_documents(spark, asked), model).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_grades_keep_their_order_and_reject_junk(spark):
    good = [(i, " ".join(_words(i, 60))) for i in range(60)]
    junk = [(100 + i, "!! ".join(_words(100 + i, 60)).upper()) for i in range(60)]
    ratings = spark.createDataFrame([(i, 2 if i % 2 else 1) for i, _ in good] + [(i, 0) for i, _ in junk] + [(None, 1)], "doc_id long, grade int")
    documents = _documents(spark, good + junk)
    model = quality.learn_grades(documents, ratings)
    assert list(model.thresholds) == sorted(model.thresholds)
    found = {r.doc_id: r.good_enough for r in quality.grade_documents(documents, model, 1).collect()}
    assert all(found[i] > 0.5 for i, _ in good) and all(found[i] < 0.5 for i, _ in junk)
    assert quality.learn_grades(documents, ratings.limit(0)) is None


def _insulting(rnd, common, toxic):
    words = [rnd.choice(common) for _ in range(120)]
    for _ in range(6 * toxic):
        words[rnd.randrange(120)] = rnd.choice(["blorgface", "snotwaffle", "grimbucket"])
    return " ".join(words)


@pytest.mark.parametrize("in_order", [False, True])
def test_toxic_passages_raise_the_score(in_order):
    rnd = random.Random(6)
    common = _words(9, 400)
    labels = [i % 2 for i in range(300)]
    labels = sorted(labels) if in_order else labels
    model = toxicity.fit_toxicity([_insulting(rnd, common, x) for x in labels], labels)
    distance = toxicity.CompressionDistance(model.ordinary, model.toxic)
    right = sum((distance.summary(_insulting(rnd, common, x)) @ model.weights > 0) == bool(x) for x in labels)
    assert right > 0.9 * len(labels)


def test_toxicity_is_learnt_when_one_label_is_far_commoner(spark):
    rnd = random.Random(8)
    common = _words(9, 400)
    rows = [(i, _insulting(rnd, common, int(i % 10 == 0))) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int")
    documents = _documents(spark, rows)
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels, per_class=120)).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 10 == 0) for row in scored) > 0.95 * len(rows)


def test_addresses_rules_and_parts(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x/")]
    urls = ["HTTP://B.A.ORG/x/1?q=/y", "https://ba.org/x/", "http://org?x", None, "no scheme/x", "s://h#f", "https://z.org/p://q/#r"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found[0] == ("b.a.org", "/x/1", "a.org/x/", "block")
    assert found[1] == ("ba.org", "/x/", "org/", "allow")
    assert [found[i][:3] for i in (2, 3, 4, 5)] == [("org", "", None), ("", "", None), ("", "", None), ("h", "", None)]
    assert found[6][:3] == ("z.org", "/p://q/", "org/")


def test_tool_calls_whose_identifiers_start_anew_in_each_conversation_are_kept(spark):
    calls = [(conv, f"call_{i}", f"call_{i - 1}" if i > 1 else None, "t", "{}") for conv in (1, 2, None) for i in (1, 2)]
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([(1, "call_1", "one"), (None, "call_1", "two")], "conv_id long, call_id string, result string")
    found = tool_calls.link_tool_calls(frame, results, {"t": {}}).collect()
    assert sorted((r.conv_id or 0, r.call_id, r.step) for r in found) == [(conv, f"call_{i}", i - 1) for conv in (0, 1, 2) for i in (1, 2)]
    assert {r.conv_id: json.loads(r.message)["result"] for r in found if r.answered} == {1: "one", None: "two"}


def test_tool_calls_are_ordered_and_checked(spark):
    schema = {"t": {"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"]}}
    calls = [(1, f"c{i}", f"c{i - 1}" if i else None, "t", '{"n": %d}' % i) for i in range(9)]
    calls += [(2, "x", "y", "t", '{"n":"1"}'), (2, "y", "x", "t", "{"), (3, "z", "gone", "u", "{}"), (3, None, None, "t", "{}"), calls[0]]
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([(1, "c1", "é"), (1, "c1", "é"), (1, None, "r")], "conv_id long, call_id string, result string")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(frame, results, schema).collect()}
    assert [found[f"c{i}"].step for i in range(9)] == list(range(9))
    assert (found["x"].step, found["y"].step, found["z"].step) == (None, None, 0)
    assert found["c1"].message == '{"arguments":{"n":1},"id":"c1","result":"é","tool":"t"}' and found["c1"].answered
    assert (found["x"].errors, found["y"].errors, found["z"].errors) == (["$.n: not of type integer"], ["$: not JSON"], ["unknown tool"])


def test_arguments_that_json_cannot_hold_are_reported(spark):
    # Made up for the test: what models write when they go astray.
    written = ['{"n":NaN}', '{"n":1e999}', r'{"n":"\ud800"}', "[" * 100_000, '{"n":null}', '{"n":2}', '{"n":"x"}', None]
    frame = spark.createDataFrame([(1, f"c{i}", None, "t", a) for i, a in enumerate(written)], "conv_id long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, result string")
    schema = {"t": {"type": "object", "properties": {"n": {"type": ["integer", "null"]}}}}
    found = {r.call_id: r for r in tool_calls.link_tool_calls(frame, results, schema).collect()}
    wrong = {i: ["$: not JSON"] for i in (0, 1, 2, 3, 7)} | {4: [], 5: [], 6: ["$.n: not of type integer or null"]}
    assert {i: found[f"c{i}"].errors for i in range(len(written))} == wrong
    assert all(json.loads(r.message)["id"] == r.call_id for r in found.values())
