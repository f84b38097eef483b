"""Divergence of sources against whole numbers worked out in plain Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from riskloom.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, count long, term string"


def _lowered(term: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)


def _by_force(rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        found = [_lowered(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        group = (lang or "", source or "")
        groups.add(group)
        counts[group].update(found)
        documents[group[0]].update(set(found))

    def price(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 10]
        sources = [s for other, s in groups if other == lang]
        used = {s: [counts[lang, s][t] for t in kept] for s in sources}

        def shares(counted, size=len(kept)):
            return [1 + 10**9 * (n + 2) // (sum(counted) + 2 * size) for n in counted]

        share = {s: shares(used[s]) for s in sources}
        whole = shares([sum(n) for n in zip(*used.values(), strict=True)])
        for s in sources:
            pairs = [(o, sum(map(price, share[s], share[o]))) for o in sources if o != s]
            terms = [(t, price(p, q)) for t, n, p, q in zip(kept, used[s], share[s], whole, strict=True) if n and p > q]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                yield from ((lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1))


def _rows():
    rnd = random.Random(3)
    words = ["the", "The", "zebra", "école", "ÉCOLE", "straße", "日本", "x1y", "don't", "a_b", "İx", " z", "om\x7fen", *map("w{}q".format, "abcdefgh")]
    rows = []
    for i in range(160):
        lang, source = rnd.choice(["aa", "aa", "bb", None]), rnd.choice(["s1", "s1", "s1", "s2", "é", None])
        rows.append((i, " ".join(rnd.choices(words, range(1, len(words) + 1), k=rnd.randint(0, 40))), lang, source, 1, "t"))
    rows += [(900, None, "aa", "empty", 1, "t"), (901, "", "cc", "one", 1, "t"), (902, "rare words", "cc", "two", 1, "t")]
    return [*rows, rows[0], rows[0], (None, "the the", "bb", "s2", None, None)]


def test_divergences_and_marking_terms_equal_whole_number_arithmetic(spark):
    rows = _rows()
    found = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(_by_force(rows))


def test_slices_of_the_vocabulary_add_up(spark, monkeypatch):
    rows = _rows()
    monkeypatch.setattr(source_divergence, "TERMS_PER_SLICE", 3)
    found = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == sorted(_by_force(rows))


def test_no_documents_give_no_rows(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
