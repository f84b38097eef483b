"""Spelling variants against a comparison of all pairs. All words are made up."""

import itertools
import random
import re
import zlib
from collections import Counter

from riskloom.llm import spelling_variants

SCHEMA = "doc_id long, text string, word string, n long"


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _by_force(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, len(near[word]), counts.get(form[word])


def _edited(rnd, word, letters):
    at = rnd.randrange(len(word))
    return rnd.choice([word[:at] + word[at + 1 :], word[:at] + rnd.choice(letters) + word[at:], word[:at] + rnd.choice(letters) + word[at + 1 :]])


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(7)
    words = {"".join(rnd.choices("abcé", k=rnd.randint(6, 9))) for _ in range(60)} | {"aaaaaaa", "aaaaaaaa", "ababab", "Bababa", "éèêëéè"}
    words |= {_edited(rnd, w, "abÿ") for w in sorted(words) for _ in range(3)}
    # Some words are far commoner than others, so that forms have forms.
    pool = [w for i, w in enumerate(sorted(words)) for _ in range(5 * 6 ** (i % 4))]
    rnd.shuffle(pool)
    rows = [(i, ", ".join(pool[at : at + 300]), "w", 1) for i, at in enumerate(range(0, len(pool), 300))]
    rows += [(None, "ababab ABABAB", None, None), (5000, None, "w", 1), (5001, "", "w", 1), rows[0], rows[0]]
    found = spelling_variants.group_variants(spark.createDataFrame(rows, SCHEMA))
    expected = sorted(_by_force(rows))
    assert [tuple(r) for r in found.orderBy("word").collect()] == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_every_word_one_edit_away_is_found(spark):
    words = ["".join(w) for n in (6, 7) for w in itertools.product("xy", repeat=n)]
    found = spelling_variants.near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    expected = {(a, b) for a in words for b in words if a != b and _one_edit(a, b)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_no_documents_give_no_rows(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
