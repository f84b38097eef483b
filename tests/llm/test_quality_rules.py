"""Text statistics against plain Python, and outliers among documents made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa

from riskloom.llm import quality_rules
from riskloom.llm.text_arrays import texts_of

SCHEMA = "doc_id long, text string, lang string, source string, team string, distance int"


def _by_force(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    earlier, again = set(), 0
    for line in text.split("\n"):
        again += bool(line.strip(" \t\n\v\f\r")) and line in earlier
        earlier.add(line)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated)


def test_statistics_equal_plain_counts():
    rnd = random.Random(1)
    pieces = ["a", "bé", "日本", "#", "$%", "\n", "\n", " ", "\t", "\r", "\x0b", "\xa0", "\x85", "\x1f", "c d e f g h i j", "\nsame line\n"]
    texts = [None, "", "\n", " \n \n", "a", "a a a a a a a a a", "x\nx", "x\n\nx\n", "|" * 20]
    texts += ["".join(rnd.choices(pieces, k=rnd.randint(1, 80))) for _ in range(300)]
    found = quality_rules.count_statistics(texts_of(pa.array(texts, pa.string())))
    assert list(found) == quality_rules.STATISTICS
    assert list(zip(*(v.tolist() for v in found.values()), strict=True)) == [_by_force(t) for t in texts]


def _sentence(rnd, n, letters):
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.choice(letters))) for _ in range(n))


def test_outliers_of_their_source_are_rejected_even_when_they_are_many(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(300):
        strange = i % 5 < 2
        # In one source symbols are usual and plain text is not, in the other it is the reverse.
        source = "code" if i % 2 else "prose"
        text = _sentence(rnd, rnd.randint(40, 300), [3, 4, 5, 6])
        if strange == (source == "prose"):
            text = text.replace(" ", " <$> ")
        rows.append((i, text, "xx", source, "t", 1))
    odd = [(None, None, None, None, None, None), (900, "", "xx", "code", "t", 1), (901, "too short", "yy", None, "t", 1)]
    lonely = (902, "# " * 9 + _sentence(rnd, 30, [4]), None, None, "t", 1)
    found = quality_rules.judge_documents(spark.createDataFrame([*rows, rows[0], *odd, lonely], SCHEMA)).collect()
    assert len(found) == len(rows) + 5
    kept = {r.doc_id: r.kept for r in found}
    assert {i for i in range(300) if not kept[i]} == {i for i in range(300) if i % 5 < 2}
    assert {r.doc_id for r in found if r.base_failed} == {None, 900, 901}
    # A group of one has no estimate to depart from.
    assert kept[902] and not any(kept[i] for i in (None, 900, 901))


def test_no_documents_give_no_rows(spark):
    assert quality_rules.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
