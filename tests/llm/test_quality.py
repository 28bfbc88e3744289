from __future__ import annotations

import random
import re

from songlab.llm.quality import good_documents, judge_documents

SCHEMA = "doc_id long, source string, text string, n_chars long, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    first: dict = {}
    covered = set()
    for i, w in enumerate(windows):
        if w in first:
            covered |= {*range(i, i + 8), *range(first[w], first[w] + 8)}
        first.setdefault(w, i)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_a_plain_version(spark):
    rng = random.Random(1)
    texts = ["\n".join(" ".join(rng.choices("ab#é ü$", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 30))) for _ in range(200)]
    texts += ["", "one", "a b c d e f g h " * 3, "x " * 50_000, "\x0b \x0c\r\n"]
    rows = judge_documents(spark.createDataFrame([(i, "s", t, 0, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(texts[r.doc_id])


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))


def test_shared_lines_go_and_documents_of_little_else_are_rejected(spark):
    rng = random.Random(2)
    notice = "all rights reserved by the owner of this site and its many partners who ask you to read these terms with care before use"
    rows = [(i, "a", f"{prose(rng, 60)}\n{notice}", 0, None) for i in range(30)]
    rows += [(100, "a", f"{notice}\n{prose(rng, 3)}", 0, None), (200, "b", f"{notice}\n{prose(rng, 3)}", 0, None)]
    copied = "\n".join(prose(rng, 12) for _ in range(6))
    rows += [(300 + i, "a", copied, 0, None) for i in range(50)]
    good = {r.doc_id: r for r in good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(good) == {r[0] for r in rows} - {100}
    assert notice not in good[0].text and good[0].n_chars == len(good[0].text)
    assert good[200].text == rows[31][2]  # another host
    assert good[300].text == copied  # copies are one document


def test_long_notices_and_copied_pages_do_not_hide_shared_lines(spark):
    rng = random.Random(3)
    notice = "\n".join(prose(rng, 60) for _ in range(3))
    rows = [(i, "a", f"{notice}\n{prose(rng, 40)}", 0, None) for i in range(60)]
    footer = prose(rng, 12)
    pages = [f"{prose(rng, 50)}\n{footer}" for _ in range(60)]
    rows += [(100 + i, "b", page, 0, None) for i, page in enumerate(pages + pages[:1] * 200)]
    # Copies of one article, each with two words changed and its own time of printing.
    article = [prose(rng, 30).split() for _ in range(12)]
    for i in range(200):
        edited = [list(line) for line in article]
        for _ in range(2):
            rng.choice(edited)[rng.randrange(30)] = f"edit{i}"
        text = "\n".join(" ".join(line) for line in edited)
        rows.append((1000 + i, "c", f"{text}\nthis page was printed for you at {i} seconds past the full hour", 0, None))
    judged = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(len(judged[i].boilerplate) == 3 and not judged[i].kept for i in range(60))
    assert all(len(judged[100 + i].boilerplate) == 1 and judged[100 + i].kept for i in range(260))
    assert all(judged[1000 + i].boilerplate is None for i in range(200))


def test_common_phrases_do_not_make_pages_copies(spark):
    rng = random.Random(4)
    footer = prose(rng, 12)
    phrase = "at the end of the day"
    rows = [(i, "a", f"{prose(rng, 25)} {phrase} {prose(rng, 25)}\n{footer}", 0, None) for i in range(60)]
    # Copies of one page, each with its own date.
    page = "\n".join(prose(rng, 20) for _ in range(8))
    rows += [(100 + i, "b", f"{page}\nday {i}", 0, None) for i in range(60)]
    judged = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(len(judged[i].boilerplate) == 1 for i in range(60))
    assert all(judged[100 + i].boilerplate is None for i in range(60))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, None, "", 0, None), (2, "a", "word " * 30, 150, "clash"), (2, "a", "word " * 30, 150, "clash")]
    judged = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.kept for r in judged] == [False] * 4
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
