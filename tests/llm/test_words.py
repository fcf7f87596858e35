import random
import re

import pyarrow as pa
import pytest

from lakeshift.llm import words


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()


@pytest.mark.parametrize("separators, pattern", [
    (words.WHITE_SPACE, rb"[^\x20\x09-\x0D]+"),
    (words.NOT_ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
])
def test_words_and_windows_match_a_regular_expression(separators, pattern):
    pick = random.Random(5)
    parts = ["a", "B", "é", " ", "\n", "\t", "\x1c", "Ü1!", "longer-than-eight", " "]
    texts = [None, ""] + ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(500)]
    found = words.words_of(pa.array(texts), separators)
    codes = {}
    for row, text in enumerate(texts):
        at = range(found.first[row], found.first[row + 1])
        assert [found.word(i) for i in at] == re.findall(pattern, lower(text))
        for i in at:
            assert codes.setdefault(found.word(i), found.code[i]) == found.code[i]
    assert len(set(codes.values())) == len(codes)
    hashes, first = words.window_codes(found, 2)
    windows = {(found.word(i), found.word(i + 1)): code for code, i in zip(hashes, first)}
    assert len(first) == sum(max(0, n - 1) for n in (found.first[1:] - found.first[:-1]))
    assert len(set(windows.values())) == len(windows)


def test_chunks_cover_all_rows_once():
    texts = pa.array(["x" * n for n in (0, 5, 50, 500, 3, 3)] + [None])
    ranges = list(words.chunks(texts, 10))
    assert [i for a, b in ranges for i in range(a, b)] == list(range(7))
    assert list(words.chunks(pa.array([], pa.string()))) == []
