"""Small invented corpora. All texts are made up for the tests."""

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def invented_words(n, seed, letters="aeioustnrlmk"):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(n)]


def invented_texts(seed=1):
    """Prose, exact and near copies, repeats, junk, short and odd texts."""
    pick = random.Random(seed)
    words = invented_words(300, seed)
    texts = []
    for _ in range(40):
        text = pick.choices(words, k=pick.randint(60, 200))
        texts.append(" ".join(text))
        for edits in range(pick.randint(0, 4)):
            copy = list(text)
            for _ in range(edits * 2):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "One ONE", "two words", "a b c", "A b  C", "Ünï Çödé\x0bwörds", "12 34!", "!!!"]
    texts += ["again " * 500, "line of text here\n" * 40, "x" * 20_000, " ".join(pick.choices(words, k=20_000))]
    return texts
