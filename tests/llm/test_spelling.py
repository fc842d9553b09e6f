"""Spelling variants against brute force over all words."""

import random
import re
from collections import Counter

from veritable.llm import spelling


def variants(counts, times=5):
    """Form, root and near words of every word, by trying all single edits that lead to another word."""
    letters = {letter for word in counts for letter in word}
    near = {}
    for word in counts:
        cuts = [(word[:at], word[at:]) for at in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + x + b[1:] for a, b in cuts if b for x in letters} | {a + x + b for a, b in cuts for x in letters}
        near[word] = (edits & counts.keys()) - {word}
    form = {}
    for word, others in near.items():
        best = min(((-counts[other], other) for other in others), default=(0, None))
        form[word] = best[1] if others and -best[0] >= times * counts[word] else None
    found = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(found)


def made_up_words():
    """Made-up words of few letters, so that many are near each other, with edited copies and chains of forms."""
    draw = random.Random(12)
    counts = {}
    for _ in range(400):
        word = "".join(draw.choices("abcdeé", k=draw.choice([4, 5, 6, 7, 11])))
        n = draw.choice([5000, 600, 600, 50])
        for _ in range(6):
            counts.setdefault(word, n)
            at, n = draw.randrange(len(word)), max(5, n // draw.choice([3, 5, 6]))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "z" + word[at + 1:], word + "a", "a" + word])
            if len(word) < 4:
                break
    return counts | {"aaaaaaaa": 9, "aaaaaaa": 90, "aaaaaaaaa": 90}


def test_variants_equal_brute_force(spark):
    counts = made_up_words()
    words = spark.createDataFrame([(word, n, "clash") for word, n in counts.items()], "word string, n long, near string")
    found = spelling.spelling_variants(words.repartition(5))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(row) for row in found.collect()) == variants(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_in_all_texts(spark):
    texts = ["Straße Straße; Élan_vital ÉLANVITAL", "elanvital don't " * 3, None, "", "ab " * 9, "x" * 200_000, "Straße"]
    docs = spark.createDataFrame([(None if at % 2 else 1, text, 7) for at, text in enumerate(texts)], "doc_id long, text string, n int")
    found = {row.word: row.n for row in spelling.word_counts(docs, least=1).collect()}
    expected = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        expected.update(run for run in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(run) >= 6)
    assert found == expected
    assert {row.word for row in spelling.word_counts(docs, least=3).collect()} == {"straße", "elanvital"}


def test_pivots_are_the_rarest_that_do_not_overlap():
    draw = random.Random(2)
    for _ in range(300):
        grams = [(place, draw.randrange(9)) for place in draw.sample(range(8), 3)]
        counts = dict(grams)
        cost = min(a + b for at, a in grams for other, b in grams if other >= at + 2)
        first, second = spelling.pivots(grams)
        assert second >= first + 2 and counts[first] + counts[second] == cost
