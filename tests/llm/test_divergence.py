"""The distances of sources, and their telling terms, against plain counting."""

import random
import re
from collections import Counter

import pytest

from veritable.llm import divergence


def plain_divergence(rows, least_docs, top):
    inside, counts = {}, {}
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
        inside.setdefault(lang or "", Counter()).update(found.keys())
    result = []
    for lang, held in inside.items():
        kept = [term for term, n in held.items() if n >= least_docs]

        def shares(found):
            total = sum(found[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10 ** 9 * (found[term] + 5) // total for term in kept}

        groups = {source: found for (of, source), found in counts.items() if of == lang}
        own, whole = {source: shares(found) for source, found in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, share in own.items():
            pairs = [(-sum(abs(share[term] - other[term]) for term in kept), name.encode()) for name, other in own.items() if name != source]
            terms = [(whole[term] - share[term], term.encode()) for term in kept if groups[source][term] and share[term] > whole[term]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize("part_terms", [5_000, 7])
def test_divergence_equals_plain_counting(spark, monkeypatch, part_terms):
    monkeypatch.setattr(divergence, "PART_TERMS", part_terms)
    draw = random.Random(13)
    words = [f"w{chr(97 + at % 26)}{'é' * (at % 3)}{chr(97 + at // 26)}" for at in range(90)] + ["Über", "über", "日本"]
    rows = [(draw.choice(["en", "de"]), draw.choice("abbbbbc"), " ".join(draw.choices(words[:: draw.choice([1, 2])], k=draw.randrange(40)))) for _ in range(300)]
    rows += [("en", "empty", None), ("en", None, ""), (None, None, "12 _"), (None, "", "alone"), ("fr", "one", "un deux"), ("fr", "two", "deux"), ("en", "a", "long " * 60_000)]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows + rows[:9]], "lang string, source string, text string, n int, term string")
    found = divergence.source_divergence(docs.repartition(5), least_docs=20, top=6)
    assert sorted(tuple(row) for row in found.collect()) == plain_divergence(rows + rows[:9], 20, 6)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    counts = [(0, 5), (10 ** 15, 3 * 10 ** 15 + 7), (9 * 10 ** 17, 10 ** 18 + 1)]
    found = spark.createDataFrame(counts, "n long, total long").select(divergence.share("n", "total", 5)).collect()
    assert [row[0] for row in found] == [1 + 10 ** 9 * (n + 5) // total for n, total in counts]
