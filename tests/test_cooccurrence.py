"""Links, clusters and full names against plain Python over the same tables."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from tidemark.operators import cooccurrence, fullnames
from tidemark.plans import coverage, entities


def plain_clusters(present, least):
    """Every name with its cluster's smallest name and size."""
    windows = defaultdict(set)
    for window, name in present:
        windows[window].add(name)
    shared = Counter(pair for names in windows.values() for pair in itertools.combinations(sorted(names), 2))
    group = {name: {name} for _, name in present}
    for (a, b), n in shared.items():
        if n >= least and group[a] is not group[b]:
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    return {(name, min(members), len(members)) for name, members in group.items()}


def test_links(spark, small):
    windows = defaultdict(Counter)
    for r in entities.windowed_counts(spark, small).collect():
        windows[r.window_start][r.entity] += r["count"]
    shared, weight = Counter(), Counter()
    for counts in windows.values():
        for pair in itertools.combinations(sorted(counts), 2):
            shared[pair] += 1
            weight[pair] += min(counts[pair[0]], counts[pair[1]])
    got = [tuple(r) for r in coverage.entity_cooccurrence(spark, small).collect()]
    assert len(got) == len(shared) and set(got) == {(*pair, n, weight[pair]) for pair, n in shared.items()}


@pytest.mark.parametrize("least", [5, 40])
def test_clusters(spark, small, least):
    present = {(r.window_start, r.entity) for r in entities.sliding_windows(spark, small).collect()}
    got = [tuple(r) for r in coverage.cooccurrence_components(spark, small, least).collect()]
    want = plain_clusters(present, least)
    assert len(got) == len(want) and set(got) == want


def test_clusters_beside_a_name_that_is_everywhere(spark):
    # "all" leads every window, but shares only two with each other name. Those are linked among themselves.
    present = [(w, "all") for w in range(60)]
    present += [(w, name) for w in range(3) for name in ("ann", "bob")] + [(w, "cy") for w in (0, 1, 50)]
    present += [(w, name) for w in range(100, 104) for name in ("dee", "eve")] + [(104, "one")]
    frame = spark.createDataFrame(present + present[:5], "window long, entity string")
    for least in (2, 3, 4, 5):
        got = {tuple(r) for r in cooccurrence.cooccurrence_clusters(frame, least).collect()}
        assert got == plain_clusters(present, least)
    assert cooccurrence.cooccurrence_clusters(frame.limit(0)).count() == 0


def plain_full_names(lists):
    """Full names of a list of articles' names, each article once."""
    def extends(f, s):
        a, b = f[0].split(" "), s[0].split(" ")
        return f[1] == s[1] and len(a) > len(b) and any(a[i : i + len(b)] == b for i in range(len(a)))

    both, total = defaultdict(Counter), Counter()
    for names in lists:
        for s in names:
            longer = {f for f in names if extends(f, s)}
            both[s].update(longer)
            total[s] += bool(longer)
    up = {}
    for s, counts in both.items():
        if counts:
            f = min(counts, key=lambda k: (-counts[k], k))
            if 2 * counts[f] > total[s]:
                up[s] = f

    def top(name):
        return top(up[name]) if name in up else name

    articles = Counter(full for names in lists for full in {top(n) for n in names})
    shorts = defaultdict(list)
    for s in up:
        shorts[top(s)].append(s[0])
    return {(*full, n, tuple(sorted(shorts[full]))) for full, n in articles.items()}


def flat(rows):
    return [(r.entity, r.entity_type, r.articles, tuple(r.short_names)) for r in rows.collect()]


def test_full_names(spark, small):
    lists = [{tuple(e) for e in r.entities} for r in entities.recorded_span_extraction(spark, small).collect()]
    got, want = flat(coverage.full_name_totals(spark, small)), plain_full_names(lists)
    assert len(got) == len(want) and set(got) == want


def test_full_names_follow_chains(spark):
    # Made-up names. "Red" stands for "Red Fox", that for "Red Fox Bank", and that for the longest one.
    articles = {
        "a": ["Red", "Red Fox"], "b": ["Red Fox", "Red Fox Bank"], "c": ["Red Fox Bank", "Big Red Fox Bank"],
        "d": ["Red"], "e": ["Fox", "Red Fox", "Grey Fox"], "f": ["Fox", "Grey Fox"], "g": ["Fox", "Blue Fox"], "h": ["Foxes", "Fox"],
        "i": ["Blue", "Blue Fox"], "j": ["Blue", "Blue Sky"],
    }
    spans = [(k, i, name, "ORG") for k, names in articles.items() for i, name in enumerate(names)] + [("d", 1, "Red Fox", "GPE")]
    spans = spark.createDataFrame(spans, "event_id string, span_no int, span_text string, label string")
    timed = spark.createDataFrame([(k,) for k in [*articles, "a", "a", "unnamed", None]], "event_id string")
    lists = [{(n, "ORG") for n in articles[k]} | ({("Red Fox", "GPE")} if k == "d" else set()) for k in [*articles, "a", "a"]]
    got = flat(fullnames.full_name_totals(timed, spans))
    assert len(got) == len(set(got)) and set(got) == plain_full_names(lists)
    assert ("Big Red Fox Bank", "ORG", 7, ("Red", "Red Fox", "Red Fox Bank")) in got


def test_links_of_many_groups(spark, monkeypatch):
    # Limits so small that names are dealt into several groups, and each lists its windows piece by piece.
    monkeypatch.setattr(cooccurrence, "GROUP_PAIRS", 100)
    monkeypatch.setattr(cooccurrence, "GROUP_ROWS", 200)
    present = [(w, f"n{i}", 1 + (w * i) % 7) for w in range(30) for i in range(40) if (w + i * i) % 3]
    frame = spark.createDataFrame([*present, (None, "n1", 1), (None, "n2", 1), (1, None, 1)], "window int, entity string, count long")
    windows, shared, weight = defaultdict(dict), Counter(), Counter()
    for w, name, n in present:
        windows[w][name] = n
    for counts in windows.values():
        for pair in itertools.combinations(sorted(counts), 2):
            shared[pair] += 1
            weight[pair] += min(counts[pair[0]], counts[pair[1]])
    got = [tuple(r) for r in cooccurrence.cooccurring_names(frame).collect()]
    assert len(got) == len(shared) and set(got) == {(*pair, n, weight[pair]) for pair, n in shared.items()}
    assert cooccurrence.cooccurring_names(frame.limit(0)).count() == 0


def test_pairs_are_the_same_however_many_are_listed_at_once(monkeypatch):
    import pyarrow as pa

    names = pa.array([[{"id": i, "count": 1 + i * w % 5} for i in range(w)] for w in range(12)])
    table = pa.table({"part_a": [0] * 12, "part_b": [0] * 12, "names_a": names, "names_b": names})
    whole = cooccurrence._count_pairs(table).sort_by([("a", "ascending"), ("b", "ascending")])
    monkeypatch.setattr(cooccurrence, "LISTED", 10)
    assert len(whole) == 55 and cooccurrence._count_pairs(table).sort_by([("a", "ascending"), ("b", "ascending")]) == whole
