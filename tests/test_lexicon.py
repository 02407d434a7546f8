"""Known-name extraction against a plain-Python scan of the same text."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tidemark.operators import lexicon
from tidemark.plans import entities


def _is_word(ch: str) -> bool:
    return unicodedata.category(ch)[0] in "LN"


def _title(s: str) -> str:
    return " ".join(s.split()).title()


def brute_force(text, terms):
    """Left-to-right scan; at each word start the longest matching term wins."""
    if text is None or not text.strip():
        return []
    compiled = []
    for term, etype in terms:
        norm = " ".join(term.split())
        if not norm:
            continue
        rx = re.compile(r"\s+".join(re.escape(w) for w in norm.split(" ")), re.IGNORECASE)
        compiled.append((len(norm), norm, etype, rx))
    compiled.sort(key=lambda c: -c[0])
    out, i = [], 0
    while i < len(text):
        if i > 0 and _is_word(text[i - 1]):
            i += 1
            continue
        best = None
        for length, norm, etype, rx in compiled:
            if best is not None and length < best[0]:
                break
            m = rx.match(text, i)
            if m and (m.end() == len(text) or not _is_word(text[m.end()])):
                if best is None:
                    best = (length, m.end(), [])
                best[2].append((_title(norm), etype))
        if best is None:
            i += 1
            continue
        for e in sorted(set(best[2]), key=lambda x: (x[1], x[0])):
            if e not in out:
                out.append(e)
        i = best[1]
    return out


def _found(df, lex):
    """Name lists in the order of the texts (column ``n``)."""
    return lexicon.attach_listed_entities(df, F.col("t"), lex, out="e").orderBy("n").collect()


def test_long_list(spark):
    # Made-up names, far more than fit into one expression.
    lex = spark.range(250_000).selectExpr("id AS term_id", "concat('Name ', id) AS term", "'ORG' AS entity_type")
    df = spark.createDataFrame([(0, "name 7 and NAME 249999, not name 250000")], "n int, t string")
    assert [x.entity for x in _found(df, lex)[0].e] == ["Name 7", "Name 249999"]


@pytest.fixture(params=["pattern", "join"])
def matcher(request, monkeypatch):
    """Run a test with both ways to match names."""
    if request.param == "join":
        monkeypatch.setattr(lexicon, "PATTERN_NAMES", 0)


@pytest.mark.usefixtures("matcher")
def test_built_rows(spark):
    # Names and sentences made up for the test.
    lex = spark.createDataFrame(
        [(1, "New York", "GPE"), (2, "new  york times", "ORG"), (3, "York", "GPE"), (4, "AT&T", "ORG"),
         (5, "Acme", "ORG"), (6, "Acme", "PRODUCT"), (7, " acme ", "ORG"), (8, "Monday", "DATE")],
        "term_id long, term string, entity_type string",
    )
    texts = [
        "The New\n York  Times said AT&T and acme met in new york on Monday.",
        "Yorkshire is not York; AcmeCo is not Acme, but (acme) is.",
        "   ",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    got = [r.e for r in _found(df, lex)]
    terms = [(r.term, r.entity_type) for r in lex.collect() if r.entity_type != "DATE"]
    for g, t in zip(got, texts):
        assert [(x.entity, x.entity_type) for x in g] == brute_force(t, terms)
    assert [(x.entity, x.entity_type) for x in got[0]] == [
        ("New York Times", "ORG"), ("At&T", "ORG"), ("Acme", "ORG"), ("Acme", "PRODUCT"), ("New York", "GPE")]


@pytest.mark.usefixtures("matcher")
def test_article_log_matches_brute_force(spark, small):
    got = entities.lexicon_entity_extraction(spark, small).collect()
    from tidemark.plans import articles

    texts = {(r.part_no, r.log_offset): r.bounded for r in articles.bound_text(spark, small).collect()}
    lex = spark.read.parquet(f"{small}/entity_lexicon.parquet").collect()
    terms = [(r.term, r.entity_type) for r in lex if r.entity_type in ("ORG", "PERSON", "GPE", "PRODUCT")]
    assert got
    found = 0
    for r in got:
        want = brute_force(texts[(r.part_no, r.log_offset)], terms)
        assert [(x.entity, x.entity_type) for x in r.entities] == want
        found += len(want)
    assert found > 0


def test_lexicon_coverage_matches_a_python_count(spark, small):
    from tidemark.plans import articles

    got = {r.entity_type: (r.recognized, r.listed, r.both) for r in entities.lexicon_coverage(spark, small).collect()}
    recorded = {r.event_id: [(x.entity, x.entity_type) for x in r.entities]
                for r in entities.recorded_span_extraction(spark, small).collect()}
    listed = {r.event_id: [(x.entity, x.entity_type) for x in r.entities]
              for r in entities.lexicon_entity_extraction(spark, small).collect()}
    want = {}
    for event_id in {e for e in recorded if e is not None}:
        rec, lst = recorded[event_id], listed[event_id]
        for name, etype in rec:
            c = want.setdefault(etype, [0, 0, 0])
            c[0] += 1
            c[2] += (name, etype) in lst
        for name, etype in lst:
            want.setdefault(etype, [0, 0, 0])[1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


@pytest.mark.usefixtures("matcher")
def test_random_texts_match_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # A made-up list with overlapping, punctuated and multi-word terms.
    terms = [("New York", "GPE"), ("New York Times", "ORG"), ("York", "GPE"), ("AT&T", "ORG"), ("A.B.", "ORG"),
             ("3M", "ORG"), ("Acme", "ORG"), ("Acme", "PRODUCT"), ("Acme Labs", "ORG"), ("Zürich", "GPE")]
    lex = spark.createDataFrame([(i, t, e) for i, (t, e) in enumerate(terms)], "term_id long, term string, entity_type string")
    pieces = st.sampled_from(
        ["new york", "NEW  YORK times", "york", "Yorkshire", "at&t", "a.b.", "3m", "13m", "acme", "ACME labs",
         "acmes", "zürich", "ZÜRICH", "the", "and", ",", ".", "(", ")", "\n", "  ", "-", "x"]
    )

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.lists(pieces, min_size=0, max_size=25).map(" ".join), min_size=60, max_size=60))
    def check(texts):
        df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
        got = [r.e for r in _found(df, lex)]
        for g, t in zip(got, texts):
            assert [(x.entity, x.entity_type) for x in g] == brute_force(t, terms), t

    check()
