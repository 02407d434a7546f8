"""Rule-based name extraction from a list of known names.

Matching ignores case, treats any white-space run as one space and only accepts
whole words (no letter or digit just before or after a match). The text is
scanned left to right; at each position the longest matching name wins and
scanning resumes after it.

Up to ``PATTERN_NAMES`` names become one search pattern, which finds them within
each row; this also works on streams. For longer lists, each distinct text is cut
into words, and the words are joined with the first words of the names. The rest
of a name is then compared in place.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.functions.text import collapse_whitespace, normalize_entity
from tidemark.operators.extract import ENTITY_LIST, empty_entity_list

# Words (letters and digits) and what stands between them.
_TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD = r"^[\p{L}\p{N}]"

# Names that one pattern holds at most.
PATTERN_NAMES = 20_000


def match_key(text: Column) -> Column:
    """The lookup key of a matched or listed name: white space collapsed, lower case."""
    return F.lower(collapse_whitespace(text))


def _tokens(key: Column) -> Column:
    return F.regexp_extract_all(key, F.lit(_TOKENS), 0)


def listed_names(lexicon: DataFrame, types: tuple[str, ...] = settings.ENTITY_TYPES) -> DataFrame:
    """The distinct names of the given types, split for matching.

    ``lead`` is what stands before a name's first word, ``rest`` the name from
    that word on and ``n_tokens`` the words and gaps in it. Names without a
    letter or digit cannot be matched and are left out.
    """
    named = lexicon.where(F.col("entity_type").isin(*types)).select(
        match_key(F.col("term")).alias("key"), normalize_entity(F.col("term")).alias("entity"), "entity_type"
    )
    lead = F.regexp_extract("key", r"^[^\p{L}\p{N}]*", 0)
    split = named.distinct().withColumn("lead", lead).withColumn("rest", F.expr("substring(key, length(lead) + 1)"))
    return split.where("rest <> ''").select(
        "entity",
        "entity_type",
        "lead",
        "rest",
        F.element_at(_tokens(F.col("rest")), 1).alias("word"),
        F.size(_tokens(F.col("rest"))).alias("n_tokens"),
    )


def _trie_pattern(names: list[str]) -> str:
    """A pattern for any of the names that shares their common beginnings and prefers longer names."""
    root: dict = {}
    for name in names:
        node = root
        for c in name:
            node = node.setdefault(c, {})
        node[""] = {}

    def written(node: dict) -> str:
        branches = [_literal(c) + written(below) for c, below in sorted(node.items()) if c]
        if not branches:
            return ""
        if len(branches) == 1 and "" not in node:
            return branches[0]
        return f"(?:{'|'.join(branches)}){'?' if '' in node else ''}"

    return written(root)


def _literal(c: str) -> str:
    return c if c.isalnum() or not c.isascii() else "\\" + c


def compile_lexicon(
    lexicon: DataFrame, types: tuple[str, ...] = settings.ENTITY_TYPES
) -> tuple[str, dict[str, list[dict[str, str]]]] | None:
    """A pattern for all names of a list, and the names and types of each lower-case match; None for too long a list."""
    rows = (
        lexicon.where(F.col("entity_type").isin(*types))
        .select(match_key(F.col("term")).alias("key"), normalize_entity(F.col("term")).alias("entity"), "entity_type")
        .where(F.col("key").rlike(r"[\p{L}\p{N}]"))
        .distinct()
        .limit(PATTERN_NAMES + 1)
        .collect()
    )
    if len(rows) > PATTERN_NAMES:
        return None
    names: dict[str, list[dict[str, str]]] = {}
    for row in sorted(rows, key=lambda r: (r.entity_type, r.entity)):
        names.setdefault(row.key, []).append({"entity": row.entity, "entity_type": row.entity_type})
    # Without names, a pattern that never matches.
    trie = _trie_pattern(sorted(names)) if names else r"(?!)"
    return rf"(?<![\p{{L}}\p{{N}}]){trie}(?![\p{{L}}\p{{N}}])", names


def attach_listed_entities(rows: DataFrame, text: Column, lexicon: DataFrame, out: str = "entities") -> DataFrame:
    """Add the distinct (name, type) pairs found in ``text``, in order of first match.

    Null and blank texts, and texts without a listed name, get an empty list.
    ``rows`` may be a stream unless the list has more than ``PATTERN_NAMES`` names.
    """
    compiled = compile_lexicon(lexicon)
    if compiled is None:
        return _attach_by_join(rows, text, lexicon, out)
    pattern, names = compiled
    # Neither names nor their JSON hold line breaks. Spark splits these constants once, while planning.
    keys = F.split(F.lit("\n".join(names)), "\n")
    values = F.split(F.lit("\n".join(json.dumps(v) for v in names.values())), "\n")

    def entry(name: Column) -> Column:
        return F.from_json(F.get(values, F.array_position(keys, name).cast("int") - 1), ENTITY_LIST)

    found = F.array_distinct(F.regexp_extract_all(match_key(text), F.lit(pattern), F.lit(0)))
    entities = F.array_distinct(F.flatten(F.transform(found, entry)))
    return rows.withColumn(out, F.coalesce(entities, empty_entity_list()))


def _attach_by_join(rows: DataFrame, text: Column, lexicon: DataFrame, out: str = "entities") -> DataFrame:
    """The same for a list of any size, through a join of words and names."""
    keyed = rows.withColumn("text_key", match_key(text))
    words = (
        keyed.select("text_key")
        .distinct()
        .withColumn("tokens", _tokens(F.col("text_key")))
        .select("text_key", "tokens", F.posexplode("tokens").alias("at", "word"))
        .where(F.col("word").rlike(_WORD))
    )
    here = F.expr("array_join(slice(tokens, at + 1, n_tokens), '')")
    before = F.expr("array_join(slice(tokens, 1, at), '')")
    ends_in_word = F.col("rest").rlike(r"[\p{L}\p{N}]$")
    # Signs at the end of a name may be followed by more signs, but not by a word.
    whole = F.when(ends_in_word, here == F.col("rest")).otherwise(
        here.startswith(F.col("rest"))
        & ((F.length(here) > F.length("rest")) | (F.col("at") + F.col("n_tokens") >= F.size("tokens")))
    )
    # So may signs in front of its first word.
    led = (F.col("lead") == "") | (
        before.endswith(F.col("lead")) & ~F.expr("left(right(concat(' ', {b}), length(lead) + 1), 1)".format(
            b="array_join(slice(tokens, 1, at), '')"
        )).rlike(_WORD)
    )
    start = F.length(before) - F.length("lead")
    match = F.struct(
        start.alias("start"),
        (-F.length("lead") - F.length("rest")).alias("shorter"),
        "entity_type",
        "entity",
    )
    found = (
        words.join(listed_names(lexicon), "word")
        .where(whole & led)
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    taken = F.aggregate(
        "matches",
        F.expr(
            "named_struct('start', -1, 'stop', 0, 'names', cast(array() AS array<struct<entity:string,entity_type:string>>))"
        ),
        lambda acc, m: F.when(
            (m.start >= acc.stop) | ((m.start == acc.start) & (m.start - m.shorter == acc.stop)),
            F.struct(
                m.start.alias("start"),
                (m.start - m.shorter).alias("stop"),
                F.concat(acc.names, F.array(F.struct(m.entity.alias("entity"), m.entity_type.alias("entity_type")))).alias(
                    "names"
                ),
            ),
        ).otherwise(acc),
        lambda acc: F.array_distinct(acc.names),
    )
    lists = found.select("text_key", taken.cast(ENTITY_LIST).alias("found_names"))
    return keyed.join(lists, "text_key", "left").select(
        *rows.columns, F.coalesce("found_names", empty_entity_list()).alias(out)
    )
