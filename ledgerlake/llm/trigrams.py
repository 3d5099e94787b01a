"""Build an inverted trigram index of texts and convert regular expressions to index queries.

Any match of ``api_?key`` contains ``api``, ``key`` and either ``pik`` and ``ike`` or ``pi_``, ``i_k``
and ``_ke``, so the regex only needs to run on texts whose postings satisfy that query (Cox, "Regular
expression matching with a trigram index", 2012). Trigrams are lower-case ASCII.
"""

import operator
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that expands to more literal strings than this is treated as a wildcard.
MAX_EXPANSIONS = 8
# Regex syntax that Java and Python both accept but interpret differently.
_AMBIGUOUS_SYNTAX = re.compile(r"&&|\\[v0]|\(\?[a-z-]*[ux]|(?<!\\)\[(?:\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and nested queries. An empty query matches every text."""

    parts: frozenset["str | TrigramQuery"] = frozenset()
    needs_all: bool = True

    def __bool__(self) -> bool:
        return bool(self.parts)

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query and its subqueries."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def is_met_by(self, text_trigrams: Column) -> Column:
        """Return whether a text's trigram array satisfies the query, making it a candidate match."""
        conditions = [
            (
                F.array_contains(text_trigrams, part)
                if isinstance(part, str)
                else part.is_met_by(text_trigrams)
            )
            for part in self.parts
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions or [F.lit(True)],
        )


def text_key(text: Column | str) -> Column:
    """Hash a text to its index key. Collisions only merge the texts' trigram sets."""
    return F.xxhash64(text)


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build (``trigram``, ``text_key``) postings from the full ``text`` of every document.

    An index of all trigrams can be reused for any pattern. For a single-use index, pass the
    ``trigrams`` that its patterns require to make it much smaller.
    """
    texts_df = documents.filter(F.octet_length("text") >= 3).select(
        text_key("text").alias("text_key"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    positions_df = texts_df.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("bytes") - 2))
    )
    trigram = F.substring("bytes", F.col("at"), 3).cast("string")
    should_index = (
        trigram.rlike(r"^\p{ASCII}{3}")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    return (
        positions_df.filter(should_index)
        .select(trigram.alias("trigram"), "text_key")
        .distinct()
    )


def find_candidates(index: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return the matching (``query``, ``text_key``) pairs for non-empty queries keyed by ID.

    All posting lists are intersected in a single aggregation by text key, which avoids collecting
    the posting list of a common trigram.
    """
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    postings_df = index.filter(F.col("trigram").isin(sorted(query_trigrams)))
    text_trigrams_df = postings_df.groupBy("text_key").agg(
        F.collect_set("trigram").alias("held")
    )
    matched_ids = [
        F.when(query.is_met_by(F.col("held")), query_id)
        for query_id, query in queries.items()
    ]
    return text_trigrams_df.select(
        F.explode(F.array_compact(F.array(*matched_ids))).alias("query"), "text_key"
    )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or an empty query if none can be derived."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return TrigramQuery()
    try:
        return _query_for_sequence(syntax.parse(pattern))
    except re.error:
        return TrigramQuery()


def _query_for_sequence(sequence: Iterable) -> TrigramQuery:
    """Expand runs of nodes into at most ``MAX_EXPANSIONS`` literals, and recurse into other nodes."""
    subqueries, run_literals = [], {""}
    for node in sequence:
        expansions = _expand_node(*node)
        if extended := _concat_expansions([run_literals, expansions]):
            run_literals = extended
            continue
        subqueries.append(_query_for_literals(run_literals))
        run_literals = expansions or {""}
        if not expansions:
            subqueries.append(_query_for_node(*node))
    return _all_of([*subqueries, _query_for_literals(run_literals)])


def _query_for_node(opcode, args) -> TrigramQuery:
    match opcode, args:
        case syntax.SUBPATTERN, (*_, inner):
            return _query_for_sequence(inner)
        case syntax.BRANCH, (_, alternatives):
            return _any_of(map(_query_for_sequence, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            _,
            inner,
        ):
            return _query_for_sequence([*inner] * min(min_repeats, 3))
    return TrigramQuery()


def _expand_node(opcode, args) -> set[str] | None:
    """Return all strings a node can match, lower-cased, or None if unknown or over the limit."""

    def expand_sequence(sequence: Iterable) -> set[str] | None:
        return _concat_expansions(_expand_node(*node) for node in sequence)

    match opcode, args:
        case syntax.LITERAL, code_point if code_point < 128:
            return {chr(code_point).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.IN, members:
            return _union_expansions(_expand_node(*member) for member in members)
        case syntax.SUBPATTERN, (*_, inner):
            return expand_sequence(inner)
        case syntax.BRANCH, (_, alternatives):
            return _union_expansions(map(expand_sequence, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            inner,
        ):
            if max_repeats <= MAX_EXPANSIONS:
                return _union_expansions(
                    expand_sequence([*inner] * n)
                    for n in range(min_repeats, max_repeats + 1)
                )
    return None


def _concat_expansions(expansion_sets: Iterable[set[str] | None]) -> set[str] | None:
    expansions = {""}
    for suffixes in expansion_sets:
        if suffixes is None or len(expansions) * len(suffixes) > MAX_EXPANSIONS:
            return None
        expansions = {prefix + suffix for prefix in expansions for suffix in suffixes}
    return expansions


def _union_expansions(expansion_sets: Iterable[set[str] | None]) -> set[str] | None:
    expansion_sets = list(expansion_sets)
    return (
        None
        if None in expansion_sets
        else _concat_expansions([set().union(*expansion_sets)])
    )


def _query_for_literals(literals: set[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(frozenset(literal[i : i + 3] for i in range(len(literal) - 2)))
        for literal in literals
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(frozenset(filter(None, queries)))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries)
    return TrigramQuery(parts, needs_all=False) if all(parts) else TrigramQuery()
