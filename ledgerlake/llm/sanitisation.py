"""Redact personal identifiers and the terms that could re-identify them.

Masking an address is of little use if its owner's rare name remains next to it. Following Sánchez
and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), every
identifier is a protected entity ``c`` with information content ``IC(c) = -log p(c)``, of which a
term ``t`` discloses ``PMI(c; t) = log p(c, t) / (p(c) p(t))``. Probabilities are relative document
frequencies over the whole corpus, and a term co-occurs with an entity if it is in its context window.

Only built-in Spark functions are used. Documents without an identifier are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.llm.personal_data import (
    IDENTIFIER_KINDS,
    canonical_entity,
    identifier_spans,
)
from ledgerlake.llm.spans import (
    all_matches,
    blank_spans,
    extract_span_texts,
    gaps_between,
    sort_spans,
    let,
    matches_with_offsets,
    empty_spans,
    replace_spans,
    span,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.storage.scratch import materialize

TERM_KIND = "term"
REMOVED = "[REMOVED]"
_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose an entity.

    ``threshold``: a term is redacted if it discloses at least this fraction of an entity's
    information content.
    ``min_texts``: minimum number of distinct texts in which the term and entity must co-occur.
    Values above 1 skip rare words that appear near an identifier by chance, but also miss names
    that occur only once in the corpus.
    ``context_words``: context window size on each side of an identifier, stopping at the next one.
    ``stem_letters``: a term is generalised to a prefix of this length followed by ``*``.
    """

    threshold: float = 0.9
    min_texts: int = 1
    context_words: int = 10
    stem_letters: int = 3


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans found by :func:`with_sensitive_spans`, preserving all rows and columns.

    An identifier is replaced by its kind, e.g. ``[EMAIL]``. A disclosing term is replaced by its
    stem, e.g. ``Joh*``, or by ``[REMOVED]`` if it has no stem or the stem also discloses too much.
    Texts without an identifier, including null and empty ones, are unchanged.
    """
    spans_col = unique_column_name("spans", documents)
    annotated_df = with_sensitive_spans(documents, policy, spans_col)
    return annotated_df.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


def with_sensitive_spans(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    name: str = "spans",
) -> DataFrame:
    """Add a column of sorted spans for the identifiers and disclosing terms in each ``text``.

    Returns one row per input row. Null or empty texts get no spans, and texts are never truncated.
    Duplicate rows get identical spans; each counts in the probabilities, but together they count as
    one text towards ``min_texts``. Spans with the same start are ordered e-mail, IP address, card,
    phone, term. Empty input gives empty output. Other columns, including their nulls, pass through
    unchanged, except that an existing column called ``name`` is overwritten.
    """
    pii_texts_df = _texts_with_identifiers(documents)
    term_spans_df = _term_spans(
        pii_texts_df, _compute_disclosures(documents, pii_texts_df, policy), policy
    )

    key_col = unique_column_name("key", documents)
    term_spans_col = unique_column_name("terms", documents)
    identifiers = identifier_spans(F.col("text"))
    has_identifiers = F.size(identifiers) > 0
    keyed_df = documents.filter(has_identifiers).withColumn(key_col, _text_key())
    spans = F.concat(identifiers, F.coalesce(term_spans_col, empty_spans()))
    return (
        lookup_join(keyed_df, term_spans_df.toDF(key_col, term_spans_col), [key_col])
        .withColumn(name, sort_spans(spans, [*IDENTIFIER_KINDS, TERM_KIND]))
        .drop(key_col, term_spans_col)
        .union(documents.filter(~has_identifiers).withColumn(name, empty_spans()))
    )


def find_disclosures(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``term`` or stem that discloses an ``entity``, with the fraction ``disclosed``."""
    return _compute_disclosures(documents, _texts_with_identifiers(documents), policy)


def _texts_with_identifiers(documents: DataFrame) -> DataFrame:
    """Return the distinct texts with an identifier as ``key``, ``text``, ``copies`` and ``spans``."""
    identifiers = identifier_spans(F.col("text"))
    texts_df = documents.select("text").filter(F.size(identifiers) > 0)
    deduplicated_df = texts_df.groupBy(_text_key().alias("key")).agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    return materialize(deduplicated_df.withColumn("spans", identifiers))


def _compute_disclosures(
    documents: DataFrame, pii_texts_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    def count_with_min_support(
        occurrences_df: DataFrame, keys: list[str], name: str
    ) -> DataFrame:
        counts_df = (
            occurrences_df.distinct().groupBy(keys).agg(F.sum("copies"), F.count("*"))
        )
        counts_df = counts_df.toDF(*keys, name, "texts")
        return materialize(
            counts_df.filter(F.col("texts") >= policy.min_texts).drop("texts")
        )

    mentions_df = pii_texts_df.select(
        "key", "copies", F.explode(_entities()).alias("entity")
    )
    entity_counts_df = count_with_min_support(mentions_df, ["entity"], "with_entity")
    contexts_df = pii_texts_df.select("key", "copies", F.inline(_contexts(policy)))
    cooccurrences_df = lookup_join(
        contexts_df, entity_counts_df, ["entity"], "inner"
    ).select("key", "copies", "entity", "with_entity", F.explode("terms").alias("term"))
    pair_counts_df = count_with_min_support(
        cooccurrences_df, ["entity", "with_entity", "term"], "with_both"
    )

    text = F.col("text")
    blanked_text = let(identifier_spans(text), lambda spans: blank_spans(text, spans))
    document_terms_df = documents.select(
        F.explode(_with_stems(_terms(blanked_text), policy)).alias("term")
    )
    term_counts_df = materialize(
        document_terms_df.groupBy("term").agg(F.count("*").alias("with_term"))
    )

    information_content = F.log(F.lit(documents.count()) / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
    scored_df = lookup_join(pair_counts_df, term_counts_df, ["term"], "inner").select(
        "term", "entity", F.try_divide(pmi, information_content).alias("disclosed")
    )
    return materialize(scored_df.filter(F.col("disclosed") >= policy.threshold))


def _term_spans(
    pii_texts_df: DataFrame, disclosures_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return, per text ``key``, a span for each occurrence of a term disclosing one of its entities."""
    blanked_df = pii_texts_df.select(
        "key", blank_spans(F.col("text"), F.col("spans")).alias("text")
    )
    terms_and_stems = F.explode(_with_stems(_terms(F.col("text")), policy)).alias(
        "term"
    )
    candidates_df = lookup_join(
        blanked_df.select("key", terms_and_stems), disclosures_df, ["term"], "inner"
    )
    mentions_df = pii_texts_df.select(
        "key", F.explode(F.array_distinct(_entities())).alias("entity")
    )
    disclosing_df = materialize(
        candidates_df.join(mentions_df, ["key", "entity"], "left_semi")
        .select("key", "term")
        .distinct()
    )

    words_df = blanked_df.select(
        "key", F.inline(matches_with_offsets(F.col("text"), _WORD))
    )
    words_df = words_df.withColumn("term", F.lower("value"))
    occurrences_df = lookup_join(words_df, disclosing_df, ["key", "term"], "left_semi")
    stems_df = occurrences_df.withColumn("term", _stem(F.col("term"), policy))
    flagged_df = lookup_join(
        stems_df, disclosing_df.withColumn("stem_reveals", F.lit(True)), ["key", "term"]
    )
    safe_stem = F.when(F.isnull("stem_reveals"), _stem(F.col("value"), policy))
    term_span = span(
        TERM_KIND, F.col("start"), F.col("end"), F.coalesce(safe_stem, F.lit(REMOVED))
    )
    return materialize(
        flagged_df.groupBy("key").agg(F.collect_list(term_span).alias("spans"))
    )


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256))


def _entities() -> Column:
    """Return the canonical entity for each of a row's identifier spans."""
    spans = F.col("spans")
    return F.zip_with(
        spans["kind"], extract_span_texts(F.col("text"), spans), canonical_entity
    )


def _contexts(policy: DisclosurePolicy) -> Column:
    """Return each identifier span's ``entity`` and the ``terms`` and stems in its context window."""

    def build_contexts(gap_terms: Column) -> Column:
        def build_context(entity: Column, index: Column) -> Column:
            sides = F.reverse(F.get(gap_terms, index)), F.get(gap_terms, index + 1)
            context_terms = F.concat(
                *(F.slice(side, 1, policy.context_words) for side in sides)
            )
            return F.struct(
                entity.alias("entity"),
                _with_stems(context_terms, policy).alias("terms"),
            )

        return F.transform(_entities(), build_context)

    return let(
        F.transform(gaps_between(F.col("text"), F.col("spans")), _terms), build_contexts
    )


def _terms(text: Column) -> Column:
    return all_matches(F.lower(text), _WORD)


def _stem(term: Column, policy: DisclosurePolicy) -> Column:
    """Generalise a term to its prefix plus ``*``, or null if it is too short to truncate."""
    stem = F.concat(F.substring(term, 1, policy.stem_letters), F.lit("*"))
    return F.when(F.length(term) > policy.stem_letters, stem)


def _with_stems(terms: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct terms and their stems. Stems are counted and scored like any other term."""

    def add_stems(distinct_terms: Column) -> Column:
        stems = F.transform(
            distinct_terms, lambda term: F.coalesce(_stem(term, policy), term)
        )
        return F.array_union(distinct_terms, stems)

    return let(F.array_distinct(terms), add_stems)
