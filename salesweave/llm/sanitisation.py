"""Mask personal data and the terms that could disclose it, using only built-in Spark functions.

The information content of an entity e is log(N / n(e)), where n is document frequency and N is the total document
count. Its pointwise mutual information (PMI) with a term t is log(N n(e, t) / (n(e) n(t))), where n(e, t) counts the
documents containing both. A term's disclosure score is the maximum ratio of PMI to information content over all
entities, and is 1 if the term never occurs without the entity. A disclosing term is sanitised wherever it occurs,
including in documents that do not mention the entity.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    decode,
    encode,
    explode,
    get,
    greatest,
    ifnull,
    inline,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from salesweave.llm.corpus import (
    DOCUMENT_KEYS,
    read_documents,
    select_texts,
    version,
    wrap_rows,
)
from salesweave.llm.expressions import find_all, let, prefix_scan
from salesweave.llm.identifiers import (
    PERSONAL_IDENTIFIERS,
    TERM_CHARACTER,
    IdentifierDetector,
)
from salesweave.operators.joins import Lookup, lookup_join
from salesweave.storage import checkpoint_as_table, scratch_table

TERM_PATTERN = f"{TERM_CHARACTER}+"
GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifiers to mask and the disclosure thresholds for terms.

    A term and an entity must co-occur in at least `min_documents` documents; otherwise words that occur only once would
    score as disclosing. A term scoring at least `generalise_from` is replaced with its entry in `broader`, falling back
    to a class placeholder: `[number]`, `[name]` or `[word]`. A term scoring at least `remove_from` is removed.
    """

    identifiers: Sequence[IdentifierDetector] = PERSONAL_IDENTIFIERS
    min_documents: int = 2
    generalise_from: float = 0.95
    remove_from: float = 0.99
    broader: Mapping[str, str] = field(default_factory=dict)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _extract_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return (row, mentions, terms) for each document that mentions an entity.

    Each mention holds the entity's hash and the terms of the matched identifier.
    """

    def find_mentions(detector: IdentifierDetector) -> Column:
        def build_mention(value: Column, *_: Column) -> Column:
            entity = xxhash64(lit(detector.kind), detector.identity(value))
            return struct(entity.alias("entity"), _extract_terms(value).alias("own"))

        return detector.find(col("text"), build_mention)

    mentions = concat(*map(find_mentions, policy.identifiers))
    # The explode blocks predicate pushdown, which would otherwise search every text a second time.
    mention_docs = texts.select(
        explode(array(mentions)).alias("mentions"), "text"
    ).filter(size("mentions") > 0)
    return mention_docs.select(
        monotonically_increasing_id().alias("row"),
        "mentions",
        _extract_terms(col("text")).alias("terms"),
    )


def _count_co_occurrences(
    mention_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return document counts as (entity, term, both, with_entity).

    A document does not count towards `both` if the term occurs there only inside mentions of the entity.
    """
    entity = explode(array_distinct("mentions.entity")).alias("entity")
    term = explode("terms").alias("term")
    entities = (
        mention_docs.select(entity)
        .groupBy("entity")
        .agg(count("*").alias("with_entity"))
    )
    entities = Lookup.of(
        entities.filter(col("with_entity") >= policy.min_documents), ["entity"]
    )
    co_occurrences = entities.join(
        mention_docs.withColumn("terms", array_distinct("terms")).select(
            entity, "terms"
        ),
        "left_semi",
    )
    co_occurrences = co_occurrences.select("entity", term, lit(1).alias("documents"))

    mention_terms = entities.join(
        mention_docs.select("row", inline("mentions")), "left_semi"
    )
    mention_terms = mention_terms.select("row", "entity", explode("own").alias("term"))
    mention_terms = mention_terms.groupBy("row", "entity", "term").agg(
        count("*").alias("inside")
    )
    term_counts = mention_docs.select("row", term).groupBy("row", "term").count()
    corrections = (
        mention_terms.join(term_counts, ["row", "term"])
        .filter("inside >= count")
        .selectExpr("entity", "term", "-1 AS documents")
    )

    pairs = (
        co_occurrences.union(corrections)
        .groupBy("entity", "term")
        .agg(F.sum("documents").alias("both"))
    )
    return entities.join(
        checkpoint_as_table(pairs.filter(col("both") >= policy.min_documents)), "inner"
    )


def compute_term_disclosure(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return (term, disclosure) for each lowercased term that co-occurs with an entity in enough documents.

    Distance within a document is ignored. An entity mentioned in every document has zero information content and
    contributes no score.
    """
    texts = select_texts(docs)
    with scratch_table(_extract_mentions(texts, policy)) as mention_docs:
        pairs = _count_co_occurrences(mention_docs, policy)

    doc_terms = texts.select(
        explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    candidates = Lookup.of(pairs.select("term").distinct(), ["term"])
    # With too many candidates to broadcast, prefilter: counting a few false positives shuffles less than an exact join.
    doc_terms = (
        candidates.join(doc_terms, "left_semi")
        if candidates.fits_broadcast
        else candidates.screen(doc_terms)
    )
    doc_frequencies = doc_terms.groupBy("term").agg(count("*").alias("with_term"))

    information = log(lit(texts.count()) / col("with_entity"))
    disclosure = try_divide(
        information + log(col("both") / col("with_term")), information
    )
    joined = lookup_join(pairs, doc_frequencies, ["term"], "inner")
    return joined.groupBy("term").agg(F.max(disclosure).alias("disclosure")).dropna()


def _find_disclosing_terms(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """For each document with disclosing terms, return `uses`: each occurrence's token index and the action to apply."""
    action = (
        when(col("disclosure") >= policy.remove_from, REMOVED)
        .otherwise(GENERALISED)
        .alias("kind")
    )
    disclosing = (
        compute_term_disclosure(docs, policy)
        .filter(col("disclosure") >= policy.generalise_from)
        .select("term", action)
    )
    tokens = select_texts(docs, version()).select(
        *DOCUMENT_KEYS, posexplode(_extract_terms(col("text"))).alias("place", "term")
    )
    disclosing = Lookup.of(disclosing, ["term"])
    # Disclosing terms are rare. If the lookup is too large to broadcast, prefilter to avoid shuffling every token.
    matches = disclosing.join(
        tokens if disclosing.fits_broadcast else disclosing.screen(tokens), "inner"
    )
    return matches.groupBy(*DOCUMENT_KEYS).agg(
        collect_set(struct("place", "kind")).alias("uses")
    )


def _make_span(start: Column, end: Column, kind: Column, replacement: Column) -> Column:
    """Build a span struct that sorts by start, then longest first, then identifiers before terms."""
    is_term = kind.isin(GENERALISED, REMOVED)
    fields = {
        "start": start,
        "order": -end,
        "is_term": is_term,
        "end": end,
        "kind": kind,
        "replacement": replacement,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_identifier_spans(text: Column, detector: IdentifierDetector) -> Column:
    kind = lit(detector.kind)
    mask = lit(f"[{detector.kind.upper()}]")
    return detector.find(
        text, lambda value, start, end: _make_span(start, end, kind, mask)
    )


def _find_term_spans(
    text: Column, matches: Column, broader_terms: Mapping[str, str]
) -> Column:
    broader_map = create_map(
        *(lit(name) for pair in broader_terms.items() for name in pair)
    ).cast("map<string,string>")

    def build_span(match: Column, term: Column) -> Column:
        placeholder = when(term.value.rlike(r"\p{N}"), "[number]").when(
            term.value.rlike(r"^\p{Lu}"), "[name]"
        )
        replacement = coalesce(
            try_element_at(broader_map, lower(term.value)), placeholder, lit("[word]")
        )
        return _make_span(
            term.start,
            term.end,
            match.kind,
            when(match.kind == GENERALISED, replacement).otherwise(""),
        )

    def build_term(value: Column, start: Column, end: Column) -> Column:
        return struct(value.alias("value"), start.alias("start"), end.alias("end"))

    spans = let(
        find_all(text, TERM_PATTERN, build_term),
        lambda terms: transform(
            matches, lambda match: build_span(match, terms[match.place])
        ),
    )
    return when(matches.isNotNull(), spans).otherwise(array())


def _resolve_span_overlaps(spans: Column) -> Column:
    """Add `covered`, the maximum end offset of all preceding spans, to sorted spans and drop terms inside identifiers."""

    def add_covered(max_ends: Column) -> Column:
        return transform(
            spans,
            lambda span, i: span.withField(
                "covered", ifnull(get(max_ends, i - 1), lit(0))
            ),
        )

    return F.filter(
        let(prefix_scan(spans["end"], greatest), add_covered),
        lambda s: ~s.is_term | (s.end > s.covered),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(utf32_bytes: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def build_segment(span: Column) -> Column:
            return when(
                span.end > span.covered,
                concat(decode_range(span.covered, span.start), span.replacement),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            decode_range(array_max(spans["end"]), length(text)),
        )

    # UTF-32 is fixed-width, so taking a substring does not require scanning from the start of the text.
    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )


def _sanitise_rows(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return (row, spans, text): the full input row, its spans sorted by start, and its sanitised text."""
    rows = lookup_join(
        wrap_rows(docs), _find_disclosing_terms(docs, policy), DOCUMENT_KEYS
    )
    text = ifnull("row.text", lit(""))
    identifier_spans = [
        _find_identifier_spans(text, detector) for detector in policy.identifiers
    ]
    spans = let(
        sort_array(
            concat(
                *identifier_spans, _find_term_spans(text, col("uses"), policy.broader)
            )
        ),
        _resolve_span_overlaps,
    )
    return rows.select("row", spans.alias("spans")).withColumn(
        "text", _replace_spans(col("row.text"), col("spans"))
    )


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return doc_id, the detected `spans` and the sanitised `text` for each row.

    Spans are (kind, start, end), with code point offsets into the original text. Identifiers are replaced with their
    kind in brackets. Identifiers of different kinds may overlap: all are reported, and their union is masked.

    Texts are searched in full regardless of length; null or empty texts have no spans and are unchanged. Null and
    duplicate ids pass through, and each duplicate row counts as a separate document. Empty input returns no rows, and
    other columns are ignored.
    """
    spans = transform(
        "spans",
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return _sanitise_rows(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", spans.alias("spans"), "text"
    )


def sanitise_documents(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Replace `text` with its sanitised version, preserving all rows and other columns."""
    rows = _sanitise_rows(docs, policy)
    return rows.select(
        *(
            col("text") if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def build_span_report(detections: DataFrame) -> DataFrame:
    """Summarise `find_personal_data` output as counts by kind, a digest of identifier spans, and all spans as a string."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [detector.kind for detector in PERSONAL_IDENTIFIERS]
    identifier_spans = concat(*map(filter_by_kind, kinds))
    other_spans = sort_array(F.filter("spans", lambda span: ~span.kind.isin(kinds)))
    return detections.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(concat(identifier_spans, other_spans)).alias("spans"),
        ifnull("text", lit("")).alias("text"),
    )


def disclosure_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data and disclosing terms in each document, along with its sanitised text."""
    return build_span_report(find_personal_data(read_documents(spark, data_dir)))
