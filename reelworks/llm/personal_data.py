"""Detect personal data (PII) by bootstrapped contextual extraction, using only Spark expressions.

Strict rules detect email addresses, IP addresses, card numbers and phone numbers, which serve as seeds.
The words around a value form its context patterns, such as ``phone _`` or ``number is _``. Patterns and
values form a bipartite graph that is scored iteratively (after Agichtein and Gravano, "Snowball", 2000).
A pattern's confidence reflects how many of its distinct values are labelled with the same kind, and a
value's confidence comes from the confident patterns it occurs with. Newly labelled values reveal more
patterns in the next iteration. All labelled identifiers are then reported, such as a phone number
written without its country code.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.frames import document_key, store, row_struct
from reelworks.operators.joins import join_lookup, anti_join
from reelworks.sources.scratch import new_scratch_path, scratch_scope

INFERRED_KIND_PREFIX = "likely_"


class DetectionRule(NamedTuple):
    """A regex ``pattern`` whose leftmost, non-overlapping matches are validated by ``accepts``."""

    pattern: str
    accepts: Callable[[Column], Column]


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping runs for at most ``steps`` iterations and uses patterns that reach ``min_confidence``.

    ``doubt`` is a pseudocount of unlabelled values per pattern, so a few chance matches cannot give high confidence.
    """

    steps: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


_IPV4_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Possessive quantifiers and a leading lookbehind keep each scan linear, even on long runs of letters or digits.
RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": DetectionRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"),
    ),
    "card": DetectionRule(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": DetectionRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers: alphanumerics joined by punctuation, or digit groups, with an @ or at least four digits.
_IDENTIFIER_RULE = DetectionRule(
    r"(?<![A-Za-z0-9._@+/(-])(?=[A-Za-z._+/(-]*+[0-9@])[+(]?[A-Za-z0-9]++"
    r"(?:(?:[._@+/()-]{1,2}+|(?<=[0-9])\)?\x20(?=[0-9]))[A-Za-z0-9]++)*+",
    lambda value: (F.length(value) >= 6)
    & (value.contains("@") | (F.length(_extract_digits(value)) >= 4)),
)
_UNKNOWN_KIND = "identifier"
_CONTEXT_CHARACTERS = 48
# Stop early once an iteration changes the total confidence by less than this.
_CONVERGENCE_TOLERANCE = 0.001
_KEY_COLUMNS = ["doc_id", "text_key"]
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long,confidence:double>>"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add or replace a ``spans`` column with each detection's ``kind``, ``start``, ``end`` and ``confidence``.

    Offsets are in code points and ``end`` is exclusive. Matches of ``RULES`` come first, ordered by kind
    and then start; matches of different kinds may overlap. Identifiers inferred from context follow, with
    their kind prefixed by ``likely_``, and never overlap a rule match. ``seeds`` can supply more known
    identifiers by ``kind`` and ``value``, including kinds that have no rule.

    Null or empty text has no spans. Rows with null or duplicate ids are still returned, and duplicate
    texts add no evidence for a pattern. A very long text is scanned in full and its spans must fit in
    one row. Empty input yields empty output.
    """
    path = new_scratch_path(docs.sparkSession, "spans")
    with scratch_scope(docs.sparkSession):
        mentions = store(_extract_mentions(docs))
        rule_matches = mentions.where(F.col("kind") != _UNKNOWN_KIND).withColumn(
            "confidence", F.lit(1.0)
        )
        seed_values = rule_matches.select("kind", "value")
        if seeds is not None:
            seed_values = seed_values.union(seeds.select("kind", "value").dropna())
        labels = _bootstrap_labels(
            mentions.select(F.explode("patterns").alias("pattern"), "value"),
            seed_values,
            bootstrap,
        )
        inferred = join_lookup(
            mentions.where(F.col("kind") == _UNKNOWN_KIND).drop("kind"),
            labels,
            ["value"],
        )
        detections = rule_matches.unionByName(
            inferred.withColumn("kind", F.concat(F.lit(INFERRED_KIND_PREFIX), "kind"))
        )
        spans = store(_collect_document_spans(detections), path)
    rows = join_lookup(
        docs.select(row_struct(docs, without=["spans"]), *document_key()),
        spans,
        _KEY_COLUMNS,
        "left",
    )
    return rows.select(
        "row.*", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        masked = F.concat(
            text.substr(acc.done + 1, span.start - acc.done),
            F.lit("["),
            span.kind,
            F.lit("]"),
        )
        pieces = F.when(
            span.start >= acc.done, F.array_append(acc.pieces, masked)
        ).otherwise(acc.pieces)
        return F.struct(
            pieces.alias("pieces"), F.greatest(acc.done, span.end).alias("done")
        )

    return F.aggregate(
        F.array_sort(spans, lambda a, b: F.sign(a.start - b.start).cast("int")),
        F.struct(
            F.array().cast("array<string>").alias("pieces"),
            F.lit(0).cast("long").alias("done"),
        ),
        mask_span,
        lambda acc: F.concat(
            F.array_join(acc.pieces, ""), F.substr(text, acc.done + 1)
        ),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid matches with their offsets and context patterns, dropping candidates that overlap a rule match."""
    rules = {**RULES, _UNKNOWN_KIND: _IDENTIFIER_RULE}
    text = F.col("text")
    scans = [
        F.struct(F.lit(kind).alias("kind"), _find_matches(text, rule).alias("matches"))
        for kind, rule in rules.items()
    ]
    matches = (
        docs.where(text.rlike("[0-9@]"))
        .select(*document_key(), F.inline(F.array(*scans)))
        .select(*_KEY_COLUMNS, "kind", F.posexplode("matches").alias("place", "match"))
        .where(F.col("match.value").isNotNull())
        .select(
            *_KEY_COLUMNS,
            "kind",
            "place",
            "match.value",
            F.length("match.before").alias("gap"),
            F.right("match.before", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left("match.after", F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .distinct()
    )
    value = F.col("value")
    doc_window = Window.partitionBy(*_KEY_COLUMNS)
    end = F.sum(F.col("gap") + F.length(value)).over(
        Window.partitionBy(*_KEY_COLUMNS, "kind").orderBy("place")
    )
    is_valid = F.coalesce(
        *[
            F.when(F.col("kind") == kind, rule.accepts(value))
            for kind, rule in rules.items()
        ]
    )
    spans = (
        matches.withColumn("end", end)
        .withColumn("start", F.col("end") - F.length(value))
        .where(is_valid)
    )
    is_rule_match = F.col("kind") != _UNKNOWN_KIND
    overlaps_prev = F.max(F.when(is_rule_match, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_rule_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    return (
        spans.withColumn(
            "overlaps", F.coalesce(overlaps_prev | overlaps_next, F.lit(False))
        )
        .where(is_rule_match | ~F.col("overlaps"))
        .select(
            *_KEY_COLUMNS,
            "kind",
            "start",
            "end",
            "value",
            _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
    )


def _find_matches(text: Column, rule: DetectionRule) -> Column:
    """Return each match's ``value`` with the text ``before`` and ``after`` it, up to the adjacent matches."""
    gaps = F.split(text, rule.pattern)
    values = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    zipped = F.arrays_zip(values, gaps, F.slice(gaps, 2, F.size(gaps)))
    return F.when(
        text.rlike(rule.pattern),
        zipped.cast("array<struct<value:string,before:string,after:string>>"),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, previous two words and next word, with ``_`` as the value placeholder."""
    before, after = [
        F.regexp_replace(F.lower(context), r"[^\p{L}\p{N}]+", " ")
        for context in (before, after)
    ]
    left = [
        F.regexp_extract(before, rf"(?:^| )({words}) ?$", 1)
        for words in (r"\p{L}+", r"\p{L}+ \p{L}+")
    ]
    right = F.regexp_extract(after, r"^ ?(\p{L}+)(?: |$)", 1)
    patterns = [F.when(words != "", F.concat(words, F.lit(" _"))) for words in left]
    return F.array_compact(
        F.array(*patterns, F.when(right != "", F.concat(F.lit("_ "), right)))
    )


def _bootstrap_labels(
    occurrences: DataFrame, seed_values: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Propagate the seed labels and return each labelled ``value`` with its most likely ``kind`` and ``confidence``."""
    edges = store(occurrences.distinct())
    seeds = store(
        seed_values.groupBy("value")
        .agg(F.min("kind").alias("kind"))
        .withColumn("confidence", F.lit(1.0))
    )
    labels, total_confidence = seeds, 0.0
    for _ in range(bootstrap.steps):
        patterns = store(_select_confident_patterns(edges, labels, bootstrap))
        # Noisy-OR: a label is wrong only if all of its patterns are wrong, so multiply their error probabilities.
        best_labels = (
            anti_join(join_lookup(edges, patterns, ["pattern"]), seeds, ["value"])
            .groupBy("value", "kind")
            .agg((1 - F.product(1 - F.col("confidence"))).alias("confidence"))
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        )
        inferred = store(best_labels.select("value", "best.*"))
        labels = seeds.unionByName(inferred)
        prev_total = total_confidence
        total_confidence = inferred.agg(F.sum("confidence")).first()[0] or 0.0
        if abs(total_confidence - prev_total) < _CONVERGENCE_TOLERANCE:
            break
    return labels


def _select_confident_patterns(
    edges: DataFrame, labels: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    support_by_kind = (
        join_lookup(edges, labels, ["value"], "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("support"), F.count(F.lit(1)).alias("seen"))
    )
    confidence = F.col("support") / (
        F.sum("seen").over(Window.partitionBy("pattern")) + bootstrap.doubt
    )
    scored = support_by_kind.select("pattern", "kind", confidence.alias("confidence"))
    return scored.where(F.col("confidence") >= bootstrap.min_confidence)


def _collect_document_spans(detections: DataFrame) -> DataFrame:
    rank = F.coalesce(
        *[F.when(F.col("kind") == kind, index) for index, kind in enumerate(RULES)],
        F.lit(len(RULES)),
    )
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(rank.alias("rank"), "kind", "start", "end", "confidence")
        )
    )
    return detections.groupBy(*_KEY_COLUMNS).agg(
        F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    )
