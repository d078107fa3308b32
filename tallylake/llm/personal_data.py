"""Personal data by bootstrapped contextual extraction, with built-in functions only.

Fixed rules find the seeds: mail addresses, IP addresses, card numbers and phone numbers. Every
token that looks like an identifier is an instance, and the words around it are its patterns, such
as ``call me _``. On the graph between the two, a pattern gains confidence from the known instances
of one kind that it leads to, and loses it to other kinds and to unknown ones. Confident patterns
give their kind to their unknown instances, which vouch for further patterns in the next pass.

Null texts are empty and have no spans. Every input row gives one output row, whatever its doc_id.
The graph holds each link once, so copies of a document add no weight. A tie between kinds goes to
the name that sorts last.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallylake.llm.corpus import (
    DOC_KEY,
    join_decisions,
    join_narrow,
    key_columns,
    unpack_with_text,
)
from tallylake.llm.spans import SPANS_TYPE, bind, find_matches, redact, running, span
from tallylake.scratch import materialize

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LETTER = r"[\p{L}0-9_]"
# A number in groups, or else a token that holds a digit or an at sign.
_IDENTIFIER = (
    rf"(?<![\p{{L}}0-9_.%+@-])(?:[+(]?[0-9](?:[ ().-]{{0,2}}[0-9]){{6,24}}+(?![\p{{L}}0-9_@])"
    rf"|(?=[\p{{L}}_.%+-]*+[0-9@]){_LETTER}++(?:[.%+@:/-]++{_LETTER}++)*+)"
)
_MIN_IDENTIFIER_LENGTH = 7


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(backwards: Column) -> Column:
        def term(place: Column) -> Column:
            weighted = substring(backwards, place, 1).cast("int") * (2 - place % 2)
            return when(weighted > 9, weighted - 9).otherwise(weighted)

        places = sequence(lit(1), length(backwards))
        total = aggregate(places, lit(0), lambda sofar, place: sofar + term(place))
        return when(length(backwards).between(16, 19), total % 10 == 0).otherwise(False)

    return bind(reverse(_extract_digits(value)), passes_luhn)


# Each kind's pattern and the test that a match must pass. The look-behinds and possessive
# quantifiers change no match; they keep the search linear and off the stack on very long runs.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}
KINDS = tuple(RULES)


@dataclass(frozen=True)
class BootstrapConfig:
    """How bold the search beyond the seeds is.

    A pattern's confidence is ``own / (known + unknown_weight * unknown + 1)``, so the default
    asks for at least four known instances of one kind.
    """

    confidence: float = 0.8
    unknown_weight: float = 0.2
    passes: int = 4


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """A row per document with its doc_id, ``KEY`` and ``spans``, by kind and then by start."""
    scanned = materialize(_scan_documents(docs))
    mentions = scanned.select("row", inline("mentions"))
    learned = materialize(bootstrap(mentions, settings).select("instance", "kind"))
    added = (
        join_narrow(mentions.filter(col("seed").isNull()), learned, ["instance"])
        .groupBy("row")
        .agg(
            collect_list(span(col("kind"), struct("start", "end"), True)).alias("added")
        )
    )
    both = sort_array(concat("seeds", nvl("added", array().cast(SPANS_TYPE))))
    spans = bind(
        both, lambda found: concat(*[_filter_by_kind(found, kind) for kind in KINDS])
    )
    joined = join_narrow(scanned, materialize(added), ["row"], "left")
    return joined.select("doc_id", *DOC_KEY, spans.alias("spans"))


def redact_personal_data(docs: DataFrame, placeholder: str = "<PII>") -> DataFrame:
    """The documents, with all their columns, and a placeholder for all personal data."""
    found = (
        find_personal_data(docs)
        .filter(size("spans") > 0)
        .select(*DOC_KEY, "spans")
        .distinct()
    )
    marked = join_decisions(docs, materialize(found), "left")
    return unpack_with_text(marked, redact(col("doc.text"), col("spans"), placeholder))


def bootstrap(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """From rows of (instance, patterns, seed): the instances with a kind, and its confidence."""
    links = materialize(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    degrees = links.groupBy("pattern").agg(F.count("*").alias("degree"))
    can_convince = col("degree") / (col("degree") + 1) >= settings.confidence
    links = materialize(
        join_narrow(links, materialize(degrees.filter(can_convince)), ["pattern"])
    )

    seeds = mentions.filter(col("seed").isNotNull())
    known = _select_most_confident(
        seeds.select("instance", lit(1.0).alias("confidence"), seeds.seed.alias("kind"))
    )
    count = known.count()
    for _ in range(settings.passes):
        patterns = materialize(
            _select_confident_patterns(
                join_narrow(links, known, ["instance"]), settings
            )
        )
        known = _select_most_confident(
            known.union(join_narrow(links, patterns, ["pattern"]).select(known.columns))
        )
        before, count = count, known.count()
        if count == before:
            break
    return known


def _select_confident_patterns(
    votes: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    def support(kind: str) -> Column:
        exact = when(col("kind") == kind, col("confidence")).cast("decimal(10, 6)")
        return struct(F.sum(exact).cast("double").alias("own"), lit(kind).alias("kind"))

    tallied = votes.groupBy("pattern", "degree").agg(
        F.count("*").alias("known"), greatest(*map(support, KINDS)).alias("best")
    )
    unknown = (col("degree") - col("known")) * settings.unknown_weight
    confidence = (col("best.own") / (col("known") + unknown + 1)).alias("confidence")
    scored = tallied.select("pattern", confidence, "best.kind")
    return scored.filter(col("confidence") >= settings.confidence)


def _select_most_confident(claims: DataFrame) -> DataFrame:
    best = claims.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return materialize(best.select("instance", "best.*"))


def _scan_documents(docs: DataFrame) -> DataFrame:
    """The one pass over the texts: each row's seeds and mentions."""
    # Every seed and every identifier holds a digit or an at sign.
    text = when(col("text").rlike("[0-9@]"), make_valid_utf8("text")).otherwise("")
    rows = docs.select("doc_id", *key_columns(), text.alias("text"))
    seeds = concat(*[_find_seeds(col("text"), kind) for kind in KINDS])
    rows = rows.withColumns({"seeds": seeds, "row": monotonically_increasing_id()})
    return rows.withColumn("mentions", _find_mentions(col("text"), col("seeds"))).drop(
        "text"
    )


def _find_seeds(text: Column, kind: str) -> Column:
    pattern, passes = RULES[kind]
    valid = F.filter(find_matches(text, pattern), lambda match: passes(match["value"]))
    return transform(valid, lambda match: span(lit(kind), match, False))


def _find_mentions(text: Column, seeds: Column) -> Column:
    """The identifiers of a text, with their patterns and the kind of a seed that they overlap."""
    found = F.filter(
        find_matches(text, _IDENTIFIER),
        lambda m: length(m["value"]) >= _MIN_IDENTIFIER_LENGTH,
    )

    def described(cover: Column) -> Column:
        return transform(
            found,
            lambda match: struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                xxhash64(lower(match["value"])).alias("instance"),
                _build_context_patterns(
                    lower(match["before"]), lower(match["after"])
                ).alias("patterns"),
                _find_overlapping_kind(cover, match).alias("seed"),
            ),
        )

    return bind(_drop_contained_spans(seeds), described)


def _drop_contained_spans(seeds: Column) -> Column:
    """The seeds by start, without those that end inside an earlier one. Their ends ascend too."""

    def outermost(ordered: Column) -> Column:
        reached = running(ordered["end"], greatest)
        return bind(
            reached, lambda ends: F.filter(ordered, lambda s, i: s["end"] == ends[i])
        )

    fields = ("start", "end", "kind")
    places = transform(seeds, lambda seed: struct(*[seed[f].alias(f) for f in fields]))
    return bind(sort_array(places), outermost)


def _find_overlapping_kind(cover: Column, match: Column) -> Column:
    """A binary search for the last seed that starts before the match ends."""

    def advance(passed: Column, level: Column) -> Column:
        further = passed + F.pow(lit(2), level).cast("int")
        return when(get(cover, further - 1)["start"] < match["end"], further).otherwise(
            passed
        )

    levels = sequence(log2(size(cover) + 1).cast("int"), lit(0))
    last = get(cover, aggregate(levels, lit(0), advance) - 1)
    return bind(last, lambda seed: when(seed["end"] > match["start"], seed["kind"]))


def _build_context_patterns(before: Column, after: Column) -> Column:
    """One or two words before a mention, one on each side, and two after it."""

    def from_words(words: Column) -> Column:
        far, near, following, beyond = (nullif(words[i], lit("")) for i in range(4))
        gap, slot = lit(" "), lit(" _ ")
        return array(
            concat(near, slot),
            concat(far, gap, near, slot),
            concat(near, slot, following),
            concat(slot, following, gap, beyond),
        )

    first_two = r"^\P{L}*+(\p{L}*+)\P{L}*+(\p{L}*+)"
    left = [
        reverse(regexp_extract(reverse(before), first_two, group)) for group in (2, 1)
    ]
    right = [regexp_extract(after, first_two, group) for group in (1, 2)]
    return array_compact(bind(array(*left, *right), from_words))


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda found: found["kind"] == kind)
