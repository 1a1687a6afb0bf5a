"""Finding credentials, including those that show only as several parts, in built-in expressions.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. A strong
detector is trusted by itself. A weak one matches too much ordinary text for that, so its match is
reported only if a complementary part lies in the same *scope* and within reach: a secret needs an
identifier or an endpoint, and those need a secret. A scope ends at a blank line, a ``[section]``
heading or a ``---`` rule.

Only the places of the parts are shuffled. The interval join meets each part with at most six
summaries of its neighbourhood, never with the other parts one by one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.llm.columns import PassthroughColumns, document_key, let, document_text
from outlay.sources.scratch import materialize

MAX_LINK_DISTANCE = 300
PLACEHOLDER = "[REDACTED]"
_SECTION_LENGTH = 256


@dataclass(frozen=True)
class Detector:
    """Leftmost, non-overlapping matches of a pattern whose first group, the value, ends it.

    A match whose value is shorter than ``min_length`` is dropped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/_-]"
_URL_PART = r"[^\s/:@]{1,256}"


def _build_setting_pattern(names: str, value: str) -> str:
    return rf"(?i:(?<![a-z])(?:{names})){_ASSIGNMENT}({value})"


# Findings that start at one place are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        min_length=8,
    ),
    Detector("access", "identifier", "(AKIA[A-Z0-9]{12,})", strong=True),
    Detector("hex", "secret", "([0-9a-f]{32,})", strong=True),
    Detector(
        "passphrase",
        "secret",
        _build_setting_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin|secret|token|key", r"""[^\s"',;]{4,}"""
        ),
    ),
    Detector(
        "opaque",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{24}})(?={_BASE64}*?[0-9])(?={_BASE64}*?[a-z])"
        rf"(?={_BASE64}*?[A-Z])(?<![.:])({_BASE64}+=*)",
    ),
    Detector("userinfo", "secret", rf"(?<=://){_URL_PART}:([^\s/@]{{1,256}})(?=@)"),
    Detector(
        "login",
        "identifier",
        _build_setting_pattern(
            r"user(?:_?name)?|login|uid|(?:client|key|app)_?id|account_?s?id",
            r"[\w.@-]+",
        ),
    ),
    Detector(
        "host",
        "endpoint",
        _build_setting_pattern("host(?:name)?|server", r"[\w.-]+(?::\d+)?"),
    ),
    Detector(
        "url",
        "endpoint",
        r"(?<![\w+])[a-z][a-z0-9+]{1,15}://(?:[^\s/@]{1,512}@)?([\w.:-]*\w)",
    ),
)
_SCOPE_BREAK = Detector(
    "break", "break", r"(\n[ \t\r]*(?=\n|---|\[[^\]\n]{1,80}\][ \t\r]*(?:\n|\z)))"
)
# Whatever is reported is, or is linked to, a strong match, a setting or a URL.
_PREFILTER_PATTERN = (
    r"""AKIA|[0-9a-f]{32}|[:=](?://|(?<=(?i:word|wd|pass|phrase|pin|secret|token|key|user|name"""
    r"""|login|id|host|server|[\x20"']).))"""
)
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint,"
    " confidential: boolean, strong: boolean, linked: boolean>>"
)


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add ``secrets``, every finding in the whole text, by start and then by detector.

    A finding has its ``kind``; ``start``, ``end`` and ``value_start`` in code points; whether the
    value is ``confidential``; whether the detector is ``strong``; and whether it is ``linked`` to a
    complementary part that starts at most ``reach`` code points away. A weak match whose
    value lies inside a strong one is not reported again.

    A null or empty text has no findings. Every row stays, whatever its id, with all its columns;
    one named ``secrets`` is replaced.
    """
    carried = PassthroughColumns(docs, ["secrets"])
    return carried.restore(_with_findings(carried, reach))


def redact_secrets(
    docs: DataFrame,
    reach: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the value of every confidential finding in ``text``; overlapping ones only once.

    Names of settings, logins and hosts stay readable. ``length_column`` is set to the new length of
    a text that changes. Other texts, null included, and all other columns stay as they are.
    """
    lengths = {length_column: F.col(length_column)} if length_column else {}
    carried = PassthroughColumns(docs, ["text", *lengths])
    values = F.transform(
        F.filter("secrets", lambda finding: finding.confidential),
        lambda finding: F.struct(
            finding.value_start.alias("start"), finding.end.alias("end")
        ),
    )
    redacted = F.when(
        F.size(values) > 0, _redact_spans(document_text(), values, placeholder)
    )
    rows = _with_findings(carried, reach, **lengths).withColumn("redacted", redacted)
    changes = {name: F.coalesce(F.length("redacted"), name) for name in lengths}
    return carried.restore(
        rows.withColumns({"text": F.coalesce("redacted", "text"), **changes})
    )


def _with_findings(
    carried: PassthroughColumns, reach: int, **working: Column
) -> DataFrame:
    """Texts that cannot hold a finding, which is nearly all, bypass the search and the join."""
    document = F.struct(
        document_key().alias("key"), F.xxhash64(document_text()).alias("content")
    )
    rows = carried.set_aside(
        document=document, text=F.col("text").cast("string"), **working
    )
    any_secret = "|".join(
        d.pattern for d in DETECTORS if d.strong or d.role == "secret"
    )
    worth_searching = document_text().rlike(_PREFILTER_PATTERN) & document_text().rlike(
        any_secret
    )
    suspects = rows.filter(worth_searching)
    parts = materialize(_extract_scoped_matches(suspects), "parts")
    searched = suspects.join(
        _collect_findings(_with_links(parts, reach)), "document", "left"
    )
    everything = searched.unionByName(
        rows.filter(~worth_searching), allowMissingColumns=True
    )
    return everything.withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(_FINDINGS_SCHEMA))
    )


def _matches(rank: int, detector: Detector) -> Column:
    """The lengths of each match, of its value and of the gap before it."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    pieces = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )
    described = F.transform(
        pieces,
        lambda piece, number: F.struct(
            F.lit(rank).alias("rank"),
            number.alias("number"),
            *(F.length(piece[name]).alias(name) for name in ("gap", "match", "value")),
        ),
    )
    return F.when(text.rlike(detector.pattern), described).otherwise(F.array())


def _extract_scoped_matches(docs: DataFrame) -> DataFrame:
    """One row per match, placed by adding up the lengths before it, with its scope's number."""
    detectors = (*DETECTORS, _SCOPE_BREAK)
    matches = F.concat(
        *(_matches(rank, detector) for rank, detector in enumerate(detectors))
    )
    found = (
        docs.select("document", document_text().alias("text"))
        .select("document", F.inline(matches))
        .filter(F.col("match").isNotNull())
        .repartition("document")
        .distinct()
    )

    def of_detector(attribute: str) -> Column:
        return F.lit([getattr(detector, attribute) for detector in detectors])[
            F.col("rank")
        ]

    by_detector = Window.partitionBy("document", "rank").orderBy("number")
    placed = found.withColumn(
        "end", F.sum(F.col("gap") + F.col("match")).over(by_detector)
    )
    parts = placed.filter(F.col("value") >= of_detector("min_length")).select(
        "document",
        "rank",
        *(
            of_detector(attribute).alias(attribute)
            for attribute in ("kind", "role", "strong")
        ),
        (F.col("end") - F.col("match")).alias("start"),
        (F.col("end") - F.col("value")).alias("value_start"),
        "end",
    )
    is_break = F.col("role") == _SCOPE_BREAK.role
    ending_later = Window.partitionBy("document").orderBy(F.desc("end"))
    covered_from = F.min(F.when(F.col("strong"), F.col("start"))).over(ending_later)
    is_new = (
        F.col("strong") | covered_from.isNull() | (covered_from > F.col("value_start"))
    )
    scoped = parts.withColumns(
        {"scope": F.count_if(is_break).over(ending_later), "is_new": is_new}
    )
    return scoped.filter(~is_break & F.col("is_new")).drop("is_new")


def _with_links(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``, by an interval join on cells that are ``reach`` code points wide.

    If any part of a neighbouring cell is within reach, then so is its first or its last.
    """
    is_secret = F.col("role") == "secret"
    start = F.col("start")
    cell = F.floor(start / reach)
    cells = parts.groupBy(
        "document", "scope", cell.alias("cell"), is_secret.alias("offers_secret")
    )
    cells = cells.agg(F.min("start").alias("first"), F.max("start").alias("last"))
    probes = parts.withColumn("offers_secret", ~is_secret).withColumn(
        "cell", F.explode(F.sequence(cell - 1, cell + 1))
    )
    within_reach = (F.col("first") <= start + reach) & (F.col("last") >= start - reach)
    met = probes.join(cells, ["document", "scope", "cell", "offers_secret"], "left")
    return met.groupBy(*parts.columns).agg(
        (F.count_if(within_reach) > 0).alias("linked")
    )


def _collect_findings(parts: DataFrame) -> DataFrame:
    confidential = (F.col("strong") | (F.col("role") == "secret")).alias("confidential")
    finding = F.struct(
        "kind", "start", "end", "value_start", confidential, "strong", "linked"
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("start", "rank", finding.alias("finding")))
    )
    reported = parts.filter(F.col("strong") | F.col("linked"))
    return reported.groupBy("document").agg(in_order["finding"].alias("secrets"))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """With starts and ends sorted apart, the text to keep lies from each end to the next start.

    It is cut from sections of equal length, so that no cut has to read all that stands before it.
    """
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("bigint")).alias(
            "start"
        ),
        F.array_append(
            F.sort_array(spans["start"]), F.length(text).cast("bigint")
        ).alias("end"),
    )

    def stitch(sections: Column, last: Column) -> Column:
        real = F.filter(
            gaps, lambda gap, at: (gap.end > gap.start) | (at == 0) | (at == last)
        )
        kept = F.transform(
            real, lambda gap: _substring_from_sections(sections, gap.start, gap.end)
        )
        return F.concat_ws(placeholder, kept)

    sections = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_SECTION_LENGTH}}}+"), 0)
    return let(
        sections, lambda bound: let(F.size(spans), lambda last: stitch(bound, last))
    )


def _substring_from_sections(sections: Column, start: Column, end: Column) -> Column:
    first = F.floor(start / _SECTION_LENGTH)
    beyond = F.ceil(end / _SECTION_LENGTH)
    covering = F.concat_ws("", F.slice(sections, first + 1, beyond - first))
    return F.substring(covering, start % _SECTION_LENGTH + 1, end - start)
