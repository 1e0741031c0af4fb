"""Detect credentials, including multi-part ones whose parts look harmless in isolation.

Matches of *strong* detectors are always reported. A short password, username or host is *weak*: it
is reported only if a complementary match occurs nearby in the same scope. A scope is a block of
text delimited by blank lines or `[section]` headers.

The scan uses only Spark expressions and joins. Text is scanned within its partition, and only the
candidate offsets are shuffled for the interval join.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.expressions import let, prefix_scan
from tillstar.llm.frames import (
    PassthroughColumns,
    checkpoint_with_shuffle_cleanup,
    with_columns_evaluated_once,
)
from tillstar.operators.joins import lookup_join

# Maximum number of characters between two parts of a credential.
MAX_GAP = 200

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretDetector:
    """Regex detector for a credential part. Group 2 captures the value and must end the match.

    A detector is weak if it `needs` a nearby match with one of the listed roles. Two weak matches
    confirm each other only if each needs the other's role. With `whole_match`, the reported span
    also includes the matched text before the value, such as a setting name.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"'`,;&<>(){}\[\]$*][^\s"'`,;&<>(){}\[\]]*)"""
_KEY_CHAR_PATTERN = r"[\w+/-]"
_URL_USER_PATTERN = r"""[^\s"'<>/:@\[\]]+"""
_URL_PASSWORD_PATTERN = r"""[^\s"'<>/@\[\]]+"""


def _build_setting_pattern(names: str) -> str:
    return rf"(?i)(?<![a-z])({names}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}"


STRONG_DETECTORS = (
    SecretDetector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        whole_match=True,
    ),
    SecretDetector("access", IDENTIFIER, r"()(AKIA[A-Z0-9]{16,})"),
    SecretDetector("hex", SECRET, r"()([0-9a-f]{24,})"),
)
WEAK_DETECTORS = (
    SecretDetector(
        "account",
        IDENTIFIER,
        _build_setting_pattern(
            "user(?:_?name)?|login|uid|(?:client|app|key)_?id|account_?(?:name|sid)"
        ),
        min_length=2,
        needs=(SECRET,),
    ),
    SecretDetector(
        "weak_secret",
        SECRET,
        _build_setting_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:api|access|account|secret)_?key"
        ),
        min_length=3,
        needs=(IDENTIFIER, ENDPOINT),
    ),
    SecretDetector(
        "bare_key",
        SECRET,
        rf"()(?<![\w+/.-])(?={_KEY_CHAR_PATTERN}{{30}})(?={_KEY_CHAR_PATTERN}*[a-z])(?={_KEY_CHAR_PATTERN}*[A-Z])(?={_KEY_CHAR_PATTERN}*\d)({_KEY_CHAR_PATTERN}+=*)",
        needs=(IDENTIFIER,),
    ),
    SecretDetector(
        "url_user",
        IDENTIFIER,
        rf"(://)({_URL_USER_PATTERN})(?=:{_URL_PASSWORD_PATTERN}@)",
        needs=(SECRET,),
    ),
    SecretDetector(
        "url_password",
        SECRET,
        rf"(://(?:{_URL_USER_PATTERN})?:)({_URL_PASSWORD_PATTERN})(?=@)",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    SecretDetector(
        "url_host",
        ENDPOINT,
        r"(://(?:[^\s/@]*@)?)(\w[\w.-]*(?::\d+)?)",
        needs=(SECRET,),
    ),
    SecretDetector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://)(\w[\w.:-]*)",
        needs=(SECRET,),
    ),
)
DEFAULT_DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_BREAK = SecretDetector(
    "scope_break", "", r"()(\n)(?=[\x20\t\r]*(?:\n|\[[^\[\]\n]*\][\x20\t\r]*\n))"
)
_CANDIDATES_SCHEMA = (
    "array<struct<start: int, number: int, end: int, finding_start: int>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DEFAULT_DETECTORS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Add `spans` with each finding's kind, start and end, sorted by start, then detector order.

    Offsets are zero-based code point indices with an exclusive end. Matches of one detector never
    overlap, and a weak match inside a strong one is omitted. An `assign` span starts at the
    setting name.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned
    independently, so ids may be null or duplicated. Other columns are preserved, but an existing
    `spans` column is overwritten.
    """
    passthrough = PassthroughColumns(
        docs, key=corpus.document_key(), text=corpus.text()
    )
    return passthrough.restore(
        _with_spans(passthrough.rows, detectors, max_gap, "finding_start"), "spans"
    )


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
    detectors: Sequence[SecretDetector] = DEFAULT_DETECTORS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Replace each run of overlapping findings in `text`, preserving all rows and columns.

    The length of each redacted text is written to `length_column`, if given. Rows without findings
    are unchanged. For assignments, only the value is redacted.
    """
    length = F.col(length_column) if length_column in docs.columns else F.lit(0)
    text, spans = F.col("text"), F.col("spans")
    passthrough = PassthroughColumns(
        docs, key=corpus.document_key(), text=corpus.nullable_text(), length=length
    )
    redacted = with_columns_evaluated_once(
        _with_spans(passthrough.rows, detectors, max_gap, "start"),
        redacted=F.when(F.size(spans) > 0, _redact_spans(text, spans, replacement)),
    )
    updated_columns = {"text": F.coalesce("redacted", "text")}
    if length_column:
        updated_columns[length_column.lower()] = F.coalesce(
            F.length("redacted"), "length"
        )
    return passthrough.restore(redacted, **updated_columns)


def _with_spans(
    docs: DataFrame,
    detectors: Sequence[SecretDetector],
    max_gap: int,
    start_column: str,
) -> DataFrame:
    """Add `spans` for the reported candidates, taking start offsets from `start_column`."""
    candidates = checkpoint_with_shuffle_cleanup(_find_candidates(docs, detectors))
    weak_candidates = candidates.filter("size(needs) > 0")
    confirmed_sql = f"""array_contains(needs, other.role)
        AND (size(other.needs) = 0 OR array_contains(other.needs, role))
        AND greatest(start - other.end, other.start - end) BETWEEN 0 AND {max_gap}"""
    contained_sql = (
        "size(other.needs) = 0 AND other.start <= start AND end <= other.end"
    )
    weak_results = (
        _join_nearby_candidates(weak_candidates, candidates, max_gap)
        .groupBy("key", start_column, "number", "end")
        .agg(
            F.expr(f"bool_or({confirmed_sql}) AND NOT bool_or({contained_sql})").alias(
                "reported"
            )
        )
    )
    strong_candidates = candidates.filter("size(needs) = 0").select(
        "key", start_column, "number", "end"
    )
    names = F.lit([detector.name for detector in detectors])
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct(start_column, "number", "end"))),
        lambda finding: F.struct(
            names[finding["number"]], finding[start_column], finding["end"]
        ),
    )
    # The size of each collected list is bounded by the document length.
    grouped_findings = strong_candidates.union(
        weak_results.filter("reported").drop("reported")
    ).groupBy("key")
    spans_by_doc = checkpoint_with_shuffle_cleanup(
        grouped_findings.agg(spans.cast(_SPANS_SCHEMA).alias("spans"))
    )
    joined = lookup_join(docs, spans_by_doc, "key", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _find_candidates(docs: DataFrame, detectors: Sequence[SecretDetector]) -> DataFrame:
    """Return a row per candidate: document key, scope, offsets, role, needs and detector index."""
    text = F.col("text")
    matches = [
        _extract_matches(text, detector, index)
        for index, detector in enumerate(detectors)
    ]
    scanned = with_columns_evaluated_once(
        docs.select("key", "text"), found=F.concat(*matches)
    )
    matches_with_breaks = F.concat("found", _extract_matches(text, _SCOPE_BREAK, -1))
    exploded = (
        scanned.filter("size(found) > 0")
        .select("key", F.inline(matches_with_breaks))
        .distinct()
    )
    scope = F.count_if(F.col("number") < 0).over(
        Window.partitionBy("key").orderBy("start")
    )
    required_roles = F.array(
        *[F.lit(list(detector.needs)).cast("array<string>") for detector in detectors]
    )
    detector_index = F.col("number")
    return (
        exploded.withColumn("scope", scope)
        .filter(detector_index >= 0)
        .withColumns(
            {
                "role": F.lit([detector.role for detector in detectors])[
                    detector_index
                ],
                "needs": required_roles[detector_index],
            }
        )
    )


def _extract_matches(
    text: Column, detector: SecretDetector, detector_index: int
) -> Column:
    """Extract a detector's candidates. End offsets are cumulative sums of gap and match lengths."""

    def build_span(end: Column, match: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def build_candidate(match: Column, value: Column) -> Column:
        start = match["end"] - F.length(value)
        end = match["end"]
        finding_start = (match["start"] if detector.whole_match else start).alias(
            "finding_start"
        )
        return F.struct(
            start.alias("start"), F.lit(detector_index), end.alias("end"), finding_start
        )

    pattern = F.lit(detector.pattern)
    gaps = F.split(text, pattern)
    full_matches = F.regexp_extract_all(text, pattern, 0)
    ends = prefix_scan(
        F.zip_with(gaps, full_matches, lambda a, b: F.length(a) + F.length(b)),
        operator.add,
    )
    candidates = F.zip_with(
        F.zip_with(ends, full_matches, build_span),
        F.regexp_extract_all(text, pattern, 2),
        build_candidate,
    )
    valid_candidates = F.filter(
        candidates,
        lambda candidate: candidate["end"] - candidate["start"] >= detector.min_length,
    )
    return F.when(
        text.rlike(detector.pattern), valid_candidates.cast(_CANDIDATES_SCHEMA)
    ).otherwise(F.array())


def _join_nearby_candidates(
    candidates: DataFrame, others: DataFrame, max_gap: int
) -> DataFrame:
    """Join each candidate to every `other` within `max_gap` characters in the same scope.

    This is a binned range join, so it can also return some pairs that are further apart. Binning
    bounds the fan-out per candidate, even in a dump of thousands of credentials.
    """

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(start / (max_gap + 1)), F.floor(end / (max_gap + 1)))
        )

    other = F.struct("start", "end", "role", "needs").alias("other")
    binned = others.select("key", "scope", other, explode_bins(0).alias("cell"))
    return candidates.withColumn("cell", explode_bins(max_gap)).join(
        binned, ["key", "scope", "cell"]
    )


def _redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace the spans in `text`. Fixed-width UTF-32 allows slicing without scanning the text."""
    gap_starts = F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))
    gap_ends = F.concat(spans["start"], F.array(F.length(text)))
    gap_bounds = F.zip_with(
        gap_starts, gap_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    gaps = F.filter(gap_bounds, lambda gap: gap["start"] <= gap["end"])

    def extract_segment(encoded: Column, gap: Column) -> Column:
        content = F.substring(
            encoded, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), content), "UTF-32")

    segments = let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(gaps, lambda gap: extract_segment(encoded, gap)),
    )
    return F.array_join(segments, replacement)
