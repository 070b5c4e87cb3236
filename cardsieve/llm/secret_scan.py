"""Detect credentials in text, including multi-part credentials that are only sensitive in combination.

Strong matches are always reported. Weak matches, such as a username, short password or host, are
reported only if an interval join finds a complementary part nearby in the same scope.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from cardsieve.llm.batches import with_kernel_columns
from cardsieve.llm.text import column, to_valid_utf8
from cardsieve.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Regex detector for one kind of credential part.

    ``pattern`` must be ASCII-only and valid in both ``re`` and RE2. Its last capture group, or the full match if
    it has none, is the part's value and ends its span. Values that are too short or fail ``plausible`` are dropped.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    strong: bool = False
    plausible: Callable[[str], bool] = bool

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, value_start, end)`` for each leftmost non-overlapping match that passes validation."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= self.min_length and self.plausible(value):
                yield match.start(), *match.span(match.re.groups)


def _looks_random(value: str) -> bool:
    return len(set(value)) >= 12 and all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


def _is_not_placeholder(value: str) -> bool:
    return len(set(value)) > 1 and not re.fullmatch(
        r"[$%{<\[].*|none|null|true|false", value, re.IGNORECASE
    )


# Match a key-value delimiter, and a value made of printable ASCII other than quotes and separators.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([!#-%(-+\--:<-~]+)"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        8,
        True,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]+", 16, True),
    Detector("hex", SECRET, r"[0-9a-f]{32,}", 32, True),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|account|(?:user|client|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        2,
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[\w.%+-]{0,64}:([^\s/@]{1,256})@",
        plausible=_is_not_placeholder,
    ),
    Detector(
        "password",
        SECRET,
        rf"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|(?:secret|access|private|account)_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        4,
        plausible=_is_not_placeholder,
    ),
    Detector("opaque", SECRET, r"[A-Za-z0-9+/_-]{24,}={0,2}", plausible=_looks_random),
    Detector(
        "url",
        ENDPOINT,
        r"\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]{1,321}@)?([\w.-]+(?::[0-9]{1,5})?)",
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]+(?::[0-9]{{1,5}})?)",
        3,
    ),
    Detector("socket", ENDPOINT, r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}\b"),
)

# Scopes are delimited by a blank line, a line of dashes or a section header such as '[default]'.
_SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*\n|-{3,}[ \t\r]*\n|\[[^\[\]\n]{1,80}\][ \t\r]*\n)"
_PARTS_SCHEMA = (
    "parts array<struct<start:int, detector:int, end:int, value_start:int,"
    " kind:string, role:string, strong:boolean, scope:int>>"
)


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_gap: int = 200,
    detectors: Sequence[Detector] = (*STRONG_DETECTORS, *WEAK_DETECTORS),
) -> DataFrame:
    """Return each input row's id and ``spans``, an array of ``(kind, role, strong, start, value_start, end)``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then by detector
    order. A secret and an identifier or endpoint complement each other if they are at most ``max_gap`` code
    points apart. A weak part with the same value span as a strong part is dropped as a duplicate.

    Null or empty texts have no spans. Rows are scanned independently, so ids may be null or duplicated.
    """
    if max_gap < 1:
        raise ValueError("The reach must be at least 1")
    inputs = docs.select(
        column(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    scanned = with_kernel_columns(
        inputs, lambda: partial(_find_parts, detectors), [col("text")], _PARTS_SCHEMA
    )
    scanned = materialize(
        scanned.select("id", "parts", monotonically_increasing_id().alias("row"))
    )

    # Nearly all rows have no weak part or no possible complement, so they can skip the shuffle.
    needs_join = expr(
        f"exists(parts, p -> NOT p.strong) AND exists(parts, p -> p.role = '{SECRET}')"
        f" AND exists(parts, p -> p.role != '{SECRET}')"
    )
    strong_parts = F.filter("parts", lambda part: part["strong"])
    linked = (
        _find_linked_parts(scanned.filter(needs_join), max_gap)
        .groupBy("row")
        .agg(collect_set("part").alias("linked"))
    )
    joined = scanned.filter(needs_join).join(linked, "row", "left")
    findings = (
        scanned.filter(~needs_join)
        .select("id", strong_parts.alias("parts"))
        .unionByName(
            joined.select(
                "id", concat(strong_parts, coalesce("linked", array())).alias("parts")
            )
        )
    )
    return findings.select(
        col("id").alias(id_column),
        transform(sort_array("parts"), _make_span).alias("spans"),
    )


def _make_span(part: Column) -> Column:
    return struct(
        *(
            part[name].alias(name)
            for name in ("kind", "role", "strong", "start", "value_start", "end")
        )
    )


def _find_linked_parts(scanned: DataFrame, max_gap: int) -> DataFrame:
    """Return ``(row, part)`` for weak parts that have a complementary part within ``max_gap`` code points.

    Offsets are split into buckets of width ``max_gap``, and only parts that share a bucket are compared. Each
    bucket holds few parts, so the cost per part stays constant even in files with thousands of credentials.
    """

    def explode_buckets(parts: DataFrame, padding: int) -> DataFrame:
        buckets = f"sequence((part.start - {padding}) DIV {max_gap}, (part.end + {padding}) DIV {max_gap})"
        return parts.selectExpr("row", "part", f"explode({buckets}) AS stretch")

    parts = scanned.select("row", explode("parts").alias("part"))
    weak = explode_buckets(parts.filter("NOT part.strong"), max_gap).alias("w")
    others = explode_buckets(parts, 0).alias("o")
    join_condition = expr(
        "w.row = o.row AND w.part.scope = o.part.scope AND w.stretch = o.stretch"
        f" AND (w.part.role = '{SECRET}') = (o.part.role != '{SECRET}')"
        f" AND o.part.start <= w.part.end + {max_gap} AND w.part.start <= o.part.end + {max_gap}"
    )
    return weak.join(others, join_condition, "left_semi").select("row", "part")


def _find_parts(detectors: Sequence[Detector], texts: pa.Array) -> tuple[list]:
    matches = [[] for _ in range(len(texts))]
    for detector_id, detector in enumerate(detectors):
        # Few texts match, so prefilter with Arrow's regex engine, which is much faster than ``re``.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            matches[row] += [
                (detector_id, detector, *offsets)
                for offsets in detector.matches(texts[row].as_py())
            ]
    return (
        [
            _matches_to_parts(texts[row].as_py(), hits) if hits else []
            for row, hits in enumerate(matches)
        ],
    )


def _matches_to_parts(text: str, matches: list[tuple]) -> list[tuple]:
    breaks = [match.start() for match in re.finditer(_SCOPE_BREAK_PATTERN, text)]
    strong_spans = {
        (value_start, end)
        for _, detector, _, value_start, end in matches
        if detector.strong
    }
    return [
        (
            start,
            detector_id,
            end,
            value_start,
            detector.kind,
            detector.role,
            detector.strong,
            bisect_right(breaks, start),
        )
        for detector_id, detector, start, value_start, end in matches
        if detector.strong or (value_start, end) not in strong_spans
    ]
