"""Detect credentials in text using only Spark SQL.

Base detector matches are always reported. Weak matches, such as a user name, a long random string or a host, are
usually harmless and are reported only when linked into a credential: a secret plus an access identifier or endpoint,
within ``max_distance`` characters and in the same scope. A blank line, a section heading or a ``---`` line ends a
scope. Candidates are exploded into rows with their positions and linked with a binned range join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tillbook.functions.expressions import named
from tillbook.llm.frames import (
    distinct_texts,
    with_join_hint,
    store,
    join_text_attributes,
)
from tillbook.llm.spans import merge_spans, replace_spans

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, linked: boolean>>"
)
MAX_LINK_DISTANCE = 200


class Detector(NamedTuple):
    """A detection rule that selects the leftmost, non-overlapping ``pattern`` matches that also match ``required``.

    Linked matches must not overlap unless one detector is ``nested``, such as a login embedded in a URL.
    """

    name: str
    role: str
    pattern: str
    required: str = ""
    nested: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ANY_VALUE = r"""[^\s"',;]{3,}+"""
_SECRET_ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)"
    + _ASSIGNMENT_OPERATOR
    + r"[A-Za-z0-9+/_.=-]"
)

# Always reported, whether or not they are linked.
BASE_DETECTORS = (
    Detector(
        "assign", SECRET, _SECRET_ASSIGNMENT + "+", rf"\A{_SECRET_ASSIGNMENT}{{6}}"
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
)
# Reported only when linked to a nearby match with a complementary role.
WEAK_DETECTORS = (
    Detector(
        "user",
        IDENTIFIER,
        r"(?i:user(?:_?name)?|login|(?:client|account|app|key)_?id)"
        + _ASSIGNMENT_OPERATOR
        + r"[\w.@-]{3,}+",
    ),
    Detector(
        "key",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}+={0,2}",
        r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "short_secret",
        SECRET,
        r"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin)"
        + _ASSIGNMENT_OPERATOR
        + _ANY_VALUE,
    ),
    Detector("url_login", SECRET, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", nested=True),
    Detector("url", ENDPOINT, r"""(?<![a-z])[a-z][a-z0-9+]{1,15}://[^\s"'<>]++"""),
    Detector(
        "host",
        ENDPOINT,
        r"(?i:host(?:name)?|server|endpoint)"
        + _ASSIGNMENT_OPERATOR
        + r"[\w-]++\.[\w.:-]++",
    ),
)
_SCOPE_END_DETECTOR = Detector(
    SCOPE_END, SCOPE_END, r"\n[\x20\t]*+(?:\[[^\[\]\n]++\]|---++)?[\x20\t\r]*+(?=\n)"
)
_DETECTORS = (*BASE_DETECTORS, *WEAK_DETECTORS, _SCOPE_END_DETECTOR)

# Every finding requires a base match or a secret, each of which contains one of these keywords or a long token.
_PREFILTER_KEYWORDS = ("pass", "pwd", "pin", "secret", "token", "key", "://")
_LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24}"


def _may_contain_secrets(text: Column) -> Column:
    """Build a cheap prefilter with no false negatives, so most texts skip the detector regexes and the shuffle."""
    has_assignment = (text.contains(":") | text.contains("=")) & text.rlike(
        f"(?i){'|'.join(_PREFILTER_KEYWORDS)}"
    )
    return has_assignment | text.contains("AKIA") | text.rlike(_LONG_TOKEN)


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per detector match, with its character and byte offsets.

    Spark does not expose match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def extract_matches(detector_index: int, detector: Detector) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            fields = {
                "order": lit(detector_index),
                "role": lit(detector.role),
                "nested": lit(detector.nested),
                "valid": match.rlike(detector.required),
                "chars": length(match),
                "bytes": octet_length(match),
                "gap_chars": length(gap),
                "gap_bytes": octet_length(gap),
            }
            return when(
                match.isNotNull(),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        matches = regexp_extract_all("text", lit(detector.pattern), 0)
        return array_compact(
            zip_with(matches, split("text", detector.pattern), build_match_struct)
        )

    all_matches = concat(
        *(extract_matches(index, detector) for index, detector in enumerate(_DETECTORS))
    )
    running_window = (
        "OVER (PARTITION BY digest, order ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    end_offsets = named(
        end=f"sum(gap_chars + chars) {running_window}",
        byte_end=f"sum(gap_bytes + bytes) {running_window}",
    )
    scope = f"count_if(role = '{SCOPE_END}') OVER (PARTITION BY digest ORDER BY end - chars)"
    return (
        texts.select("digest", posexplode(all_matches).alias("place", "match"))
        .select("digest", "place", "match.*")
        .select("*", *end_offsets)
        .filter("valid")
        .select(
            "*", *named(start="end - chars", byte_start="byte_end - bytes", scope=scope)
        )
        .filter(col("role") != SCOPE_END)
        .select(
            "digest",
            "scope",
            "order",
            "role",
            "nested",
            "start",
            "end",
            "byte_start",
            "byte_end",
        )
    )


def _find_linked_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return ``digest``, ``order`` and ``start`` for candidates that have a nearby match with a complementary role.

    Matches from one detector never overlap, so rows per bin are bounded and the join is linear in text length.
    """

    def explode_bins(padding: int) -> DataFrame:
        bins = f"explode(sequence(greatest(start - {padding}, 0) DIV {max_distance}, (end + {padding}) DIV {max_distance}))"
        return candidates.withColumn("bin", expr(bins))

    same_bin = " AND ".join(
        f"part.{key} = other.{key}" for key in ("digest", "scope", "bin")
    )
    complementary = f"(part.role = '{SECRET}') != (other.role = '{SECRET}')"
    within_distance = f"other.start <= part.end + {max_distance} AND part.start <= other.end + {max_distance}"
    nested_or_disjoint = "part.nested OR other.nested OR part.end <= other.start OR other.end <= part.start"
    join_condition = expr(
        f"{same_bin} AND {complementary} AND {within_distance} AND ({nested_or_disjoint})"
    )
    linked = (
        explode_bins(0)
        .alias("part")
        .join(explode_bins(max_distance).alias("other"), join_condition, "left_semi")
    )
    return linked.select("digest", "order", "start").distinct()


def _select_findings(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return the base matches and linked weak matches for each distinct text."""
    prefiltered = docs.select(*named(text="string(text)")).filter(
        _may_contain_secrets(col("text"))
    )
    candidates = store(_extract_candidates(distinct_texts(prefiltered)))
    linked = _find_linked_candidates(candidates, max_distance).withColumn(
        "linked", lit(True)
    )
    flagged = candidates.join(linked, ["digest", "order", "start"], "left").fillna(
        {"linked": False}
    )
    return flagged.filter(f"linked OR order < {len(BASE_DETECTORS)}")


def find_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start``, ``end`` and whether it is ``linked`` to another finding.

    Offsets are zero-based code point positions with an exclusive end. Findings are sorted by start, then by
    detector order. Null or empty text yields an empty array.
    """
    kind = array(*(lit(detector.name) for detector in _DETECTORS))[col("order")].alias(
        "kind"
    )
    sortable_finding = struct(
        "start", "order", struct(kind, "start", "end", "linked").alias("finding")
    )
    secrets = sort_array(collect_list(sortable_finding))["finding"].alias("secrets")
    docs, attributes_col = join_text_attributes(
        docs,
        with_join_hint(
            store(_select_findings(docs, max_distance).groupBy("digest").agg(secrets))
        ),
    )
    return docs.withColumn(
        "secrets",
        coalesce(col(attributes_col)["secrets"], array().cast(FINDINGS_SCHEMA)),
    ).drop(attributes_col)


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each finding with ``mask``, merging overlapping findings first. Texts without findings are unchanged."""
    spans = _select_findings(docs, max_distance).select(
        "digest", *named(start="byte_start", end="byte_end")
    )
    docs, attributes_col = join_text_attributes(
        docs, with_join_hint(store(merge_spans(spans, "digest")))
    )
    return docs.withColumn(
        "text", replace_spans(col("text"), col(attributes_col)["spans"], mask)
    ).drop(attributes_col)
