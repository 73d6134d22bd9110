"""Keyed, format-preserving PII pseudonymization that runs entirely in the JVM.

Card numbers keep a valid check digit and dates remain valid dates. For a given key, the mapping is
consistent across documents and collision-free, with no lookup table or shuffle. Anyone with the key
can reverse it, so this is pseudonymization, not anonymization. A digest of the key appears in the
query plan, so treat plans and event logs as sensitive too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailshelf.llm.expressions import let
from trailshelf.llm.feistel import permute
from trailshelf.llm.personal_formats import FORMATS, PREFILTER_PATTERN

KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

_PATTERNS = dict.fromkeys(fmt.pattern for fmt in FORMATS)
# Do not match inside a longer word or number, except before the "T" separator of an ISO 8601 timestamp.
_PII_PATTERN = rf"(?<![A-Za-z0-9])(?:{'|'.join(_PATTERNS)})(?=T\d\d:|[^A-Za-z0-9]|$)"


def _case_by_format(field: str) -> str:
    cases = " ".join(
        f"WHEN {index} THEN {getattr(fmt, field)}" for index, fmt in enumerate(FORMATS)
    )
    return f"CASE format {cases} END"


def _replacement_sql(key: str, inverse: bool) -> str:
    """Build SQL for the ``kind`` and replacement ``text`` of ``found``. Invalid matches are unchanged, with a null kind."""
    format_cases = " ".join(
        f"WHEN if(found RLIKE r'^(?:{fmt.pattern})$', {fmt.is_valid}, false) THEN {index}"
        for index, fmt in enumerate(FORMATS)
    )
    return let(
        f"named_struct('kind', kind, 'text', coalesce({_case_by_format('spelling')}, found))",
        figures="regexp_replace(found, '[^0-9]', '')",
        format=f"CASE {format_cases} END",
        kind=f"array({', '.join(repr(fmt.kind) for fmt in FORMATS)})[format]",
        digits=_case_by_format("digits"),
        mixed=permute("digits", key, "kind", inverse),
    )


def _rewrite_text(key: str, inverse: bool = False) -> Column:
    """Return a struct column with the rewritten ``text`` and the ``kinds`` of the replaced values."""
    if not key:
        raise ValueError("Pseudonyms need a key that is not empty.")
    interleaved = "array_join(zip_with(between, replaced, (plain, new) -> concat_ws('', plain, new.text)), '')"
    rewritten_line = let(
        f"named_struct('text', {interleaved}, 'kinds', array_compact(replaced.kind))",
        between=f"split(line, r'{_PII_PATTERN}')",
        replaced=f"transform(regexp_extract_all(line, r'{_PII_PATTERN}', 0), found -> {_replacement_sql(key, inverse)})",
    )
    unchanged_line = (
        "named_struct('text', line, 'kinds', cast(array() AS array<string>))"
    )
    line_lambda = f"line -> if(line RLIKE '{PREFILTER_PATTERN}', {rewritten_line}, {unchanged_line})"
    result_struct = "named_struct('text', array_join(lines.text, chr(10)), 'kinds', coalesce(flatten(lines.kinds), array()))"
    return F.expr(
        let(result_struct, lines=f"transform(split(text, chr(10)), {line_lambda})")
    )


def pseudonymize_text(key: str) -> Column:
    """Return the ``text`` column with PII replaced by pseudonyms."""
    return _rewrite_text(key)["text"]


def depseudonymize_text(key: str) -> Column:
    """Return the ``text`` column with pseudonyms generated using ``key`` restored to their original values."""
    return _rewrite_text(key, inverse=True)["text"]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize each row, returning ``doc_id``, ``text``, ``n_replaced`` and ``n_<kind>`` for each of ``KINDS``.

    Text length is always preserved, and only valid PII matches are modified. Null and empty texts
    are unchanged, with counts of 0. Overlaps resolve to the leftmost match, then by order in
    ``FORMATS``. Null IDs and duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    count_exprs = [
        f"bigint(size(filter(kinds, kind -> kind = '{kind}'))) AS n_{kind}"
        for kind in KINDS
    ]
    rewritten = docs.select("doc_id", F.inline(F.array(_rewrite_text(key))))
    return rewritten.selectExpr(
        "doc_id", "text", "bigint(size(kinds)) AS n_replaced", *count_exprs
    )
