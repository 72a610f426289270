"""Credential detection, including multi-part credentials, using only Spark SQL functions.

A credential consists of an identifier, a secret and often an endpoint. Strong parts are reported on their own. Weak
parts, such as a username, a host or a random 40-character string, are too common for that and are reported only when
a complementary part is nearby in the same paragraph. This interval join is implemented as an equi-join on
fixed-width bins of character offsets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skillmarket.llm.joins import TEXT_KEY, join_on_text_key, select_keyed_texts
from skillmarket.sources.scratch import drop_materialized, materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """Detection rule for one kind of credential part.

    Selects the leftmost, non-overlapping matches of the Java regex ``pattern`` that also contain a match of ``check``.
    """

    kind: str
    role: str | None
    pattern: str
    check: str = ""
    weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_BASE64 = r"[A-Za-z0-9+/_-]"

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        check=rf"\A[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{6}}",
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", SECRET, r"[0-9a-f]{24,}"),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|login|uid|(?:client|account|key)_?s?id){_ASSIGNMENT}[\w.@+-]{{2,}}",
        weak=True,
    ),
    Rule(
        "phrase",
        SECRET,
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin){_ASSIGNMENT}[^\s"',;]{{3,}}""",
        weak=True,
    ),
    Rule(
        "key",
        SECRET,
        rf"(?<!{_BASE64}){_BASE64}{{32,}}={{0,2}}",
        check=r"\A(?=[^A-Z]*[A-Z])(?=[^a-z]*[a-z])(?=[^0-9]*[0-9])",
        weak=True,
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"""(?<![A-Za-z])(?:[a-z]{{2,12}}+://|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT})[^\s"'<>,;]{{3,}}""",
        weak=True,
    ),
)

# A blank line ends a scope.
SCOPE_BREAK = r"\n[\x20\t\r]*\n"

_MATCHES = (
    "array<struct<rule: int, number: int, gap: int, length: int, checked: boolean>>"
)


def _find_rule_matches(
    docs: DataFrame, part_rules: tuple[Rule, ...], scope_break: str
) -> DataFrame:
    """Return one row per match with its ``rule`` index, length, ``gap`` from the previous match and check result.

    Scope breaks are treated as an extra rule and are only emitted for texts that match another rule.
    """
    rules = [*part_rules, Rule("scope", None, scope_break)]
    match_cols = [
        regexp_extract_all("text", lit(rule.pattern), 0).alias(f"found_{i}")
        for i, rule in enumerate(rules)
    ]

    def build_match_structs(i: int, rule: Rule) -> Column:
        def to_match_struct(pair: Column, match_index: Column) -> Column:
            match = pair[f"found_{i}"]
            return struct(
                lit(i),
                match_index,
                length(pair.gap),
                length(match),
                match.rlike(rule.check),
            )

        gaps = F.slice(split("text", rule.pattern), 1, size(f"found_{i}")).alias("gap")
        matches = transform(arrays_zip(f"found_{i}", gaps), to_match_struct)
        return when(size(f"found_{i}") > 0, matches.cast(_MATCHES)).otherwise(array())

    all_matches = concat(
        *[build_match_structs(i, rule) for i, rule in enumerate(rules)]
    )
    has_part = sum((size(f"found_{i}") for i in range(len(part_rules))), lit(0)) > 0
    return (
        select_keyed_texts(docs)
        .select("*", *match_cols)
        .select(*TEXT_KEY, inline(when(has_part, all_matches)))
    )


def _find_secret_parts(
    docs: DataFrame, rules: tuple[Rule, ...], scope_break: str
) -> DataFrame:
    """Return each part's ``rule``, ``start``, ``end`` and ``scope``, excluding weak parts inside a strong one."""
    matches = _find_rule_matches(docs, rules, scope_break)
    # All later steps operate within a single text, so this is the only shuffle. It also deduplicates rows.
    deduped = matches.repartition(*TEXT_KEY).distinct()
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*TEXT_KEY, "rule").orderBy("number")
    )
    spans = (
        deduped.withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .filter("checked")
    )

    is_break = col("rule") == len(rules)
    is_weak = col("rule").isin([i for i, r in enumerate(rules) if r.weak])
    running_window = Window.partitionBy(*TEXT_KEY).orderBy("start")
    scoped_spans = spans.withColumns(
        {
            "weak": is_weak,
            "is_secret": col("rule").isin(
                [i for i, rule in enumerate(rules) if rule.role == SECRET]
            ),
            "scope": count_if(is_break).over(running_window),
            "covered_to": F.max(
                when(~is_weak & ~is_break, col("end")).otherwise(0)
            ).over(running_window),
        }
    )
    parts = scoped_spans.filter(
        ~is_break & ~(col("weak") & (col("end") <= col("covered_to")))
    )
    return parts.select(*TEXT_KEY, "scope", "rule", "weak", "is_secret", "start", "end")


def _find_paired_weak_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return weak parts within ``max_distance`` characters of a non-overlapping complementary part.

    Parts are joined on bins of ``max_distance`` characters. Each bin holds a bounded number of part boundaries,
    which limits join fan-out.
    """

    def to_bin(position: Column) -> Column:
        return floor(position / max(max_distance, 1))

    def explode_bins(df: DataFrame, *positions: Column) -> DataFrame:
        bins = explode(array_distinct(array(*map(to_bin, positions))))
        return df.withColumn("text_key", struct(*TEXT_KEY)).withColumn("stretch", bins)

    start, end = col("start"), col("end")
    candidates = explode_bins(
        parts.filter("weak"), start - max_distance, start, end, end + max_distance
    )
    complements = explode_bins(parts, start, end).select(
        "text_key",
        "scope",
        "stretch",
        (~col("is_secret")).alias("is_secret"),
        struct(start, end).alias("partner"),
    )
    pairs = candidates.join(complements, ["text_key", "scope", "stretch", "is_secret"])
    distance = greatest(start - col("partner.end"), col("partner.start") - end)
    return pairs.filter(distance.between(0, max_distance)).select(*parts.columns)


def find_secrets(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    max_distance: int = 200,
    scope_break: str = SCOPE_BREAK,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and exclusive ``end``, in code points.

    Strong-rule matches are always reported. A weak secret requires an identifier or endpoint within ``max_distance``
    characters with no ``scope_break`` in between; a weak identifier or endpoint likewise requires a secret. Findings
    may overlap. They are sorted by ``start``, with ties broken by the order of ``rules``.

    Null or empty texts have no findings, and texts may have any length. Each row's result depends only on its own
    text, so null ids, duplicate ids and duplicate rows are preserved. Empty input yields empty output. An existing
    ``secrets`` column is overwritten.
    """
    parts = materialize(
        _find_secret_parts(docs, rules, scope_break), "credential-parts"
    )
    parts_by_text = (
        parts.filter("NOT weak")
        .union(_find_paired_weak_parts(parts, max_distance))
        .groupBy(*TEXT_KEY)
    )
    sorted_parts = sort_array(collect_set(struct("start", "rule", "end")))
    findings = materialize(parts_by_text.agg(sorted_parts.alias("secrets")), "secrets")
    drop_materialized(parts)

    def to_finding(part: Column) -> Column:
        kind = lit([rule.kind for rule in rules])[part.rule]
        return struct(
            kind.alias("kind"), part.start.alias("start"), part.end.alias("end")
        )

    return join_on_text_key(docs, findings).withColumn(
        "secrets", coalesce(transform("secrets", to_finding), array())
    )
