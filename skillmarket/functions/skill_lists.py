"""Column expressions for skill arrays: set difference, display formatting and CSV serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    when,
)

_QUOTED_ITEM = r"'((?:[^'\\]++|\\.)*+)'"
_BRACKETED_LIST = rf"^\[ *(?:{_QUOTED_ITEM}(?: *, *{_QUOTED_ITEM})*+)? *\]\z"


def coalesce_skills(skills: Column | str) -> Column:
    """Replace a null skill array with an empty array."""
    return coalesce(skills, array().cast("array<string>"))


def collect_skill_set(skill: Column | str = "skill_name") -> Column:
    """Collect a group's distinct skills, sorted by code point. The result is bounded by the vocabulary size."""
    return sort_array(collect_set(skill))


def missing_skills(market_skills: Column | str, current_skills: Column | str) -> Column:
    """Return the distinct ``market_skills`` not in ``current_skills``, sorted by code point. Extras are ignored."""
    return sort_array(array_except(market_skills, coalesce_skills(current_skills)))


def join_skills(skills: Column | str) -> Column:
    """Format skills as ``Python, SQL``, or as an empty string if there are none."""
    return concat_ws(", ", skills)


def format_skill_list(skills: Column | str) -> Column:
    """The list as clean CSV files hold it: ``['Python', 'SQL']``."""
    escaped = transform(
        skills,
        lambda skill: format_string("'%s'", regexp_replace(skill, r"['\\]", r"\\$0")),
    )
    return concat(lit("["), join_skills(escaped), lit("]"))


def parse_skill_list(text: Column) -> Column:
    """Parse the output of ``format_skill_list`` into an array, returning null for malformed input."""
    items = regexp_extract_all(text, lit(_QUOTED_ITEM), 1)
    unescaped = transform(items, lambda item: regexp_replace(item, r"\\(['\\])", "$1"))
    return when(text.rlike(_BRACKETED_LIST), unescaped)
