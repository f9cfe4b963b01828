"""DuckDB expression builders for the parsing rules shared across SQL queries."""

from collections.abc import Iterable

from staygauge.functions.values import MISSING_MARKERS

WHITE_SPACE = r"\t-\r\x{85}\pZ"


def string_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def expand_template(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def present(text: str) -> str:
    return f"(CASE WHEN {text} NOT IN ({string_literals(MISSING_MARKERS)}) THEN {text} END)"


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def parse_number(text: str) -> str:
    numeric_text = rf"regexp_extract({trimmed(text)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return finite(f"try_cast({numeric_text} AS DOUBLE)")


def strip_symbols(column: str) -> str:
    return (
        "replace(replace(price, '$', ''), ',', '')"
        if column == "price"
        else f"replace({column}, '%', '')"
    )


def amount(column: str) -> str:
    return parse_number(strip_symbols(column))


def date(text: str) -> str:
    is_iso_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_iso_format} THEN try_cast({text} AS DATE) END)"


def strict_json(text: str) -> str:
    """Build SQL that maps invalid JSON to null. DuckDB alone would accept trailing commas, NaN and Infinity."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    has_nonstandard_syntax = rf"regexp_matches({masked_text}, '(?i),\s*[\]}}]|nan|inf')"
    return f"(CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END)"


def json_member(document: str, key: str) -> str:
    """Build SQL that extracts ``key`` from a JSON object, using the last occurrence if the key is duplicated."""
    matches = f"list_filter(list_zip(json_keys({document}), json_extract({document}, '$.*')), lambda m: m[1] = {key})"
    return f"{matches}[-1][2]"


def json_number(value: str) -> str:
    return f"(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {finite(f'{value}::DOUBLE')} END)"


def json_text(value: str) -> str:
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END)"


def string_items(document: str) -> str:
    """Build SQL that extracts the distinct, lowercased array strings or object keys from a strict JSON document."""
    elements = f"list_transform(json_extract({document}, '$[*]'), lambda item: {json_text('item')})"
    items = f"CASE json_type({document}) WHEN 'ARRAY' THEN {elements} WHEN 'OBJECT' THEN json_keys({document}) END"
    return f"list_distinct(list_transform({items}, lambda name: lower(name)))"


def rating_category(rating: str) -> str:
    return (
        f"CASE WHEN {rating} >= 4.8 THEN 'Excellent' WHEN {rating} >= 4.5 THEN 'Very Good' "
        f"WHEN {rating} >= 4.0 THEN 'Good' ELSE 'Below Average' END"
    )


def histogram(query: str) -> str:
    """Build SQL for a 50-bin histogram of ``x`` per ``grp``; ``query`` must return both columns."""
    return f"""
    WITH points AS ({query}),
    extremes AS (SELECT grp, min(x) AS lo, max(x) AS hi FROM points GROUP BY grp),
    bins AS (SELECT *, unnest(range(CASE WHEN hi > lo THEN 50 ELSE 1 END))::INTEGER AS bin_no FROM extremes),
    counts AS (
        SELECT grp, CASE WHEN hi > lo THEN least(floor(50 * (x - lo) / (hi - lo) + 1e-9), 49) ELSE 0 END AS bin_no,
            count(*) AS n
        FROM points JOIN extremes USING (grp) GROUP BY ALL)
    SELECT grp, bins.bin_no, lo + bins.bin_no * (hi - lo) / 50 AS bin_low,
        lo + (bins.bin_no + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS n_rows
    FROM bins LEFT JOIN counts USING (grp, bin_no)"""


RATED_LISTINGS = "(SELECT *, review_scores_rating AS rating FROM raw_listings WHERE isfinite(review_scores_rating))"
